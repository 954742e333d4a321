"""Relational database sink and source through Spark's JDBC data source.

* :func:`jdbc_append` bulk-loads a DataFrame into a table (created when
  absent; ``schema.table`` names are passed through).  Spark's JDBC writer
  names every column quoted, exactly as in the DataFrame, and sends rows in
  batches of ``batch_size`` from at most ``max_connections`` tasks at a time.
* :func:`jdbc_scan` reads a table, or the result of a query, split across
  tasks by ranges of a numeric column.  The bounds only shape the ranges: the
  first and last ranges are open-ended, so rows outside them (and rows with a
  NULL partition value) are still read, each once.

The JDBC driver for the database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per INSERT batch.
DEFAULT_BATCH_SIZE = 10_000


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int | None = None,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to ``table``, creating it when absent.

    ``column_types`` is Spark's ``createTableColumnTypes`` (for example
    ``"Origin VARCHAR(8)"``), used only when the table is created.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Read ``table`` or ``query`` (exactly one), split by ``partition_column`` when given."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    source = table if table is not None else f"({query}) scan_source"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
