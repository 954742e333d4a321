"""Load extracted market CSV files into the landing table, each file exactly once.

A file stream over the extraction folder remembers in its checkpoint which
files it has committed, so running the load again (``availableNow``) reads only
files that arrived since the last run, and a run that fails before its commit
is repeated in full on the next start.  Removing or moving consumed files is
opt-in (``clean_source``) and happens only after the batch that read them has
committed.

There are two loads.  :func:`start_csv_load` reads with Spark's CSV source, which
needs one fixed schema: every file must carry the full market header in table
order (with the survey's trailing comma), and a changed header fails the stream.
:func:`start_load_by_header` streams the names of new files and binds each file
by its own header, so columns may come in any order; a file with a missing,
additional or repeated column is reported while the others load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyroutes.operators.joins import broadcast_if_small
from skyroutes.schemas import MARKET_COLUMNS, MARKET_NAMES, MARKET_SCHEMA, PERIOD_COLUMNS
from skyroutes.session import materialize
from skyroutes.sources.archives import member_headers, typed_lines
from skyroutes.sources.csv_tree import parse_csv_files, type_market_columns

# The header every streamed file must have: market columns, then the empty name of the trailing comma.
STREAM_CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name, _ in MARKET_COLUMNS] + [T.StructField("", T.StringType())]
)


def _replace_batch(rows, path: str, partitions: list[str]) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def start_csv_load(
    spark: SparkSession,
    root: str,
    table_path: str,
    checkpoint: str,
    clean_source: str | None = None,
    archive_dir: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append rows of not-yet-loaded ``*.csv`` files under ``root`` to ``table_path``.

    Runs as ``availableNow``: it loads what is there and stops.  The table is
    partitioned by ``load_batch`` (the stream's batch id), Year and Quarter.
    Rows with a value that fails its cast or without MktID go to
    ``<table_path>_rejected`` instead.  ``clean_source`` is Spark's option
    ('delete' or 'archive', the latter with ``archive_dir``); by default files
    stay.
    """
    reader = (
        spark.readStream.schema(STREAM_CSV_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    raw = reader.csv(root).select(
        F.col("_metadata.file_path").alias("path"),
        *[F.when(F.col(n) != "", F.col(n)).alias(n) for n in MARKET_NAMES],
    )
    typed = type_market_columns(raw, ["path"])

    def commit(batch, batch_id: int) -> None:
        # A rerun of batch N (after a failure before its commit) reads the same
        # files and replaces exactly the partitions batch N wrote, so every
        # file's rows land once.
        stamped = batch.withColumn("load_batch", F.lit(batch_id).cast("bigint")).persist()
        good = stamped.where(~F.col("bad_value") & F.col("MktID").isNotNull())
        _replace_batch(good.select(*MARKET_NAMES, "load_batch"), table_path, ["load_batch", *PERIOD_COLUMNS])
        bad = stamped.where(F.col("bad_value") | F.col("MktID").isNull())
        _replace_batch(bad, f"{table_path}_rejected", ["load_batch"])
        stamped.unpersist()

    return (
        typed.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_load_by_header(spark: SparkSession, root: str, table_path: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the rows of ``*.csv`` files under ``root`` that are not loaded yet, each file bound by its own header.

    Runs as ``availableNow``.  The stream carries file names only; a batch
    parses its files and writes three tables partitioned by ``load_batch``,
    replacing what an earlier attempt at the same batch wrote:

    * ``table_path``: the rows, with no merging of repeated ones;
    * ``<table_path>_files``: every file with its header and whether it was
      ``accepted``, which takes each market column exactly once and no other;
    * ``<table_path>_rejected``: lines of accepted files with a value that
      fails its cast or a quote that never closes.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))

    def commit(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("load_batch")
        parsed = materialize(parse_csv_files(batch.select("path")), "csv-files")
        expected = F.array(*[F.lit(name) for name in sorted(MARKET_NAMES)])
        files = member_headers(parsed).select(
            F.col("member_name").alias("path"), "header", (F.sort_array("header") == expected).alias("accepted"), number
        )
        _replace_batch(files, f"{table_path}_files", ["load_batch"])
        accepted = broadcast_if_small(files.where("accepted").select(F.col("path").alias("member_name")))
        lines = typed_lines(parsed).join(accepted, "member_name", "left_semi")
        _replace_batch(lines.where("not bad_value").select(*MARKET_NAMES, number), table_path, ["load_batch"])
        _replace_batch(lines.where("bad_value").select(F.col("member_name").alias("path"), "line_no", "unclosed", number), f"{table_path}_rejected", ["load_batch"])

    return (
        reader.load(root)
        .select("path")
        .writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_loaded_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The market rows that :func:`start_load_by_header` has loaded so far."""
    return spark.read.schema(MARKET_SCHEMA).parquet(table_path).select(*MARKET_NAMES)
