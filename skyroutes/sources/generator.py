"""Seeded table of uniform random integers, generated in parallel.

``random_integers(n, max_value, seed)`` gives exactly ``n`` rows
``(position, value)`` with ``value`` in ``[0, max_value]``, both ends included,
drawn with replacement.  Each value is a hash of the seed and the position, so
the table is the same whatever the number of partitions or tasks, and rerunning
a lost task reproduces its rows.  The hash is MD5 of ``'<seed>:<position>'``,
whose first 15 hex digits are read as an integer and reduced modulo
``max_value + 1`` (the modulo bias is below 2**-60 * max_value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hashed_value(position: Column, seed: int, max_value: int) -> Column:
    """The generator's value at ``position``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), position.cast("string")))
    drawn = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return drawn % F.lit(max_value + 1)


def random_integers(
    spark: SparkSession, n: int, max_value: int, seed: int, num_partitions: int | None = None
) -> DataFrame:
    """``n`` rows of (position, value), value uniform in ``[0, max_value]``."""
    if n < 0 or max_value < 0:
        raise ValueError("n and max_value must not be negative")
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    return ids.select(F.col("id").alias("position"), hashed_value(F.col("id"), seed, max_value).alias("value"))


def write_integer_text(values: DataFrame, path: str) -> None:
    """Write the values as text lines, one per row, in position order within each file."""
    ordered = values.sortWithinPartitions("position")
    ordered.select(F.col("value").cast("string").alias("value")).write.mode("overwrite").text(path)
