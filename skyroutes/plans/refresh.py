"""Bring the market table up to date: find what is missing, download only that, load everything held."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroutes.plans.ingest import ArchiveLoad, default_periods, load_archives
from skyroutes.session import materialize
from skyroutes.sources.fetch import archive_manifest, fetch_archives
from skyroutes.sources.landing import table_exists

#: One row per delivery held: what was fetched for which period, and the archive itself.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("Quarter", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


@dataclass(frozen=True)
class Refresh:
    """The result of one run: a download status per pending period, and the market table."""

    downloads: DataFrame
    market: DataFrame


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The deliveries held so far; none if the store does not exist yet."""
    if not table_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def numbered_by_period(periods: DataFrame) -> DataFrame:
    """Delivery numbers for a site that gives none: a period's archive is always the same delivery, fetched now."""
    return periods.select("Year", "Quarter", (F.col("Year") * 10 + F.col("Quarter")).alias("drop_id"), F.current_timestamp().alias("fetched_at"))


def refresh_market(
    spark: SparkSession,
    base_url: str,
    store: str,
    downloads: str,
    landing_path: str,
    periods: DataFrame | None = None,
    numbers: DataFrame | None = None,
) -> Refresh:
    """Download the archives of ``periods`` that ``store`` lacks and load all it then holds.

    A period is pending while no delivery in the store has a readable archive
    for it.  Only pending periods are requested, from ``base_url``; archives
    already held are left alone even if the site has newer ones.  A failed
    download leaves nothing behind but its status, and is tried again by the
    next run.  Archives are kept as files under ``downloads`` until they are in
    the store, so a run that was interrupted does not fetch them twice.

    ``numbers`` gives the (drop_id, fetched_at) of the delivery that the site
    offers for a (Year, Quarter), where it has such numbers.  Running again
    without new archives changes nothing.
    """
    wanted = default_periods(spark) if periods is None else periods
    held = ArchiveLoad(read_store(spark, store), wanted, with_lines=False).usable
    pending = materialize(wanted.join(held.select("Year", "Quarter"), ["Year", "Quarter"], "left_anti"), "pending")
    statuses = materialize(fetch_archives(archive_manifest(pending, base_url), downloads), "downloads")

    arrived = statuses.where("status in ('fetched', 'present')")
    if arrived.count():
        numbers = numbered_by_period(pending) if numbers is None else numbers
        about = arrived.select("archive_name", "url", F.col("year").alias("Year"), F.col("quarter").alias("Quarter")).join(numbers, ["Year", "Quarter"])
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip").load(downloads)
        named = files.select(F.substring_index("path", "/", -1).alias("archive_name"), F.col("content").alias("payload"))
        # One row per pending period, so the archives stay where they are read.
        added = named.join(F.broadcast(about), "archive_name").withColumn("http_status", F.lit(200))
        added.select(*[F.col(f.name).cast(f.dataType) for f in STORE_SCHEMA]).write.mode("append").parquet(store)
    market = load_archives(spark, read_store(spark, store), landing_path, f"{landing_path}_rejections", wanted)
    return Refresh(statuses, market)
