"""Streaming archive load: deliveries arrive as Parquet files of delivery rows.

Each micro-batch runs the batch load over its deliveries and merges the result
into the landing table by market id (later fetch wins, then larger delivery
id).  The merge is idempotent, so a batch replayed after a failure before its
commit leaves the same table; the stream checkpoint records which delivery
files were processed, so a restart neither skips nor repeats a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyroutes.plans.ingest import default_periods, load_archives
from skyroutes.session import checkpoint_root

DELIVERY_SCHEMA = T.StructType(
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


def start_archive_load(
    spark: SparkSession,
    source: str,
    landing_path: str,
    rejections_path: str,
    checkpoint: str,
    periods: DataFrame | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Load delivery files arriving in ``source`` into the landing table, batch by batch."""
    checkpoint_root(spark)
    wanted = periods if periods is not None else default_periods(spark)
    deliveries = spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_archives(spark, batch.checkpoint(eager=True), landing_path, rejections_path, wanted)

    return (
        deliveries.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
