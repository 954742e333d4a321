"""Streaming route aggregates and graph exports over arriving market files.

Both jobs keep a running route summary in Spark's state store (sums and counts
per route, bounded by graph keys x airport pairs) and emit the complete,
current summary after each batch:

* :func:`start_route_miles` writes the mean miles per directed route.
* :func:`start_route_graph_exports` rebuilds the graphs from the summary and
  rewrites the text objects whose content changed, removing objects a new
  name superseded (names carry node and edge counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyroutes.operators import exports
from skyroutes.operators.joins import broadcast_if_small
from skyroutes.operators.routes import (
    DEFAULT_SCOPE,
    GraphScope,
    RouteGraphs,
    market_records,
    resolved_airports,
    summarize_routes,
)
from skyroutes.schemas import MARKET_SCHEMA
from skyroutes.sources.landing import table_exists
from skyroutes.session import checkpoint_root
from skyroutes.sources.objects import check_unique_names, delete_objects, register_objects, write_objects

ROUTE_MILES_COLUMNS = ["year", "carrier", "airline", "source", "target", "miles", "n_records", "n_miles"]


def market_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Market rows of Parquet files arriving in ``source``, a few files per batch."""
    return spark.readStream.schema(MARKET_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def start_route_miles(
    spark: SparkSession,
    source: str,
    airports: DataFrame,
    airlines: DataFrame,
    output: str,
    checkpoint: str,
    scope: GraphScope = DEFAULT_SCOPE,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep mean miles per directed route current in ``output`` (Parquet, replaced each batch)."""
    keys = scope.keys
    records = market_records(market_stream(spark, source, files_per_batch), scope)
    codes = broadcast_if_small(resolved_airports(airports))
    carriers = broadcast_if_small(
        airlines.where(F.col("Code").isNotNull()).select(F.col("Code").alias("carrier"), F.col("Description").alias("airline"))
    )
    origin = codes.select(F.col("airport_id").alias("origin_id"), F.col("airport").alias("source"))
    dest = codes.select(F.col("airport_id").alias("dest_id"), F.col("airport").alias("target"))
    joined = records.join(carriers, "carrier").join(origin, "origin_id").join(dest, "dest_id")
    running = joined.groupBy(*keys, "airline", "source", "target").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("miles").alias("n_miles"),
        F.sum("miles").alias("sum_miles"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.select(
            *keys,
            "airline",
            "source",
            "target",
            F.when(F.col("n_miles") > 0, F.col("sum_miles") / F.col("n_miles")).alias("miles"),
            "n_records",
            "n_miles",
        )
        snapshot.write.mode("overwrite").parquet(output)

    return (
        running.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_route_miles(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*ROUTE_MILES_COLUMNS)


def start_route_graph_exports(
    spark: SparkSession,
    source: str,
    airports: DataFrame,
    airlines: DataFrame,
    out_root: str,
    checkpoint: str,
    scope: GraphScope = DEFAULT_SCOPE,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep one edge-list object per graph under ``out_root`` current as market files arrive.

    A manifest (``<checkpoint>/manifest``) lists the objects this job wrote
    with a digest of their body; each batch writes only new or changed
    objects and deletes the objects it wrote earlier whose name is gone.
    """
    checkpoint_root(spark)
    register_objects(spark)
    records = market_records(market_stream(spark, source, files_per_batch), scope)
    running = summarize_routes(records, scope.keys)
    manifest_path = f"{checkpoint.rstrip('/')}/manifest"
    digest = F.sha2(F.col("body"), 256)

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = batch.checkpoint(eager=True)
        graphs = RouteGraphs.from_summary(summary, airports, airlines, scope)
        objects = exports.edge_list_objects(graphs).withColumn("digest", digest).checkpoint(eager=True)
        check_unique_names(objects)
        previous = (
            spark.read.parquet(manifest_path)
            if table_exists(spark, manifest_path)
            else spark.createDataFrame([], "file_name string, digest string")
        )
        changed = objects.join(previous, ["file_name", "digest"], "left_anti")
        write_objects(changed, out_root)
        gone = previous.join(objects.select("file_name"), "file_name", "left_anti").select("file_name")
        delete_objects(spark, out_root, [r.file_name for r in gone.collect()])
        objects.select("year", "carrier", "file_name", "digest").write.mode("overwrite").parquet(manifest_path)

    return (
        running.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/state")
        .trigger(availableNow=True)
        .start()
    )
