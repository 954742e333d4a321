"""Bounded-memory summaries of the market table: distinct counts, quantiles, heavy
routes and a per-group linear fare model.

All of them aggregate with partial (map-side) state of fixed size per group, so
a dominant carrier or hub airport does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.functions.columns import nan_to_null

# HyperLogLog++ relative standard deviation; 1% keeps every group well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _carrier_groups(market: DataFrame, *columns: str) -> DataFrame:
    """Rows with a carrier, keyed by ``year`` and ``carrier`` (Spark names ignore case)."""
    rest = [c for c in columns if c not in ("Year", "OpCarrier")]
    return market.where(F.col("OpCarrier").isNotNull()).select(
        F.col("Year").alias("year"), F.col("OpCarrier").alias("carrier"), *rest
    )


def approx_distinct_routes(market: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (origin id, destination id) routes per year and carrier."""
    rows = _carrier_groups(market, "OriginAirportID", "DestAirportID")
    route = F.struct("OriginAirportID", "DestAirportID")
    return rows.groupBy("year", "carrier").agg(
        F.approx_count_distinct(route, rsd).cast("double").alias("n_routes")
    )


def approx_miles_quantiles(market: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median / 90th percentile of miles per year and carrier."""
    rows = _carrier_groups(market, "MktMilesFlown").select(
        "year", "carrier", nan_to_null("MktMilesFlown").alias("miles")
    )
    rows = rows.where(F.col("miles").isNotNull())
    q = F.percentile_approx("miles", [0.5, 0.9], accuracy)
    return rows.groupBy("year", "carrier").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "year", "carrier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def busiest_routes(market: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` directed airport-id routes with the most market rows.

    Route counts are exact: the number of distinct routes is bounded by the
    airport pairs, and the partial aggregate collapses each task's rows to one
    row per route before the shuffle.  The top-k is a single ordered take.
    """
    counts = market.groupBy(
        F.col("OriginAirportID").alias("origin_id"), F.col("DestAirportID").alias("dest_id")
    ).agg(F.count(F.lit(1)).alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), "origin_id", "dest_id").limit(k)


def fare_regression(market: DataFrame) -> DataFrame:
    """Least-squares line fare = intercept + slope * miles per year and carrier.

    Training rows are non-bulk fares with both values present.  Moments come
    from Spark's numerically stable covariance and variance aggregates.  With
    fewer than two distinct miles the line is undefined (intercept and slope
    NULL; the best constant leaves all variation, so r2 is 0); with constant
    fares r2 is NULL.
    """
    rows = _carrier_groups(market, "BulkFare", "MktMilesFlown", "MktFare").select(
        "year",
        "carrier",
        F.col("BulkFare").alias("bulk"),
        nan_to_null("MktMilesFlown").alias("x"),
        nan_to_null("MktFare").alias("y"),
    )
    rows = rows.where((F.col("bulk") == 0) & F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = rows.groupBy("year", "carrier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
    )
    line = F.col("x_min") < F.col("x_max")
    varies = F.col("y_min") < F.col("y_max")
    slope = F.when(line, F.col("cxy") / F.col("vx"))
    intercept = F.when(line, F.col("my") - slope * F.col("mx"))
    r2 = F.when(varies & line, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).when(varies, F.lit(0.0))
    return stats.select(
        "year",
        "carrier",
        "n_rows",
        intercept.alias("intercept"),
        slope.alias("slope"),
        r2.alias("r2"),
    )
