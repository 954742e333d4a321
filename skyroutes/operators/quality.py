"""Validation of the market table and its dimensions.

Every check aggregates first (map-side combine) and joins the small dimensions
afterwards, so skewed keys such as a hub airport or a dominant carrier are
collapsed inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroutes.operators.joins import broadcast_if_small
from skyroutes.operators.routes import resolved_airports
from skyroutes.schemas import MARKET_NAMES


def _null_or_nan(name: str):
    col = F.col(name)
    return col.isNull() | F.isnan(col)


def distinct_row_counts(market: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of each distinct market row (NULL equals NULL, NaN equals NaN) with its number of copies.

    Rows are told apart by market id and a 128-bit digest of all columns, which
    takes a fraction of the memory that grouping by the columns themselves does.
    """
    # Hashing passes over NULLs, so what is NULL is hashed too.
    whole = [F.struct(F.col(c).isNull(), F.col(c)) for c in MARKET_NAMES]
    digest = [F.xxhash64(F.lit(i), *whole).alias(f"_digest{i}") for i in range(2)]
    return market.groupBy(*columns, F.col("MktID").alias("_market"), *digest).agg(F.count(F.lit(1)).alias("n_copies")).drop("_market", "_digest0", "_digest1")


def market_exact_duplicates(market: DataFrame) -> DataFrame:
    """Market rows stored more than once, with their number of copies."""
    return (
        distinct_row_counts(market, "MktID", "ItinID", "Year", "Quarter")
        .where(F.col("n_copies") > 1)
        .select("MktID", "ItinID", "Year", "Quarter", "n_copies")
    )


def market_quality_by_period(market: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per (Year, Quarter): rows, missing values, unresolved keys, self-loops and repeats.

    One shuffle collapses exact copies (giving the repeat count); the
    dimension lookups then run on the distinct rows, weighted by copies.
    """
    rows = distinct_row_counts(
        market, "Year", "Quarter", "OriginAirportID", "DestAirportID", "OpCarrier",
        _null_or_nan("MktMilesFlown").alias("no_miles"), _null_or_nan("MktFare").alias("no_fare"),
    )
    codes = broadcast_if_small(resolved_airports(airports).select("airport_id").distinct())
    carriers = broadcast_if_small(airlines.where(F.col("Code").isNotNull()).select("Code").distinct())
    origin = codes.select(F.col("airport_id").alias("OriginAirportID"), F.lit(True).alias("origin_known"))
    dest = codes.select(F.col("airport_id").alias("DestAirportID"), F.lit(True).alias("dest_known"))
    known = carriers.select(F.col("Code").alias("OpCarrier"), F.lit(True).alias("carrier_known"))
    joined = (
        rows.join(origin, "OriginAirportID", "left")
        .join(dest, "DestAirportID", "left")
        .join(known, "OpCarrier", "left")
    )
    copies = F.col("n_copies")

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(0)).cast("bigint")

    return joined.groupBy("Year", "Quarter").agg(
        F.sum(copies).cast("bigint").alias("n_rows"),
        weighted(F.col("no_miles")).alias("n_null_miles"),
        weighted(F.col("no_fare")).alias("n_null_fare"),
        weighted(F.col("origin_known").isNull()).alias("n_unknown_origin"),
        weighted(F.col("dest_known").isNull()).alias("n_unknown_dest"),
        weighted(F.col("carrier_known").isNull()).alias("n_unknown_carrier"),
        weighted(F.col("OriginAirportID") == F.col("DestAirportID")).alias("n_self_loops"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
    )


def unresolved_airport_ids(market: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids used by market rows that no dimension row with a code resolves."""
    used = market.select(
        F.explode(
            F.array(
                F.struct(F.col("OriginAirportID").alias("airport_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("DestAirportID").alias("airport_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("u")
    ).select("u.*")
    counts = used.groupBy("airport_id").agg(
        F.sum("o").cast("bigint").alias("n_origin"), F.sum("d").cast("bigint").alias("n_dest")
    )
    codes = broadcast_if_small(resolved_airports(airports).select("airport_id"))
    return counts.join(codes, "airport_id", "left_anti")


def unknown_carrier_codes(market: DataFrame, airlines: DataFrame) -> DataFrame:
    """Operating carrier values (NULL included) that match no carrier code exactly."""
    counts = market.groupBy(F.col("OpCarrier").alias("op_carrier")).agg(F.count(F.lit(1)).alias("n_rows"))
    codes = broadcast_if_small(
        airlines.where(F.col("Code").isNotNull()).select(F.col("Code").alias("op_carrier")).distinct()
    )
    return counts.join(codes, "op_carrier", "left_anti")


def airport_code_conflicts(airports: DataFrame) -> DataFrame:
    """Codes held by several airport ids, plus the NULL code when any id lacks one."""
    grouped = airports.groupBy("airport").agg(
        F.array_sort(F.collect_list("airport_id")).alias("airport_ids"),
        F.count(F.lit(1)).alias("n_ids"),
    )
    return grouped.where((F.col("n_ids") > 1) | F.col("airport").isNull())


def carrier_description_conflicts(airlines: DataFrame) -> DataFrame:
    """Carrier codes with several dimension rows, with their distinct descriptions."""
    grouped = airlines.groupBy("Code").agg(
        F.array_sort(F.collect_set("Description")).alias("descriptions"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return grouped.where(F.col("n_rows") > 1)
