"""How fares develop: a carrier's prices at a constant mix of routes, and round trips against one-way trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carrier_fare_index(market: DataFrame) -> DataFrame:
    """Each carrier's fares against the same quarter a year earlier, with the mix of routes held constant.

    ``fare_index`` is a Fisher index over the directed routes that the carrier
    serves in both quarters: the geometric mean of the price change weighted by
    the earlier and by the later passengers.  ``mean_index`` compares plain mean
    fares over all routes, so it also moves with the mix.  Both are 100 without a
    change.  Bulk fares and records without a carrier, or without a positive
    fare and passengers, are left out.
    """

    def positive(column: str):
        return (F.col(column) > 0) & (F.col(column) < float("inf"))  # NaN sorts above infinity

    route = ["Quarter", "OpCarrier", "OriginAirportID", "DestAirportID"]
    records = market.where((F.col("BulkFare") == 0) & F.col("OpCarrier").isNotNull() & positive("MktFare") & positive("Passengers"))
    routes = (
        records.select("MktID", "Year", *route, "MktFare", "Passengers")
        .dropDuplicates(["MktID"])
        .groupBy("Year", *route)
        .agg(F.sum("Passengers").alias("q1"), F.sum(F.col("MktFare") * F.col("Passengers")).alias("paid"))
        .withColumn("p1", F.col("paid") / F.col("q1"))
    )
    by_year = Window.partitionBy(*route).orderBy("Year")
    earlier = F.lag(F.struct("Year", F.col("p1").alias("p0"), F.col("q1").alias("q0"))).over(by_year)
    paired = routes.withColumn("earlier", earlier).withColumn("earlier", F.when(F.col("earlier.Year") == F.col("Year") - 1, F.col("earlier")))
    p0, q0 = F.col("earlier.p0"), F.col("earlier.q0")
    # Unmatched routes have no earlier price, so they drop out of these sums but not out of the mean.
    sums = paired.groupBy(F.col("Year").alias("year"), F.col("Quarter").alias("quarter"), F.col("OpCarrier").alias("carrier")).agg(
        F.count("earlier").alias("n_routes"),
        (F.sum(F.col("p1") * q0) / F.sum(p0 * q0)).alias("at_earlier_mix"),
        (F.sum(F.when(p0.isNotNull(), F.col("p1") * F.col("q1"))) / F.sum(p0 * F.col("q1"))).alias("at_later_mix"),
        (F.sum("paid") / F.sum("q1")).alias("mean"),
    )
    mean_before = F.lag("mean").over(Window.partitionBy("quarter", "carrier").orderBy("year"))
    return (
        sums.withColumn("mean_before", mean_before)
        .where("n_routes > 0")
        .select(
            "year", "quarter", "carrier", "n_routes",
            (100 * F.sqrt(F.col("at_earlier_mix") * F.col("at_later_mix"))).alias("fare_index"),
            (100 * F.col("mean") / F.col("mean_before")).alias("mean_index"),
        )
    )


def round_trip_fares(market: DataFrame) -> DataFrame:
    """Mean fares of round trips and one-way trips per year and airport pair, both directions together.

    A trip is an itinerary with its markets in order of their id: one market
    between two airports, or a second one straight back.  Trips with a bulk or
    missing fare are left out.  Of each itinerary only its first and last market
    and their number are kept, so one with very many markets needs no more memory.
    """
    fair = F.coalesce(F.col("BulkFare") == 0, F.lit(False)) & F.col("MktFare").isNotNull() & ~F.isnan("MktFare")
    stop = F.struct("MktID", F.col("OriginAirportID").alias("origin"), F.col("DestAirportID").alias("dest"), F.col("Year").alias("year"), F.col("MktFare").alias("fare"))
    trips = (
        market.select("ItinID", "MktID", stop.alias("market"), fair.alias("fair"))
        .dropDuplicates(["ItinID", "MktID"])
        .groupBy("ItinID")
        .agg(F.count("*").alias("n"), F.min_by("market", "MktID").alias("out"), F.max_by("market", "MktID").alias("back"), F.bool_and("fair").alias("fair"))
        .where("fair and n <= 2 and out.origin <> out.dest")
        .where("n = 1 or (back.origin = out.dest and back.dest = out.origin)")
    )
    round_fare = F.when(F.col("n") == 2, F.col("out.fare") + F.col("back.fare"))
    one_way_fare = F.when(F.col("n") == 1, F.col("out.fare"))
    found = trips.groupBy(
        F.col("out.year").alias("year"), F.least("out.origin", "out.dest").alias("airport_a"), F.greatest("out.origin", "out.dest").alias("airport_b")
    ).agg(
        F.count(round_fare).alias("n_round"), F.avg(round_fare).alias("round_fare"),
        F.count(one_way_fare).alias("n_one_way"), F.avg(one_way_fare).alias("one_way_fare"),
    )
    return found.withColumn("ratio", F.try_divide(F.col("round_fare"), 2 * F.col("one_way_fare")))
