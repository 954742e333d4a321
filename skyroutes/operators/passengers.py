"""Passenger and fare reports over market records: city pairs, entries, connections and flown legs.

Copies of a market (rows equal in MktID) count once.  They are dropped on the
few columns a report needs, and sums are then combined before they are shuffled,
so a busy carrier or pair never gathers its records in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.operators.joins import broadcast_if_small
from skyroutes.session import materialize


def _counted(column: str) -> Column:
    """Whether a number can be summed."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def fares_by_city_pair(market: DataFrame, airports: DataFrame) -> DataFrame:
    """Passengers ``carried`` and fares ``paid`` per quarter, city pair (both directions together) and carrier.

    Bulk fares, records without a carrier, fare or passengers, and those with
    an unknown city or both ends in one are left out.
    """
    city = broadcast_if_small(
        airports.where("display_city_market_name_full is not null").select("airport_id", F.col("display_city_market_name_full").alias("city"))
    )
    usable = (F.col("BulkFare") == 0) & F.col("OpCarrier").isNotNull() & _counted("MktFare") & _counted("Passengers") & (F.col("Passengers") > 0)
    records = (
        market.where(usable)
        .select("MktID", "Year", "Quarter", "OriginAirportID", "DestAirportID", "OpCarrier", "Passengers", "MktFare")
        .dropDuplicates(["MktID"])
        .join(city.select(F.col("airport_id").alias("OriginAirportID"), F.col("city").alias("origin")), "OriginAirportID")
        .join(city.select(F.col("airport_id").alias("DestAirportID"), F.col("city").alias("dest")), "DestAirportID")
        .where("origin <> dest")
    )
    pair = [F.col("Year").alias("year"), F.col("Quarter").alias("quarter"), F.least("origin", "dest").alias("city_a"), F.greatest("origin", "dest").alias("city_b")]
    return records.groupBy(*pair, F.col("OpCarrier").alias("carrier")).agg(
        F.sum("Passengers").alias("carried"), F.sum(F.col("MktFare") * F.col("Passengers")).alias("paid")
    )


def city_pair_fares(market: DataFrame, airports: DataFrame) -> DataFrame:
    """Fares and carriers of each city pair and quarter; see :func:`fares_by_city_pair` for the records.

    Means are weighted by passengers.  ``top_carrier`` has the most passengers
    and ``low_carrier`` the lowest mean fare; ties go to the smaller code.
    """
    by_carrier = fares_by_city_pair(market, airports)
    mean = F.col("paid") / F.col("carried")
    found = by_carrier.groupBy("year", "quarter", "city_a", "city_b").agg(
        F.sum("carried").alias("passengers"),
        F.sum("paid").alias("paid"),
        F.min(F.struct((-F.col("carried")).alias("less"), "carrier", mean.alias("fare"))).alias("top"),
        F.min(F.struct(mean.alias("fare"), "carrier")).alias("low"),
    )
    return found.select(
        "year", "quarter", "city_a", "city_b", "passengers",
        (F.col("paid") / F.col("passengers")).alias("fare"),
        F.col("top.carrier").alias("top_carrier"),
        (-F.col("top.less") / F.col("passengers")).alias("top_share"),
        F.col("top.fare").alias("top_fare"),
        F.col("low.carrier").alias("low_carrier"),
        F.col("low.fare").alias("low_fare"),
    )


def connecting_airports(market: DataFrame) -> DataFrame:
    """Connecting and local passengers of each airport by year and carrier, from the stops on every route.

    A route's first and last stop are its ends, all others connections; empty
    codes are no stops.  A record counts once for an airport in each role,
    however often it stops there.
    """
    usable = F.col("AirportGroup").isNotNull() & F.col("OpCarrier").isNotNull() & _counted("Passengers") & (F.col("Passengers") > 0)
    records = market.where(usable).select("MktID", "Year", "OpCarrier", "Passengers", "AirportGroup").dropDuplicates(["MktID"])
    stops = records.withColumn("stops", F.filter(F.split("AirportGroup", ":"), lambda code: code != "")).where(F.size("stops") > 0)
    ends = F.array(F.element_at("stops", 1), F.element_at("stops", -1))
    inner = F.slice("stops", F.lit(2), F.greatest(F.size("stops") - 2, F.lit(0)))
    roles = F.concat(
        F.transform(F.array_distinct(inner), lambda code: F.struct(code.alias("airport"), F.lit(True).alias("connects"))),
        F.transform(F.array_distinct(ends), lambda code: F.struct(code.alias("airport"), F.lit(False).alias("connects"))),
    )
    visits = stops.select("Year", "OpCarrier", "Passengers", F.explode(roles).alias("visit"))
    found = visits.groupBy(F.col("Year").alias("year"), F.col("OpCarrier").alias("carrier"), F.col("visit.airport").alias("airport")).agg(
        F.sum(F.when(F.col("visit.connects"), F.col("Passengers")).otherwise(0.0)).alias("connecting"),
        F.sum(F.when(~F.col("visit.connects"), F.col("Passengers")).otherwise(0.0)).alias("local"),
    )
    return found.withColumn("connecting_share", F.col("connecting") / (F.col("connecting") + F.col("local")))


def carrier_entries(market: DataFrame, airports: DataFrame) -> DataFrame:
    """Every entry of a carrier into a city pair, with the pair's year before it and the year after.

    A carrier enters in a quarter in which it has records on the pair after four
    quarters without.  Entries too close to the first or last quarter of all
    records to see a whole year on both sides are left out.  ``entrant`` and
    ``others`` split the four quarters from the entry on.  Without records,
    passengers are 0 and the fare is NULL.
    """
    pair = ["city_a", "city_b"]
    sums = fares_by_city_pair(market, airports).where("quarter between 1 and 4")
    sums = materialize(sums.withColumn("period", 4 * F.col("year") + F.col("quarter")), "pair-fares")
    span = sums.agg(F.min("period").alias("first"), F.max("period").alias("last")).first()
    last_seen = F.lag("period").over(Window.partitionBy(*pair, "carrier").orderBy("period"))
    entries = (
        sums.withColumn("last_seen", last_seen)
        .where(F.col("last_seen").isNull() | (F.col("last_seen") < F.col("period") - 4))
        .where(F.col("period").between(F.lit(span["first"]) + 4, F.lit(span["last"]) - 3))
        .select(*pair, F.col("carrier").alias("entrant"), F.col("year").alias("entry_year"), F.col("quarter").alias("entry_quarter"), F.col("period").alias("entry"))
    )
    # A pair has at most one row per carrier and quarter, whatever the number of records.
    around = entries.join(sums, pair).where(F.col("period").between(F.col("entry") - 4, F.col("entry") + 3))
    before, own = F.col("period") < F.col("entry"), F.col("carrier") == F.col("entrant")
    parts = {"before": before, "entrant": ~before & own, "others": ~before & ~own}
    found = around.groupBy(*pair, "entrant", "entry_year", "entry_quarter").agg(
        *[F.sum(F.when(kept, F.col(value))).alias(f"{part}_{value}") for part, kept in parts.items() for value in ("carried", "paid")]
    )

    def passengers(part: str, name: str) -> Column:
        return F.coalesce(f"{part}_carried", F.lit(0.0)).alias(name)

    def fare(part: str, name: str) -> Column:
        return (F.col(f"{part}_paid") / F.col(f"{part}_carried")).alias(name)

    return found.select(
        F.col("entrant").alias("carrier"), F.col("entry_year").alias("year"), F.col("entry_quarter").alias("quarter"), *pair,
        passengers("before", "passengers_before"), fare("before", "fare_before"),
        passengers("entrant", "entrant_passengers"), fare("entrant", "entrant_fare"),
        passengers("others", "others_passengers"), fare("others", "others_fare"),
    )


def flown_leg_network(market: DataFrame) -> DataFrame:
    """Passengers on every directed leg by year and carrier, from the stops on each market's route.

    Empty codes are no stops.  A record counts as often as its route flies the
    leg.  ``local_passengers`` and ``miles`` come from routes of that leg alone;
    missing miles are ignored.  Records of one route are summed before the route
    is cut into legs, so the number of legs follows the routes, not the records.
    """
    usable = F.col("AirportGroup").isNotNull() & F.col("OpCarrier").isNotNull() & _counted("Passengers") & (F.col("Passengers") > 0)
    records = market.where(usable).select("MktID", "Year", "OpCarrier", "Passengers", "AirportGroup", "MktMilesFlown").dropDuplicates(["MktID"])
    miles = F.when(_counted("MktMilesFlown"), F.col("MktMilesFlown"))
    routes = records.groupBy("Year", "OpCarrier", "AirportGroup").agg(
        F.sum("Passengers").alias("carried"), F.sum(miles).alias("flown"), F.count(miles).alias("measured")
    )
    stops = routes.withColumn("stops", F.filter(F.split("AirportGroup", ":"), lambda code: code != "")).where(F.size("stops") > 1)
    n_legs = F.size("stops") - 1
    legs = stops.select(
        "Year", "OpCarrier", "carried", "flown", "measured", (n_legs == 1).alias("alone"),
        F.explode(F.arrays_zip(F.slice("stops", F.lit(1), n_legs).alias("source"), F.slice("stops", F.lit(2), n_legs).alias("target"))).alias("leg"),
    )
    alone = F.col("alone")
    found = legs.groupBy(
        F.col("Year").alias("year"), F.col("OpCarrier").alias("carrier"), F.col("leg.source").alias("source"), F.col("leg.target").alias("target")
    ).agg(
        F.sum("carried").alias("passengers"),
        F.sum(F.when(alone, F.col("carried")).otherwise(0.0)).alias("local_passengers"),
        F.sum(F.when(alone, F.col("flown"))).alias("flown"),
        F.sum(F.when(alone, F.col("measured"))).alias("measured"),
    )
    return found.withColumn("miles", F.try_divide("flown", "measured")).drop("flown", "measured")
