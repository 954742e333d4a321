"""Validation, sketch and network-analytics jobs over the survey tables.

Each takes (spark, folder of survey tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.operators import fares, graph_algorithms, network, passengers, quality, sketches
from skyroutes.operators.routes import ALL_GRAPHS, DEFAULT_SCOPE, GraphScope
from skyroutes.plans.graphs import build_graphs
from skyroutes.schemas import DEFAULT_CARRIERS
from skyroutes.sources.tables import SurveyTables, read_table

# validation -----------------------------------------------------------------------


def market_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows stored more than once (double loads), with their copy count."""
    return quality.market_exact_duplicates(read_table(spark, folder, "market_data"))


def market_quality_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey period: missing values, unresolved keys, self-loops and repeated rows."""
    t = SurveyTables.load(spark, folder)
    return quality.market_quality_by_period(t.market, t.airports, t.airlines)


def unresolved_airport_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Airport ids in market rows that the airport dimension does not resolve."""
    t = SurveyTables.load(spark, folder)
    return quality.unresolved_airport_ids(t.market, t.airports)


def unknown_carrier_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Operating carrier values with no carrier dimension row."""
    t = SurveyTables.load(spark, folder)
    return quality.unknown_carrier_codes(t.market, t.airlines)


def airport_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes shared by several ids, and ids without a code."""
    return quality.airport_code_conflicts(read_table(spark, folder, "airport_codes"))


def carrier_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes with several dimension rows."""
    return quality.carrier_description_conflicts(read_table(spark, folder, "airlines"))


# sketches -------------------------------------------------------------------------


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct airport-id routes per year and operating carrier."""
    return sketches.approx_distinct_routes(read_table(spark, folder, "market_data"))


def approx_miles_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile miles per year and carrier."""
    return sketches.approx_miles_quantiles(read_table(spark, folder, "market_data"))


def approx_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty directed airport-id routes with the most market rows."""
    return sketches.busiest_routes(read_table(spark, folder, "market_data"), 20)


def fare_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Linear fare-on-miles fit per year and carrier."""
    return sketches.fare_regression(read_table(spark, folder, "market_data"))


# network analytics ------------------------------------------------------------------


def airport_degrees(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Out-, in- and total degree of every node of every graph."""
    return network.airport_degrees(build_graphs(spark, folder, scope))


def top_hub_airports(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """The ten best-connected airports of each graph, ties kept."""
    return network.top_hub_airports(build_graphs(spark, folder, scope), 10)


def carrier_route_overlap(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Airport pairs two carriers both link in the same year."""
    return network.carrier_route_overlap(build_graphs(spark, folder, scope))


def route_changes_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pairs each default carrier added, dropped and kept from one year to the next."""
    scope = GraphScope(years=None, carriers=DEFAULT_CARRIERS)
    graphs = build_graphs(spark, folder, scope)
    years = read_table(spark, folder, "market_data").select(F.col("Year").alias("year")).distinct()
    return network.route_changes_year_over_year(graphs, years)


def carrier_network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mileage profile of every carrier's network in every year."""
    return network.carrier_network_summary(build_graphs(spark, folder, ALL_GRAPHS).stored())


# graph algorithms -----------------------------------------------------------------


def route_components(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Connected components of each graph, named by their smallest node index."""
    return graph_algorithms.connected_components(build_graphs(spark, folder, scope))


def reach_within_two_links(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Airports each airport reaches within one and within two links."""
    return graph_algorithms.reach_within_two(build_graphs(spark, folder, scope))


def airport_pagerank(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """PageRank of every airport within its graph."""
    return graph_algorithms.pagerank(build_graphs(spark, folder, scope))


def minimum_spanning_forest(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Total mileage and size of a minimum spanning forest of each graph."""
    return graph_algorithms.minimum_spanning_forest(build_graphs(spark, folder, scope))


def route_shortest_miles(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Shortest miles and fewest links between every connected airport pair of each graph."""
    return graph_algorithms.shortest_miles(build_graphs(spark, folder, scope))


# passengers and fares --------------------------------------------------------------


def city_pair_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly fares of every city pair, with its largest and its cheapest carrier."""
    return passengers.city_pair_fares(read_table(spark, folder, "market_data"), read_table(spark, folder, "airport_codes"))


def connecting_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Where each carrier's passengers connect, by airport and year."""
    return passengers.connecting_airports(read_table(spark, folder, "market_data"))


def flown_leg_network(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers and miles on every leg flown, by year and carrier."""
    return passengers.flown_leg_network(read_table(spark, folder, "market_data"))


def carrier_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of carriers into city pairs, with fares and passengers before and after."""
    return passengers.carrier_entries(read_table(spark, folder, "market_data"), read_table(spark, folder, "airport_codes"))


def carrier_fare_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's fares against a year earlier, at a constant mix of routes."""
    return fares.carrier_fare_index(read_table(spark, folder, "market_data"))


def round_trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip and one-way fares per airport pair and year."""
    return fares.round_trip_fares(read_table(spark, folder, "market_data"))
