"""Route graph jobs: each takes (spark, folder of survey tables) and returns a DataFrame.

The default scope is survey year 2019 and carriers UA, WN, AA, DL, AS; every job
also accepts an explicit :class:`GraphScope`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.functions.columns import nan_to_null
from skyroutes.operators import exports
from skyroutes.operators.routes import (
    ALL_GRAPHS,
    DEFAULT_SCOPE,
    GraphScope,
    RouteGraphs,
    market_records,
    resolved_airports,
)
from skyroutes.operators.joins import broadcast_if_small
from skyroutes.schemas import DEFAULT_CARRIERS, DEFAULT_YEAR
from skyroutes.sources.tables import SurveyTables


def build_graphs(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> RouteGraphs:
    return RouteGraphs.from_tables(SurveyTables.load(spark, folder), scope)


def existing_graphs(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> RouteGraphs:
    """Which graphs the records give, without summarising routes: has ``active`` and ``labels`` only."""
    tables = SurveyTables.load(spark, folder)
    found = market_records(tables.market, scope).select(*scope.keys).distinct()
    return RouteGraphs.from_summary(found, tables.airports, tables.airlines, scope)


def route_graph_edges(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """The indexed route network of each graph: one row per kept link, truncated mean miles."""
    return build_graphs(spark, folder, scope).edge_rows()


def route_graphs_every_year_and_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed networks for every survey year and every carrier code in the dimension."""
    return route_graph_edges(spark, folder, ALL_GRAPHS)


def quarterly_route_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """One indexed network per (year, quarter, carrier) for quarters 1-4 of the default year."""
    scope = GraphScope(by_quarter=True, quarters=(1, 2, 3, 4))
    return route_graph_edges(spark, folder, scope)


def graph_nodes(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Airports of each graph numbered densely in ascending code order."""
    graphs = build_graphs(spark, folder, scope)
    return graphs.nodes.select(*graphs.keys, "name", "index", "group")


def active_carriers(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Which graphs exist: selected carriers in the dimension with a record in the year."""
    graphs = existing_graphs(spark, folder, scope)
    return graphs.active.select("year", F.col("carrier").alias("operating_airline_code"))


def graph_label(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Each graph's airline name: the greatest description of its carrier code."""
    return existing_graphs(spark, folder, scope).labels


def endpoint_airports(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct origin and destination airports of each graph; the other end need not resolve."""
    graphs = build_graphs(spark, folder, scope)
    ends = graphs.summary.select(
        *graphs.keys,
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("origin_id").alias("airport_id")),
                F.struct(F.lit("destination").alias("role"), F.col("dest_id").alias("airport_id")),
            )
        ).alias("e"),
    ).select(*graphs.keys, "e.role", "e.airport_id").distinct()
    return (
        ends.join(graphs.airport_codes, "airport_id")
        .select(*graphs.keys, "role", "airport")
        .distinct()
    )


def route_avg_miles(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Mean miles per directed route and description, before reverse routes are dropped."""
    graphs = build_graphs(spark, folder, scope)
    return graphs.edges.select(
        *graphs.keys, "airline", "source", "target", "miles", "n_records", "n_miles"
    )


def route_links(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Kept links by airport code with untruncated mean miles."""
    graphs = build_graphs(spark, folder, scope)
    return graphs.links.select(*graphs.keys, "airline", "source", "target", F.col("miles").alias("value"))


def route_fare_links(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Kept links (chosen as for miles) weighted by mean market fare."""
    graphs = build_graphs(spark, folder, scope)
    return graphs.links.select(*graphs.keys, "airline", "source", "target", F.col("fare").alias("value"))


def graph_counts(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Nodes, directed edges before reverse removal, and kept links per graph."""
    return build_graphs(spark, folder, scope).counts


def edge_lines(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """One C++ edge statement per kept link with a weight."""
    return exports.edge_lines(build_graphs(spark, folder, scope))


def graph_file_names(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Export object name per graph, flagged when it clashes with another graph's."""
    return exports.file_names(build_graphs(spark, folder, scope))


def graph_document(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """One nested record per graph: nodes, links and airline name."""
    return exports.graph_documents(build_graphs(spark, folder, scope))


def node_labels(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Each node labelled '<airport name>-<city market>' (a NULL part printed empty)."""
    graphs = build_graphs(spark, folder, scope)
    joined = graphs.nodes.join(graphs.attributes, "name", "left")
    label = F.concat(
        F.coalesce(F.col("airport_name"), F.lit("")), F.lit("-"), F.coalesce(F.col("city"), F.lit(""))
    )
    return joined.select(*graphs.keys, "name", "index", label.alias("label"))


def node_ids(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Each node with the lowest airport id holding its code."""
    graphs = build_graphs(spark, folder, scope)
    joined = graphs.nodes.join(graphs.attributes, "name", "left")
    return joined.select(*graphs.keys, "name", "index", "node_id")


def enrich_links(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Kept links with both endpoints' ids, names and cities."""
    graphs = build_graphs(spark, folder, scope)
    attrs = graphs.attributes
    src = attrs.select(
        F.col("name").alias("source"),
        F.col("node_id").alias("src_id"),
        F.col("airport_name").alias("src_name"),
        F.col("city").alias("src_city"),
    )
    dst = attrs.select(
        F.col("name").alias("target"),
        F.col("node_id").alias("dst_id"),
        F.col("airport_name").alias("dst_name"),
        F.col("city").alias("dst_city"),
    )
    out = graphs.links.join(src, "source", "left").join(dst, "target", "left")
    return out.select(
        *graphs.keys,
        "airline",
        "source",
        "target",
        F.col("miles").alias("value"),
        "src_id",
        "src_name",
        "src_city",
        "dst_id",
        "dst_name",
        "dst_city",
    )


def fare_per_mile_by_route(spark: SparkSession, folder: str, scope: GraphScope = DEFAULT_SCOPE) -> DataFrame:
    """Fare per mile on each directed route, over records with both values and positive miles."""
    graphs = build_graphs(spark, folder, scope)
    ratio = F.when(F.col("n_fpm") > 0, F.col("sum_fpm_fare") / F.col("sum_fpm_miles"))
    return graphs.edges.select(
        *graphs.keys,
        "airline",
        "source",
        "target",
        F.col("n_fpm").cast("bigint").alias("n_used"),
        ratio.alias("fare_per_mile"),
    )


def market_star_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every market record joined to its carrier rows and both resolved airports."""
    tables = SurveyTables.load(spark, folder)
    codes = broadcast_if_small(resolved_airports(tables.airports))
    carriers = broadcast_if_small(
        tables.airlines.where(F.col("Code").isNotNull()).select(
            F.col("Code").alias("OpCarrier"), F.col("Description").alias("airline")
        )
    )
    origin = codes.select(F.col("airport_id").alias("OriginAirportID"), F.col("airport").alias("source"))
    dest = codes.select(F.col("airport_id").alias("DestAirportID"), F.col("airport").alias("target"))
    joined = tables.market.join(carriers, "OpCarrier").join(origin, "OriginAirportID").join(dest, "DestAirportID")
    return joined.select(
        "MktID",
        F.col("Year").alias("year"),
        F.col("Quarter").alias("quarter"),
        F.col("OpCarrier").alias("carrier"),
        "airline",
        "source",
        "target",
        nan_to_null("MktMilesFlown").alias("miles"),
        nan_to_null("MktFare").alias("fare"),
    )


__all__ = [
    "DEFAULT_CARRIERS",
    "DEFAULT_YEAR",
    "active_carriers",
    "build_graphs",
    "edge_lines",
    "endpoint_airports",
    "enrich_links",
    "existing_graphs",
    "fare_per_mile_by_route",
    "graph_counts",
    "graph_document",
    "graph_file_names",
    "graph_label",
    "graph_nodes",
    "market_star_rows",
    "node_ids",
    "node_labels",
    "quarterly_route_graphs",
    "route_avg_miles",
    "route_fare_links",
    "route_graph_edges",
    "route_graphs_every_year_and_carrier",
    "route_links",
]
