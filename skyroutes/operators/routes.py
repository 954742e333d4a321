"""Route graph build: one weighted airport network per graph key.

A graph key is ``(year, carrier)``, or ``(year, quarter, carrier)`` for quarterly
graphs.  The plan touches the fact table exactly once, in a route summary that
aggregates market rows per graph key and airport-id pair with map-side
combining.  Everything after it (dimension joins, node numbering, reverse-edge
removal) works on that summary, whose size is bounded by
graph keys x airport pairs and does not grow with the number of market rows.

Semantics:

* A record is a market row of a selected year and carrier, counted once per
  carrier-dimension row with exactly that code (a code listed twice doubles its
  records; each copy carries its own description).
* An airport id resolves to the code of the dimension row with that id and a
  non-null code.  Ids sharing a code merge into one node.
* Nodes are the codes resolved from either endpoint of a graph's records; an
  edge needs both.  Nodes are numbered 0..n-1 in ascending binary code order.
* Directed edges are distinct (source, target, description) triples weighted by
  mean miles (NULL and NaN ignored).
* Reverse removal walks edges in ascending (source, target, description) order
  and drops an edge when an already kept edge runs the other way.  For a pair
  flown both ways this keeps every edge leaving the smaller code; a one-way
  route keeps its direction; of a self-loop's copies only the one with the
  smallest description survives.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.functions.columns import nan_to_null
from skyroutes.operators.joins import SizeBound
from skyroutes.schemas import DEFAULT_CARRIERS, DEFAULT_YEAR
from skyroutes.session import materialize
from skyroutes.sources.tables import SurveyTables

# Additive measures kept per route; averages are finished after all merges.
SUMMARY_MEASURES = [
    "n_records",
    "n_miles",
    "sum_miles",
    "n_fare",
    "sum_fare",
    "n_fpm",
    "sum_fpm_fare",
    "sum_fpm_miles",
]


@dataclass(frozen=True)
class GraphScope:
    """Which graphs to build.  ``None`` means every year, or every carrier code."""

    years: tuple[int, ...] | None = (DEFAULT_YEAR,)
    carriers: tuple[str, ...] | None = DEFAULT_CARRIERS
    by_quarter: bool = False
    quarters: tuple[int, ...] | None = None

    @property
    def keys(self) -> list[str]:
        return ["year", "quarter", "carrier"] if self.by_quarter else ["year", "carrier"]


DEFAULT_SCOPE = GraphScope()
ALL_GRAPHS = GraphScope(years=None, carriers=None)


def market_records(market: DataFrame, scope: GraphScope) -> DataFrame:
    """Market rows of the scope, projected to what the graphs use.

    Year, quarter and carrier filters reach the Parquet scan as pushed filters.
    """
    rows = market
    if scope.years is not None:
        rows = rows.where(F.col("Year").isin(list(scope.years)))
    if scope.quarters is not None:
        rows = rows.where(F.col("Quarter").isin(list(scope.quarters)))
    if scope.carriers is not None:
        rows = rows.where(F.col("OpCarrier").isin(list(scope.carriers)))
    else:
        rows = rows.where(F.col("OpCarrier").isNotNull())
    cols = [F.col("Year").alias("year")]
    if scope.by_quarter:
        cols.append(F.col("Quarter").alias("quarter"))
    miles = nan_to_null("MktMilesFlown")
    fare = nan_to_null("MktFare")
    return rows.select(
        *cols,
        F.col("OpCarrier").alias("carrier"),
        F.col("OriginAirportID").alias("origin_id"),
        F.col("DestAirportID").alias("dest_id"),
        miles.alias("miles"),
        fare.alias("fare"),
    )


def summarize_routes(records: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate records per graph key and airport-id pair (partial + final aggregate)."""
    usable = F.col("miles").isNotNull() & F.col("fare").isNotNull() & (F.col("miles") > 0)
    return records.groupBy(*keys, "origin_id", "dest_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("miles").alias("n_miles"),
        F.sum("miles").alias("sum_miles"),
        F.count("fare").alias("n_fare"),
        F.sum("fare").alias("sum_fare"),
        F.count(F.when(usable, 1)).alias("n_fpm"),
        F.sum(F.when(usable, F.col("fare"))).alias("sum_fpm_fare"),
        F.sum(F.when(usable, F.col("miles"))).alias("sum_fpm_miles"),
    )


def resolved_airports(airports: DataFrame) -> DataFrame:
    """Airport id to code, for rows whose code is not NULL (codes kept exactly)."""
    return airports.where(F.col("airport").isNotNull()).select("airport_id", "airport")


def airport_attributes(airports: DataFrame) -> DataFrame:
    """Per airport code, the id, name and city of its lowest-id dimension row."""
    best = F.min(
        F.struct(
            "airport_id",
            "display_airport_name",
            "display_city_market_name_full",
        )
    )
    return (
        airports.where(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(best.alias("a"))
        .select(
            F.col("airport").alias("name"),
            F.col("a.airport_id").alias("node_id"),
            F.col("a.display_airport_name").alias("airport_name"),
            F.col("a.display_city_market_name_full").alias("city"),
        )
    )


def known_carriers(airlines: DataFrame) -> DataFrame:
    """Distinct non-NULL carrier codes of the dimension, as column ``carrier``."""
    return airlines.where(F.col("Code").isNotNull()).select(F.col("Code").alias("carrier")).distinct()


def _safe_mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


@dataclass
class RouteGraphs:
    """Lazily built DataFrames describing every graph of a scope.

    Build from the tables with :meth:`from_tables`, or from an already computed
    route summary (for example a streaming aggregate) with :meth:`from_summary`.
    """

    summary: DataFrame
    airports: DataFrame
    airlines: DataFrame
    scope: GraphScope = field(default_factory=GraphScope)
    airport_bound: SizeBound | None = None
    airline_bound: SizeBound | None = None

    @classmethod
    def from_tables(cls, tables: SurveyTables, scope: GraphScope = DEFAULT_SCOPE) -> "RouteGraphs":
        """Summarise the fact table once; every graph branch reads that one summary.

        Records of carriers missing from the dimension are dropped before the
        aggregate (a broadcast semi-join on the map side).  The summary is then
        written once to the shared checkpoint folder: the node, edge and count
        branches each read it, and without the cut Catalyst infers different
        filters per branch and would scan the fact table once per branch.
        """
        airline_bound = SizeBound(tables.airlines)
        known = airline_bound.broadcast(known_carriers(tables.airlines))
        records = market_records(tables.market, scope).join(known, "carrier", "left_semi")
        summary = materialize(summarize_routes(records, scope.keys))
        return cls(
            summary=summary,
            airports=tables.airports,
            airlines=tables.airlines,
            scope=scope,
            airline_bound=airline_bound,
        )

    @classmethod
    def from_summary(
        cls, summary: DataFrame, airports: DataFrame, airlines: DataFrame, scope: GraphScope
    ) -> "RouteGraphs":
        """Build from a route summary (output of :func:`summarize_routes`) of the scope's records."""
        airline_bound = SizeBound(airlines)
        known = airline_bound.broadcast(known_carriers(airlines))
        return cls(
            summary=summary.join(known, "carrier", "left_semi"),
            airports=airports,
            airlines=airlines,
            scope=scope,
            airline_bound=airline_bound,
        )

    def stored(self) -> "RouteGraphs":
        """The same graphs with nodes and edges written once.

        For jobs that derive several things from them: the summary is read
        twice, once for each, however often nodes and edges are used.
        """
        graphs = replace(self)
        graphs.node_rows = materialize(self.node_rows, "graph-nodes")
        graphs.edges = materialize(self.edges, "graph-edges")
        graphs.active = graphs.node_rows.select(*self.keys).distinct()
        return graphs

    def __post_init__(self) -> None:
        if self.airport_bound is None:
            self.airport_bound = SizeBound(self.airports)
        if self.airline_bound is None:
            self.airline_bound = SizeBound(self.airlines)

    @property
    def keys(self) -> list[str]:
        return self.scope.keys

    # dimensions -----------------------------------------------------------------

    @cached_property
    def airport_codes(self) -> DataFrame:
        return self.airport_bound.broadcast(resolved_airports(self.airports))

    @cached_property
    def carrier_rows(self) -> DataFrame:
        """Carrier dimension rows of the scope, repeats kept (they multiply records)."""
        rows = self.airlines.where(F.col("Code").isNotNull())
        if self.scope.carriers is not None:
            rows = rows.where(F.col("Code").isin(list(self.scope.carriers)))
        return self.airline_bound.broadcast(rows.select("Code", "Description"))

    @cached_property
    def attributes(self) -> DataFrame:
        return self.airport_bound.broadcast(airport_attributes(self.airports))

    # graphs ---------------------------------------------------------------------

    @cached_property
    def active(self) -> DataFrame:
        """Graph keys that exist: selected carriers in the dimension with at least one record.

        The summary holds only records of carriers present in the dimension.
        """
        return self.summary.select(*self.keys).distinct()

    @cached_property
    def labels(self) -> DataFrame:
        """Each graph's airline name: the greatest description of its code."""
        names = self.carrier_rows.groupBy(F.col("Code").alias("carrier")).agg(
            F.max("Description").alias("airline")
        )
        return self.active.join(names, "carrier").select(*self.keys, "airline")

    @cached_property
    def node_rows(self) -> DataFrame:
        """The nodes, and a last row without a name for graphs with an airport id that has no code.

        So every graph has a row, also one without any node.
        """
        ends = (
            self.summary.select(*self.keys, F.explode(F.array("origin_id", "dest_id")).alias("airport_id"))
            .distinct()
        )
        names = ends.join(self.airport_codes, "airport_id", "left").select(
            *self.keys, F.col("airport").alias("name")
        ).distinct()
        order = Window.partitionBy(*self.keys).orderBy(F.col("name").asc_nulls_last())
        return names.select(
            *self.keys,
            "name",
            (F.row_number().over(order) - 1).cast("bigint").alias("index"),
            F.lit(1).cast("int").alias("group"),
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """One row per (graph, airport code) with a dense 0-based index in code order."""
        return self.node_rows.where(F.col("name").isNotNull())

    @cached_property
    def edges(self) -> DataFrame:
        """Directed edges per (graph, description, source, target) with merged measures."""
        origin = self.airport_codes.select(
            F.col("airport_id").alias("origin_id"), F.col("airport").alias("source")
        )
        dest = self.airport_codes.select(
            F.col("airport_id").alias("dest_id"), F.col("airport").alias("target")
        )
        carriers = self.carrier_rows.select(
            F.col("Code").alias("carrier"), F.col("Description").alias("airline")
        )
        joined = self.summary.join(origin, "origin_id").join(dest, "dest_id").join(carriers, "carrier")
        merged = joined.groupBy(*self.keys, "airline", "source", "target").agg(
            *[F.sum(m).alias(m) for m in SUMMARY_MEASURES]
        )
        return merged.select(
            *self.keys,
            "airline",
            "source",
            "target",
            _safe_mean("sum_miles", "n_miles").alias("miles"),
            _safe_mean("sum_fare", "n_fare").alias("fare"),
            *SUMMARY_MEASURES,
        )

    @cached_property
    def links(self) -> DataFrame:
        """Directed edges that survive reverse removal (see module notes)."""
        pair = Window.partitionBy(
            *self.keys,
            F.least("source", "target"),
            F.greatest("source", "target"),
        ).orderBy(F.col("source"), F.when(F.col("source") == F.col("target"), F.col("airline")))
        return self.edges.withColumn("_first", F.rank().over(pair) == 1).where("_first").drop("_first")

    @cached_property
    def counts(self) -> DataFrame:
        """Per graph: nodes, directed edges before reverse removal, kept links."""
        n_nodes = self.nodes.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n_nodes"))
        n_edges = self.edges.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n_directed_edges"))
        n_links = self.links.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n_links"))
        out = self.active.join(n_nodes, self.keys, "left").join(n_edges, self.keys, "left")
        out = out.join(n_links, self.keys, "left")
        return out.select(
            *self.keys,
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_nodes", "n_directed_edges", "n_links")],
        )

    @cached_property
    def indexed_links(self) -> DataFrame:
        """Kept links with both endpoints replaced by their node index."""
        src = self.nodes.select(*self.keys, F.col("name").alias("source"), F.col("index").alias("source_index"))
        dst = self.nodes.select(*self.keys, F.col("name").alias("target"), F.col("index").alias("target_index"))
        return self.links.join(src, [*self.keys, "source"]).join(dst, [*self.keys, "target"])

    def edge_rows(self) -> DataFrame:
        """The indexed network: one row per kept link, weight = mean miles truncated toward zero."""
        return self.indexed_links.select(
            *self.keys,
            "source_index",
            "target_index",
            F.col("miles").cast("bigint").alias("weight"),
        )
