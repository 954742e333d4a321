"""Network analytics over built route graphs: degrees, hubs, overlap, change, profile.

Inputs are the bounded graph tables of :class:`RouteGraphs` (nodes and kept
links), never raw market rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.operators.routes import RouteGraphs


def airport_degrees(graphs: RouteGraphs) -> DataFrame:
    """Out-, in- and total degree of every node over kept links (copies counted)."""
    keys = graphs.keys
    ends = graphs.links.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("source").alias("name"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("target").alias("name"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e"),
    ).select(*keys, "e.*")
    deg = ends.groupBy(*keys, "name").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
    out = graphs.nodes.select(*keys, "name").join(deg, [*keys, "name"], "left")
    o = F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint")
    i = F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint")
    return out.select(*keys, "name", o.alias("out_degree"), i.alias("in_degree"), (o + i).alias("degree"))


def top_hub_airports(graphs: RouteGraphs, k: int = 10) -> DataFrame:
    """Nodes ranked by degree within their graph; rank <= k, ties kept."""
    keys = graphs.keys
    order = Window.partitionBy(*keys).orderBy(F.col("degree").desc())
    ranked = airport_degrees(graphs).select(*keys, "name", "degree", F.rank().over(order).cast("bigint").alias("rank"))
    return ranked.where(F.col("rank") <= k)


def pair_sets(graphs: RouteGraphs) -> DataFrame:
    """Unordered airport pairs {source, target} of each graph's kept links, once each."""
    keys = graphs.keys
    return graphs.links.select(
        *keys, F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")
    ).distinct()


def carrier_route_overlap(graphs: RouteGraphs) -> DataFrame:
    """Shared airport pairs and Jaccard similarity for each pair of active carriers in a year."""
    pairs = pair_sets(graphs)
    sizes = graphs.active.join(
        pairs.groupBy("year", "carrier").agg(F.count(F.lit(1)).alias("n")), ["year", "carrier"], "left"
    ).select("year", "carrier", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    left = pairs.select("year", F.col("carrier").alias("carrier_a"), "a", "b")
    right = pairs.select("year", F.col("carrier").alias("carrier_b"), "a", "b")
    shared = (
        left.join(right, ["year", "a", "b"])
        .where(F.col("carrier_a") < F.col("carrier_b"))
        .groupBy("year", "carrier_a", "carrier_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    sa = sizes.select("year", F.col("carrier").alias("carrier_a"), F.col("n").alias("n_a"))
    sb = sizes.select("year", F.col("carrier").alias("carrier_b"), F.col("n").alias("n_b"))
    combos = sa.join(sb, "year").where(F.col("carrier_a") < F.col("carrier_b"))
    out = combos.join(shared, ["year", "carrier_a", "carrier_b"], "left")
    n_shared = F.coalesce(F.col("n_shared"), F.lit(0)).cast("bigint")
    union = F.col("n_a") + F.col("n_b") - n_shared
    return out.select(
        "year",
        "carrier_a",
        "carrier_b",
        "n_a",
        "n_b",
        n_shared.alias("n_shared"),
        F.when(union != 0, n_shared / union).alias("jaccard"),
    )


def route_changes_year_over_year(graphs: RouteGraphs, years: DataFrame) -> DataFrame:
    """Per carrier and year, pairs added, dropped and kept relative to the previous year.

    ``years`` lists the survey years (column ``year``); a row needs both the
    year and the year before it in that list, and the carrier active in one
    of the two.
    """
    pairs = pair_sets(graphs)
    cur = pairs.select("carrier", "year", "a", "b", F.lit(True).alias("now"))
    prev = pairs.select("carrier", (F.col("year") + 1).alias("year"), "a", "b", F.lit(True).alias("before"))
    both = cur.join(prev, ["carrier", "year", "a", "b"], "full_outer")
    changes = both.groupBy("carrier", "year").agg(
        F.count(F.when(F.col("now") & F.col("before").isNull(), 1)).alias("n_added"),
        F.count(F.when(F.col("before") & F.col("now").isNull(), 1)).alias("n_dropped"),
        F.count(F.when(F.col("now") & F.col("before"), 1)).alias("n_kept"),
    )
    active = graphs.active.select("carrier", "year")
    candidates = active.union(active.select("carrier", (F.col("year") + 1).alias("year"))).distinct()
    known = years.select("year").distinct()
    candidates = candidates.join(known, "year", "left_semi").join(
        known.select((F.col("year") + 1).alias("year")), "year", "left_semi"
    )
    out = candidates.join(changes, ["carrier", "year"], "left")
    return out.select(
        "carrier",
        "year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_added", "n_dropped", "n_kept")],
    )


def carrier_network_summary(graphs: RouteGraphs) -> DataFrame:
    """Per graph: nodes, kept links, self-loops and the truncated-weight profile."""
    keys = graphs.keys
    weight = F.col("miles").cast("bigint")
    stats = graphs.links.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("source") == F.col("target"), 1)).alias("n_self_loops"),
        F.sum(weight).alias("total_weight"),
        F.max(weight).alias("max_weight"),
    )
    out = graphs.counts.select(*keys, "n_nodes").join(stats, keys, "left")
    return out.select(
        *keys,
        "n_nodes",
        F.coalesce(F.col("n_links"), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(F.col("n_self_loops"), F.lit(0)).cast("bigint").alias("n_self_loops"),
        F.coalesce(F.col("total_weight"), F.lit(0)).cast("bigint").alias("total_weight"),
        F.col("max_weight").cast("bigint").alias("max_weight"),
    )
