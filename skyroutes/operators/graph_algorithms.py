"""Graph algorithms on the route networks, read as undirected graphs.

Every route graph is bounded by the airport dimension: at most one node per
airport code and one link per code pair and carrier description, however many
market rows stand behind it.

* Connected components and two-link reach are pure DataFrame jobs (iterative
  min-label propagation; neighbour bitmaps OR-ed along links), so they scale
  with the number of links and never materialise per-node pair lists.
* PageRank, minimum spanning forests and all-pairs shortest miles need the
  whole graph's topology at once.  They run per graph with ``applyInPandas``:
  Spark shuffles each graph's links to one task (graphs are independent, so all
  of them run in parallel) and numpy solves it; a graph holds at most
  airports^2 links, which the dimension bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.operators.routes import RouteGraphs
from skyroutes.session import checkpoint_small, materialize
from skyroutes.session import ship_package

DAMPING = 0.85


def undirected_links(graphs: RouteGraphs, weighted: bool = False) -> DataFrame:
    """Kept links as node-index pairs in both directions, self-loops removed.

    With ``weighted`` only links with a weight remain, and the least weight of
    a pair's copies is kept.
    """
    keys = graphs.keys
    links = graphs.indexed_links.where(F.col("source_index") != F.col("target_index"))
    cols = [*keys, F.col("source_index").alias("u"), F.col("target_index").alias("v")]
    if not weighted:
        one = links.select(*cols)
        both = one.unionByName(one.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        return both.distinct()
    one = links.where(F.col("miles").isNotNull()).select(*cols, F.col("miles").cast("bigint").alias("w"))
    both = one.unionByName(one.select(*keys, F.col("v").alias("u"), F.col("u").alias("v"), "w"))
    return both.groupBy(*keys, "u", "v").agg(F.min("w").alias("w"))


def connected_components(graphs: RouteGraphs) -> DataFrame:
    """Each node's component, named by the smallest node index in it.

    Min-label propagation: every round a node takes the smallest label among
    itself and its neighbours; it stops when no label changes.  Each round's
    labels are checkpointed, which keeps the plan from growing.
    """
    keys = graphs.keys
    adj = materialize(undirected_links(graphs))
    labels = checkpoint_small(
        graphs.nodes.select(*keys, "name", F.col("index").alias("node"), F.col("index").alias("label"))
    )
    while True:
        offers = (
            adj.join(labels.select(*keys, F.col("node").alias("u"), F.col("label").alias("offer")), [*keys, "u"])
            .groupBy(*keys, F.col("v").alias("node"))
            .agg(F.min("offer").alias("offer"))
        )
        step = labels.join(offers, [*keys, "node"], "left").select(
            *keys,
            "name",
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("moved"),
        )
        step = checkpoint_small(step)
        moved = step.where("moved").limit(1).count()
        labels = step.drop("moved")
        if not moved:
            break
    return labels.select(*keys, "name", F.col("label").cast("bigint").alias("component"))


def reach_within_two(graphs: RouteGraphs) -> DataFrame:
    """Per node: distinct neighbours, and distinct other nodes within two links.

    Neighbour sets are Spark bitmaps over node positions; the two-link set of a
    node is the OR of its neighbours' bitmaps and its own, so the job emits one
    row per link rather than one per pair of neighbours.
    """
    keys = graphs.keys
    adj = undirected_links(graphs)
    pos = F.col("v") + 1
    neighbours = adj.groupBy(*keys, "u", F.bitmap_bucket_number(pos).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(pos)).alias("bm")
    )
    neighbours = materialize(neighbours)
    via = adj.join(
        neighbours.select(*keys, F.col("u").alias("v"), "bucket", "bm"), [*keys, "v"]
    ).select(*keys, "u", "bucket", "bm")
    two = via.unionByName(neighbours).groupBy(*keys, "u", "bucket").agg(F.bitmap_or_agg("bm").alias("bm"))
    n_one = neighbours.groupBy(*keys, "u").agg(F.sum(F.bitmap_count("bm")).alias("n_one"))
    n_two = two.groupBy(*keys, "u").agg(F.sum(F.bitmap_count("bm")).alias("n_two"))
    nodes = graphs.nodes.select(*keys, "name", F.col("index").alias("u"))
    out = nodes.join(n_one, [*keys, "u"], "left").join(n_two, [*keys, "u"], "left")
    one = F.coalesce(F.col("n_one"), F.lit(0))
    # a node with a neighbour reaches itself back in two links; it does not count
    two_count = F.coalesce(F.col("n_two"), F.lit(0)) - F.when(one > 0, 1).otherwise(0)
    return out.select(*keys, "name", one.cast("bigint").alias("n_one"), two_count.cast("bigint").alias("n_two"))


def _graph_parts(graphs: RouteGraphs, weighted: bool) -> DataFrame:
    """Nodes and undirected links of every graph as one frame, ready to group by graph."""
    ship_package(graphs.summary.sparkSession)
    keys = graphs.keys
    nodes = graphs.nodes.select(
        *keys,
        F.lit("n").alias("kind"),
        F.col("index").alias("u"),
        F.lit(None).cast("bigint").alias("v"),
        F.lit(None).cast("bigint").alias("w"),
        "name",
    )
    adj = undirected_links(graphs, weighted)
    if not weighted:
        adj = adj.withColumn("w", F.lit(None).cast("bigint"))
    links = adj.select(*keys, F.lit("e").alias("kind"), "u", "v", "w", F.lit(None).cast("string").alias("name"))
    return nodes.unionByName(links)


def _split(pdf: pd.DataFrame):
    nodes = pdf[pdf["kind"] == "n"].sort_values("u")
    links = pdf[pdf["kind"] == "e"]
    return nodes, links


def _pagerank_solve(keys: list[str]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, links = _split(pdf)
        n = len(nodes)
        if n == 0:
            return pd.DataFrame(columns=[*keys, "name", "score"])
        u = links["u"].to_numpy(dtype=np.int64)
        v = links["v"].to_numpy(dtype=np.int64)
        deg = np.bincount(u, minlength=n).astype(float)
        m = np.zeros((n, n))
        np.add.at(m, (v, u), 1.0 / deg[u])
        dangling = (deg == 0).astype(float)
        a = np.eye(n) - DAMPING * m - (DAMPING / n) * np.outer(np.ones(n), dangling)
        score = np.linalg.solve(a, np.full(n, (1.0 - DAMPING) / n))
        score = score / score.sum()
        out = pd.DataFrame({"name": nodes["name"].to_numpy(), "score": score[nodes["u"].to_numpy(dtype=np.int64)]})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "name", "score"]]

    return solve


def pagerank(graphs: RouteGraphs) -> DataFrame:
    """PageRank (damping 0.85, dangling mass spread evenly) of every node, solved exactly per graph."""
    keys = graphs.keys
    schema = ", ".join([f"{k} {'string' if k == 'carrier' else 'bigint'}" for k in keys] + ["name string", "score double"])
    return _graph_parts(graphs, weighted=False).groupBy(*keys).applyInPandas(_pagerank_solve(keys), schema)


def _forest_solve(keys: list[str]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, links = _split(pdf)
        n = int(nodes["u"].max()) + 1 if len(nodes) else 0
        parent = list(range(n))

        def find(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        one_way = links[links["u"] < links["v"]].sort_values(["w", "u", "v"])
        total = 0
        used = 0
        for a, b, w in zip(one_way["u"].to_numpy(), one_way["v"].to_numpy(), one_way["w"].to_numpy()):
            ra, rb = find(int(a)), find(int(b))
            if ra != rb:
                parent[ra] = rb
                total += int(w)
                used += 1
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(total_weight=total, n_edges=used)
        return pd.DataFrame([row])

    return solve


def minimum_spanning_forest(graphs: RouteGraphs) -> DataFrame:
    """Least total weight connecting what each graph connects (Kruskal per graph)."""
    keys = graphs.keys
    schema = ", ".join(
        [f"{k} {'string' if k == 'carrier' else 'bigint'}" for k in keys] + ["total_weight bigint", "n_edges bigint"]
    )
    forests = _graph_parts(graphs, weighted=True).groupBy(*keys).applyInPandas(_forest_solve(keys), schema)
    out = graphs.active.join(forests, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("total_weight"), F.lit(0)).cast("bigint").alias("total_weight"),
        F.coalesce(F.col("n_edges"), F.lit(0)).cast("bigint").alias("n_edges"),
    )


def _shortest_solve(keys: list[str]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, links = _split(pdf)
        n = len(nodes)
        cols = [*keys, "source", "target", "miles", "hops"]
        if n < 2 or links.empty:
            return pd.DataFrame(columns=cols)
        inf = np.iinfo(np.int64).max // 4
        dist = np.full((n, n), inf, dtype=np.int64)
        hops = np.full((n, n), inf, dtype=np.int64)
        u = links["u"].to_numpy(dtype=np.int64)
        v = links["v"].to_numpy(dtype=np.int64)
        w = links["w"].to_numpy(dtype=np.int64)
        np.minimum.at(dist, (u, v), w)
        hops[dist < inf] = 1
        np.fill_diagonal(dist, 0)
        np.fill_diagonal(hops, 0)
        for k in range(n):
            nd = dist[:, k : k + 1] + dist[k : k + 1, :]
            nh = hops[:, k : k + 1] + hops[k : k + 1, :]
            better = (nd < dist) | ((nd == dist) & (nh < hops))
            dist = np.where(better, nd, dist)
            hops = np.where(better, nh, hops)
        names = nodes["name"].to_numpy()
        order = nodes["u"].to_numpy(dtype=np.int64)
        dist = dist[np.ix_(order, order)]
        hops = hops[np.ix_(order, order)]
        i, j = np.nonzero((dist < inf) & ~np.eye(n, dtype=bool))
        out = pd.DataFrame({"source": names[i], "target": names[j], "miles": dist[i, j], "hops": hops[i, j]})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[cols]

    return solve


def shortest_miles(graphs: RouteGraphs) -> DataFrame:
    """Least total miles between every ordered pair of connected nodes, and the fewest links at that length."""
    keys = graphs.keys
    schema = ", ".join(
        [f"{k} {'string' if k == 'carrier' else 'bigint'}" for k in keys]
        + ["source string", "target string", "miles bigint", "hops bigint"]
    )
    return _graph_parts(graphs, weighted=True).groupBy(*keys).applyInPandas(_shortest_solve(keys), schema)
