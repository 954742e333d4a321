"""Graph algorithms and sketches against plain-Python computations on collected results.

The route graphs are small once built (bounded by the airport dimension), so
the tests collect each graph's nodes and kept links and solve them directly:
breadth-first search, a dense linear solve for PageRank, Kruskal and Dijkstra.
Sketches are checked against exact counts within their stated error bounds.
"""

from __future__ import annotations

import heapq
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroutes.plans import analytics, graphs
from skyroutes.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def network(request, spark, data_root):
    """(folder, nodes per graph {name: index}, undirected weights per graph {(a, b): [weights]})."""
    folder = os.path.join(data_root, request.param)
    nodes = defaultdict(dict)
    for r in graphs.graph_nodes(spark, folder).collect():
        nodes[(r.year, r.carrier)][r.name] = r["index"]
    links = defaultdict(lambda: defaultdict(list))
    for r in graphs.route_links(spark, folder).collect():
        if r.source == r.target:
            continue
        pair = tuple(sorted((r.source, r.target)))
        links[(r.year, r.carrier)][pair].append(None if r.value is None else int(r.value))
    return folder, nodes, links


def _neighbours(pairs) -> dict[str, set[str]]:
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    return adj


def test_components_match_search(spark, network):
    folder, nodes, links = network
    got = {(r.year, r.carrier, r.name): r.component for r in analytics.route_components(spark, folder).collect()}
    want = {}
    for g, index in nodes.items():
        adj = _neighbours(links[g])
        seen = set()
        for start in index:
            if start in seen:
                continue
            part, stack = {start}, [start]
            while stack:
                for n in adj[stack.pop()]:
                    if n not in part:
                        part.add(n)
                        stack.append(n)
            seen |= part
            label = min(index[n] for n in part)
            want.update({(*g, n): label for n in part})
    assert got == want


def test_pagerank_solves_the_stated_equation(spark, network):
    folder, nodes, links = network
    got = {(r.year, r.carrier, r.name): r.score for r in analytics.airport_pagerank(spark, folder).collect()}
    assert set(got) == {(*g, n) for g, index in nodes.items() for n in index}
    for g, index in nodes.items():
        names = sorted(index, key=index.get)
        pos = {n: i for i, n in enumerate(names)}
        size = len(names)
        adj = _neighbours(links[g])
        m = np.zeros((size, size))
        for u in names:
            if adj[u]:
                for v in adj[u]:
                    m[pos[v], pos[u]] += 1.0 / len(adj[u])
            else:
                m[:, pos[u]] += 1.0 / size
        score = np.linalg.solve(np.eye(size) - 0.85 * m, np.full(size, 0.15 / size))
        for n in names:
            assert got[(*g, n)] == pytest.approx(score[pos[n]], rel=1e-4)


def test_spanning_forest_matches_kruskal(spark, network):
    folder, nodes, links = network
    got = {(r.year, r.carrier): (r.total_weight, r.n_edges) for r in analytics.minimum_spanning_forest(spark, folder).collect()}
    want = {}
    for g, index in nodes.items():
        edges = sorted(
            (min(w for w in ws if w is not None), a, b) for (a, b), ws in links[g].items() if any(w is not None for w in ws)
        )
        parent = {n: n for n in index}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        total = used = 0
        for w, a, b in edges:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
                total += w
                used += 1
        want[g] = (total, used)
    assert got == want


def test_shortest_miles_match_dijkstra(spark, network):
    folder, nodes, links = network
    got = {
        (r.year, r.carrier, r.source, r.target): (r.miles, r.hops)
        for r in analytics.route_shortest_miles(spark, folder).collect()
    }
    want = {}
    for g, index in nodes.items():
        adj = defaultdict(dict)
        for (a, b), ws in links[g].items():
            known = [w for w in ws if w is not None]
            if known:
                adj[a][b] = adj[b][a] = min(known)
        for start in index:
            best = {start: (0, 0)}
            heap = [(0, 0, start)]
            while heap:
                d, h, u = heapq.heappop(heap)
                if best[u] < (d, h):
                    continue
                for v, w in adj[u].items():
                    cand = (d + w, h + 1)
                    if v not in best or cand < best[v]:
                        best[v] = cand
                        heapq.heappush(heap, (*cand, v))
            want.update({(*g, start, t): dh for t, dh in best.items() if t != start})
    assert got == want


# sketches ------------------------------------------------------------------------


def _market(spark, folder):
    return read_table(spark, folder, "market_data")


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_routes_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {
        (r.Year, r.OpCarrier): r.n
        for r in _market(spark, folder)
        .where(F.col("OpCarrier").isNotNull())
        .groupBy("Year", "OpCarrier")
        .agg(F.count_distinct("OriginAirportID", "DestAirportID").alias("n"))
        .collect()
    }
    got = {(r.year, r.carrier): r.n_routes for r in analytics.approx_distinct_routes(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("scale", SCALES)
def test_miles_quantiles_within_rank_tolerance(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    values = defaultdict(list)
    for r in _market(spark, folder).where(F.col("OpCarrier").isNotNull()).select("Year", "OpCarrier", "MktMilesFlown").collect():
        if r.MktMilesFlown is not None and not math.isnan(r.MktMilesFlown):
            values[(r.Year, r.OpCarrier)].append(r.MktMilesFlown)
    got = {(r.year, r.carrier): r for r in analytics.approx_miles_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            slack = 0.01 * n
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (k, q)


@pytest.mark.parametrize("scale", SCALES)
def test_busiest_routes_within_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    market = _market(spark, folder)
    total = market.count()
    exact = Counter({(r.OriginAirportID, r.DestAirportID): r["count"] for r in market.groupBy("OriginAirportID", "DestAirportID").count().collect()})
    got = {(r.origin_id, r.dest_id): r.n_est for r in analytics.approx_busiest_routes(spark, folder).collect()}
    assert len(got) == 20
    for k, n in got.items():
        assert abs(n - exact[k]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for k, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert k in got


@pytest.mark.parametrize("scale", SCALES)
def test_fare_regression_matches_least_squares(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = defaultdict(list)
    for r in _market(spark, folder).where(F.col("OpCarrier").isNotNull()).select("Year", "OpCarrier", "BulkFare", "MktMilesFlown", "MktFare").collect():
        x, y = r.MktMilesFlown, r.MktFare
        if r.BulkFare == 0 and x is not None and y is not None and not math.isnan(x) and not math.isnan(y):
            rows[(r.Year, r.OpCarrier)].append((x, y))
    got = {(r.year, r.carrier): r for r in analytics.fare_regression(spark, folder).collect()}
    assert set(got) == set(rows)
    for k, pts in rows.items():
        xs, ys = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
        out = got[k]
        assert out.n_rows == len(pts)
        if len(set(xs)) < 2:
            assert out.slope is None and out.intercept is None
            continue
        slope, intercept = np.polyfit(xs, ys, 1)
        assert out.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert out.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        total = float(((ys - ys.mean()) ** 2).sum())
        if total == 0:
            assert out.r2 is None
        else:
            resid = float(((ys - (intercept + slope * xs)) ** 2).sum())
            assert out.r2 == pytest.approx(1 - resid / total, rel=1e-6, abs=1e-9)
