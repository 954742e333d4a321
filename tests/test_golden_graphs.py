"""Golden route graphs built from small hand-made tables.

The tables are invented for the test: six airports, four carriers and twelve
itineraries chosen to exercise every graph rule (repeats, NULL miles,
truncation, one-way routes, self-loops, unknown airports, empty graphs).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyroutes.operators import exports
from skyroutes.operators.routes import GraphScope, RouteGraphs
from skyroutes.sources.tables import SurveyTables

MARKET = [
    # ItinID, Year, Quarter, OpCarrier, OriginAirportID, DestAirportID, MktMilesFlown, MktFare
    (1, 2019, 1, "UA", 1, 2, 900.0, 200.0),
    (1, 2019, 1, "UA", 2, 1, 1000.0, 220.0),
    (2, 2019, 2, "UA", 1, 2, 903.0, 300.0),
    (3, 2019, 2, "UA", 1, 2, None, 100.0),
    (4, 2019, 3, "UA", 3, 1, 1200.0, 150.0),
    (5, 2019, 3, "UA", 4, 4, 50.0, 80.0),
    (6, 2019, 4, "UA", 5, 99, 700.0, 120.0),
    (7, 2018, 4, "UA", 1, 3, 1190.0, 140.0),
    (8, 2019, 1, "B6", 1, 2, 940.0, 90.0),
    (9, 2019, 1, "DL", 1, 2, 950.0, 95.0),
    (10, 2019, 1, "WN", 3, 2, 1750.0, 180.0),
    (11, 2019, 1, "AA", 2, 99, 400.0, 60.0),
]
MARKET_SCHEMA = (
    "ItinID bigint, Year bigint, Quarter bigint, OpCarrier string, OriginAirportID bigint, "
    "DestAirportID bigint, MktMilesFlown double, MktFare double"
)
AIRPORTS = [
    (1, "ATL", "Alder Field", "Atlanta, GA"),
    (2, "BOS", "Beech Field", "Boston, MA"),
    (3, "DEN", "Dogwood Field", "Denver, CO"),
    (4, "JFK", "Juniper Field", "New York, NY"),
    (5, "SEA", "Spruce Field", None),
    (6, "MIA", "Maple Field", "Miami, FL"),
]
AIRPORT_SCHEMA = "airport_id bigint, airport string, display_airport_name string, display_city_market_name_full string"
AIRLINES = [("UA", "Umber Air"), ("WN", "West Wind"), ("AA", "Amber Air"), ("B6", "Birch Six")]
AIRLINE_SCHEMA = "Code string, Description string"

EXPECTED = {
    "2019_Amber Air_1_0_miles.text": "\n",
    "2019_Umber Air_5_4_miles.text": (
        "\nedges.push_back(edge{0,1,901});\nedges.push_back(edge{2,0,1200});\nedges.push_back(edge{3,3,50});\n"
    ),
    "2019_West Wind_2_1_miles.text": "\nedges.push_back(edge{1,0,1750});\n",
}


def tables(spark, market=MARKET, airports=AIRPORTS, airlines=AIRLINES):
    return SurveyTables(
        market=spark.createDataFrame(market, MARKET_SCHEMA),
        airports=spark.createDataFrame(airports, AIRPORT_SCHEMA),
        airlines=spark.createDataFrame(airlines, AIRLINE_SCHEMA),
    )


def objects(spark, **kw):
    graphs = RouteGraphs.from_tables(tables(spark, **kw), GraphScope())
    return {r.file_name: r.body for r in exports.edge_list_objects(graphs).collect()}, graphs


def test_golden_edge_lists(spark):
    got, graphs = objects(spark)
    assert got == EXPECTED
    nodes = {(r.carrier, r.name): r["index"] for r in graphs.nodes.collect()}
    assert nodes == {
        ("UA", "ATL"): 0, ("UA", "BOS"): 1, ("UA", "DEN"): 2, ("UA", "JFK"): 3, ("UA", "SEA"): 4,
        ("WN", "BOS"): 0, ("WN", "DEN"): 1, ("AA", "BOS"): 0,
    }


def test_code_with_two_descriptions_doubles_edges_but_not_self_loop(spark):
    _, graphs = objects(spark, airlines=AIRLINES + [("UA", "Umber Air (2)")])
    counts = {r.carrier: (r.n_nodes, r.n_directed_edges, r.n_links) for r in graphs.counts.collect()}
    assert counts["UA"] == (5, 8, 5)
    loops = [r for r in graphs.links.collect() if r.carrier == "UA" and r.source == r.target]
    assert [r.airline for r in loops] == ["Umber Air"]


def test_ids_sharing_a_code_merge(spark):
    got, graphs = objects(spark, airports=AIRPORTS + [(99, "ATL", "Alder Two", None)])
    ua = {(r.source, r.target) for r in graphs.links.collect() if r.carrier == "UA"}
    assert ("SEA", "ATL") in ua
    aa = {(r.source, r.target) for r in graphs.links.collect() if r.carrier == "AA"}
    assert aa == {("BOS", "ATL")}
    assert {r.name for r in graphs.nodes.collect() if r.carrier == "UA"} == {"ATL", "BOS", "DEN", "JFK", "SEA"}


def test_all_null_miles_keeps_link_but_omits_line(spark):
    market = [r if r[0] != 10 else r[:6] + (None, r[7]) for r in MARKET]
    got, graphs = objects(spark, market=market)
    assert got["2019_West Wind_2_1_miles.text"] == "\n"
    wn = [r for r in graphs.links.collect() if r.carrier == "WN"]
    assert len(wn) == 1 and wn[0].miles is None


def test_null_airport_code_is_not_a_node(spark):
    got, _ = objects(spark, airports=AIRPORTS + [(99, None, "Nowhere", None)])
    assert got == EXPECTED


def test_path_separator_in_name(spark):
    got, _ = objects(spark, airlines=[("UA", "Umber/Air")] + AIRLINES[1:])
    assert "2019_Umber_Air_5_4_miles.text" in got


def test_empty_market_gives_no_graphs(spark):
    got, _ = objects(spark, market=[])
    assert got == {}


def test_nan_miles_are_ignored(spark):
    market = MARKET + [(12, 2019, 1, "WN", 3, 2, float("nan"), 1.0)]
    got, _ = objects(spark, market=market)
    assert got["2019_West Wind_2_1_miles.text"] == "\nedges.push_back(edge{1,0,1750});\n"


def test_results_ignore_input_order_and_partitioning(spark):
    t = tables(spark)
    shuffled = SurveyTables(
        market=t.market.repartition(7, "ItinID").orderBy(F.rand(3)),
        airports=t.airports.repartition(3),
        airlines=t.airlines.orderBy(F.desc("Code")),
    )
    graphs = RouteGraphs.from_tables(shuffled, GraphScope())
    got = {r.file_name: r.body for r in exports.edge_list_objects(graphs).collect()}
    assert got == EXPECTED


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_graph_invariants(spark, data_root, scale):
    from skyroutes.plans.graphs import build_graphs

    graphs = build_graphs(spark, f"{data_root}/{scale}")
    nodes = graphs.nodes.collect()
    by_graph = {}
    for r in nodes:
        by_graph.setdefault(r.carrier, []).append((r.name, r["index"]))
    for rows in by_graph.values():
        names = [n for n, _ in sorted(rows, key=lambda x: x[1])]
        assert [i for _, i in sorted(rows, key=lambda x: x[1])] == list(range(len(rows)))
        assert names == sorted(names, key=lambda s: s.encode("utf-8"))
    links = graphs.links.collect()
    kept = {(r.carrier, r.source, r.target) for r in links}
    for c, s, t in kept:
        if s != t:
            assert (c, t, s) not in kept
        assert (s in dict(by_graph[c])) and (t in dict(by_graph[c]))
