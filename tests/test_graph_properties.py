"""Properties of the graph build on random small inputs made up by Hypothesis.

Reverse-edge removal must equal a sequential walk over the directed edges in
(source, target, description) order that drops an edge when an already kept
edge runs the other way.  Node indices must be dense per graph, and every
link endpoint must be a node.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyroutes.operators.routes import GraphScope, RouteGraphs
from skyroutes.sources.tables import SurveyTables

SCOPE = GraphScope(years=(2019,), carriers=("AA", "BB"))
IDS = [10, 11, 12, 13, 14]

# Airport ids map to codes; ids 13 and 14 share a code, so they merge into one node.
AIRPORTS = [(10, "AAA"), (11, "BBB"), (12, "CCC"), (13, "DDD"), (14, "DDD")]

records = st.lists(
    st.tuples(
        st.sampled_from(["AA", "BB"]),
        st.sampled_from(IDS),
        st.sampled_from(IDS),
        st.one_of(st.none(), st.sampled_from([100.0, 250.5, 900.0])),
    ),
    min_size=1,
    max_size=25,
)
# BB appears once or twice in the carrier dimension (a repeated code doubles edges).
descriptions = st.sampled_from([[("AA", "Alpha"), ("BB", "Beta")], [("AA", "Alpha"), ("BB", "Beta"), ("BB", "Bravo")]])


def first_seen_links(rows, airlines):
    """Kept (carrier, airline, source, target) by walking edges in order."""
    code = dict(AIRPORTS)
    names = {}
    for c, d in airlines:
        names.setdefault(c, []).append(d)
    edges = sorted(
        {(c, d, code[o], code[t]) for c, o, t, _ in rows for d in names[c]},
        key=lambda e: (e[0], e[2], e[3], e[1]),
    )
    kept = []
    for c, d, s, t in edges:
        if any(k[0] == c and k[2] == t and k[3] == s for k in kept):
            continue
        kept.append((c, d, s, t))
    return set(kept)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, airlines=descriptions)
def test_reverse_removal_equals_first_seen_walk(spark, rows, airlines):
    market = spark.createDataFrame(
        [(2019, 1, c, o, t, m, 50.0) for c, o, t, m in rows],
        "Year bigint, Quarter bigint, OpCarrier string, OriginAirportID bigint, DestAirportID bigint, "
        "MktMilesFlown double, MktFare double",
    )
    airports = spark.createDataFrame(
        [(i, c, None, None) for i, c in AIRPORTS],
        "airport_id bigint, airport string, display_airport_name string, display_city_market_name_full string",
    )
    carriers = spark.createDataFrame(airlines, "Code string, Description string")
    graphs = RouteGraphs.from_tables(SurveyTables(market, airports, carriers), SCOPE)

    links = {(r.carrier, r.airline, r.source, r.target) for r in graphs.links.collect()}
    assert links == first_seen_links(rows, airlines)

    nodes = {}
    for r in graphs.nodes.collect():
        nodes.setdefault(r.carrier, {})[r.name] = r["index"]
    for index in nodes.values():
        assert sorted(index.values()) == list(range(len(index)))
        assert sorted(index, key=index.get) == sorted(index)
    for c, _, s, t in links:
        assert s in nodes[c] and t in nodes[c]
