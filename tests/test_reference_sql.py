"""Each job against its reference SQL in DuckDB, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from skyroutes.plans import analytics, exports, graph_sql, graphs, quality_sql
from tests.conftest import assert_same_rows, duck_rows

PAIRS = [
    (graphs.route_graph_edges, graph_sql.ROUTE_GRAPH_EDGES_SQL),
    (graphs.graph_nodes, graph_sql.GRAPH_NODES_SQL),
    (graphs.active_carriers, graph_sql.ACTIVE_CARRIERS_SQL),
    (graphs.endpoint_airports, graph_sql.ENDPOINT_AIRPORTS_SQL),
    (graphs.route_avg_miles, graph_sql.ROUTE_AVG_MILES_SQL),
    (graphs.route_links, graph_sql.ROUTE_LINKS_SQL),
    (graphs.graph_counts, graph_sql.GRAPH_COUNTS_SQL),
    (graphs.graph_label, graph_sql.GRAPH_LABEL_SQL),
    (graphs.edge_lines, graph_sql.EDGE_LINES_SQL),
    (graphs.graph_file_names, graph_sql.GRAPH_FILE_NAMES_SQL),
    (graphs.route_fare_links, graph_sql.ROUTE_FARE_LINKS_SQL),
    (graphs.node_labels, graph_sql.NODE_LABELS_SQL),
    (graphs.node_ids, graph_sql.NODE_IDS_SQL),
    (graphs.enrich_links, graph_sql.ENRICH_LINKS_SQL),
    (graphs.quarterly_route_graphs, graph_sql.QUARTERLY_ROUTE_GRAPHS_SQL),
    (graphs.route_graphs_every_year_and_carrier, graph_sql.ROUTE_GRAPHS_EVERY_YEAR_AND_CARRIER_SQL),
    (graphs.market_star_rows, graph_sql.MARKET_STAR_ROWS_SQL),
    (graphs.fare_per_mile_by_route, graph_sql.FARE_PER_MILE_BY_ROUTE_SQL),
    (exports.route_graphs_miles, graph_sql.ROUTE_GRAPHS_MILES_SQL),
    (analytics.airport_degrees, graph_sql.AIRPORT_DEGREES_SQL),
    (analytics.top_hub_airports, graph_sql.TOP_HUB_AIRPORTS_SQL),
    (analytics.carrier_route_overlap, graph_sql.CARRIER_ROUTE_OVERLAP_SQL),
    (analytics.route_changes_year_over_year, graph_sql.ROUTE_CHANGES_YEAR_OVER_YEAR_SQL),
    (analytics.carrier_network_summary, graph_sql.CARRIER_NETWORK_SUMMARY_SQL),
    (analytics.reach_within_two_links, graph_sql.REACH_WITHIN_TWO_LINKS_SQL),
    (analytics.market_exact_duplicates, quality_sql.MARKET_EXACT_DUPLICATES_SQL),
    (analytics.market_quality_by_period, quality_sql.MARKET_QUALITY_BY_PERIOD_SQL),
    (analytics.unresolved_airport_ids, quality_sql.UNRESOLVED_AIRPORT_IDS_SQL),
    (analytics.unknown_carrier_codes, quality_sql.UNKNOWN_CARRIER_CODES_SQL),
    (analytics.airport_code_conflicts, quality_sql.AIRPORT_CODE_CONFLICTS_SQL),
    (analytics.carrier_description_conflicts, quality_sql.CARRIER_DESCRIPTION_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    actual = job(spark, folder).collect()
    expected = duck_rows(folder, sql)
    assert_same_rows(actual, expected)
