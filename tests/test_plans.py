"""Physical plans: what reaches the Parquet scan, which joins broadcast, where Python runs."""

from __future__ import annotations

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from skyroutes.operators.joins import SizeBound
from skyroutes.operators.routes import DEFAULT_SCOPE, known_carriers, market_records, summarize_routes
from skyroutes.plans import graphs
from skyroutes.sources.tables import SurveyTables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _summary_plan(spark, folder):
    tables = SurveyTables.load(spark, folder)
    known = SizeBound(tables.airlines).broadcast(known_carriers(tables.airlines))
    records = market_records(tables.market, DEFAULT_SCOPE).join(known, "carrier", "left_semi")
    return plan_text(summarize_routes(records, DEFAULT_SCOPE.keys))


def test_route_summary_pushes_filters_and_prunes_columns(spark, data_root):
    text = _summary_plan(spark, os.path.join(data_root, "sf0.01"))
    market_scan = [b for b in text.split("\n\n") if "market_data" in b and "Scan parquet" in b][0]
    assert re.search(r"PushedFilters: \[.*In\(Year, \[2019\]\)|PushedFilters: \[.*EqualTo\(Year,2019\)", market_scan)
    assert "In(OpCarrier" in market_scan
    schema = re.search(r"ReadSchema: struct<(.*)>", market_scan).group(1)
    read = sorted(field.split(":")[0] for field in schema.split(","))
    assert read == sorted(["Year", "OpCarrier", "OriginAirportID", "DestAirportID", "MktMilesFlown", "MktFare"])


def test_route_summary_combines_map_side_and_broadcasts_the_dimension(spark, data_root):
    text = _summary_plan(spark, os.path.join(data_root, "sf0.01"))
    assert text.count("HashAggregate") >= 2  # partial aggregate before the shuffle, final after
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_graph_path_runs_without_python(spark, data_root):
    edges = graphs.route_graph_edges(spark, os.path.join(data_root, "sf0.01"))
    text = plan_text(edges)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text
    # The fact table is summarised once and checkpointed; the graph plan reads only the summary.
    assert "market_data" not in text


def test_checkpointed_summary_is_read_by_every_branch(spark, data_root):
    built = graphs.build_graphs(spark, os.path.join(data_root, "sf0.01"))
    for frame in (built.nodes, built.edges, built.links, built.counts):
        assert "market_data" not in plan_text(frame)
    assert built.summary.where(F.col("n_records") <= 0).count() == 0
