"""Export jobs: build graphs, render them and write one object per graph.

Each job computes the objects once (written to the shared checkpoint folder,
which cuts the lineage), writes them under their exact names and
returns the rows it wrote.  ``out_root`` defaults to a fresh folder under the
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyroutes.operators import exports
from skyroutes.operators.routes import DEFAULT_SCOPE, GraphScope
from skyroutes.plans.graphs import build_graphs
from skyroutes.session import materialize, new_work_folder
from skyroutes.sources.objects import write_objects


def export_objects(spark: SparkSession, objects: DataFrame, out_root: str | None, label: str) -> DataFrame:
    """Materialise ``objects`` once, write them, return the written rows."""
    root = out_root or new_work_folder(spark, label)
    done = materialize(objects, label)
    write_objects(done, root)
    return done


def route_graphs_miles(
    spark: SparkSession, folder: str, out_root: str | None = None, scope: GraphScope = DEFAULT_SCOPE
) -> DataFrame:
    """Edge-list text object per graph, weighted by truncated mean miles."""
    objects = exports.edge_list_objects(build_graphs(spark, folder, scope).stored())
    return export_objects(spark, objects, out_root, "route-graphs-miles")


def graph_json_miles(
    spark: SparkSession, folder: str, out_root: str | None = None, scope: GraphScope = DEFAULT_SCOPE
) -> DataFrame:
    """Node-link JSON object per graph weighted by mean miles."""
    objects = exports.json_objects(build_graphs(spark, folder, scope).stored(), "miles")
    return export_objects(spark, objects, out_root, "graph-json-miles")


def graph_json_fares(
    spark: SparkSession, folder: str, out_root: str | None = None, scope: GraphScope = DEFAULT_SCOPE
) -> DataFrame:
    """Node-link JSON object per graph weighted by mean fare."""
    objects = exports.json_objects(build_graphs(spark, folder, scope).stored(), "fare")
    return export_objects(spark, objects, out_root, "graph-json-fares")


def sectioned_miles(
    spark: SparkSession, folder: str, out_root: str | None = None, scope: GraphScope = DEFAULT_SCOPE
) -> DataFrame:
    """Sectioned pipe-delimited text object per graph with untruncated mean miles."""
    objects = exports.sectioned_miles(build_graphs(spark, folder, scope).stored())
    return export_objects(spark, objects, out_root, "sectioned-miles")


def sectioned_fares(
    spark: SparkSession, folder: str, out_root: str | None = None, scope: GraphScope = DEFAULT_SCOPE
) -> DataFrame:
    """Sectioned fare text object per graph with airport ids, names and cities."""
    objects = exports.sectioned_fares(build_graphs(spark, folder, scope).stored())
    return export_objects(spark, objects, out_root, "sectioned-fares")
