"""Render route graphs as named text objects.

Each graph becomes one ``(file_name, body)`` row.  A body is assembled with
``collect_list`` + ``array_sort`` inside the graph's group, so its size is
bounded by the graph (at most airports^2 links per description), never by the
number of market rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroutes.functions.columns import safe_object_name, shortest_decimal
from skyroutes.operators.routes import RouteGraphs
from skyroutes.session import ship_package

NODE_TYPE = "array<struct<name:string,index:bigint,group:int>>"
LINK_TYPE = "array<struct<source:string,target:string,value:double>>"


def edge_statement(source_index: Column, target_index: Column, weight: Column) -> Column:
    """``edges.push_back(edge{s,t,w});`` with plain decimal integers."""
    return F.format_string("edges.push_back(edge{%d,%d,%d});", source_index, target_index, weight)


def graph_object_name(year: Column, label: Column, n_nodes: Column, n_edges: Column, suffix: str) -> Column:
    """``<year>_<label>_<n_nodes>_<n_directed_edges><suffix>`` with path separators replaced."""
    return F.concat_ws(
        "_",
        year.cast("string"),
        safe_object_name(label),
        n_nodes.cast("string"),
        F.concat(n_edges.cast("string"), F.lit(suffix)),
    )


def _ordered_text(key_cols: list[str], line: Column) -> Column:
    """Aggregate: lines sorted by the key columns, each followed by a newline, joined."""
    item = F.struct(*[F.col(c) for c in key_cols], line.alias("line"))
    ordered = F.array_sort(F.collect_list(item))
    return F.array_join(F.transform(ordered, lambda x: F.concat(x["line"], F.lit("\n"))), "")


def _per_graph(graphs: RouteGraphs) -> DataFrame:
    """Active graphs with airline label and counts."""
    return graphs.labels.join(graphs.counts, graphs.keys)


def edge_lines(graphs: RouteGraphs) -> DataFrame:
    """One C++ edge statement per kept link with a non-NULL weight."""
    rows = graphs.edge_rows().where(F.col("weight").isNotNull())
    return rows.select(
        *graphs.keys,
        "source_index",
        "target_index",
        edge_statement(F.col("source_index"), F.col("target_index"), F.col("weight")).alias("line"),
    )


def file_names(graphs: RouteGraphs, suffix: str = "_miles.text", label: str = "airline") -> DataFrame:
    """Object name per graph and whether it is unique among the graphs."""
    per = _per_graph(graphs)
    named = per.select(
        *graphs.keys,
        graph_object_name(F.col("year"), F.col(label), F.col("n_nodes"), F.col("n_directed_edges"), suffix).alias(
            "file_name"
        ),
    )
    dup = named.groupBy("file_name").agg((F.count(F.lit(1)) == 1).alias("unique_name"))
    return named.join(dup, "file_name").select(*graphs.keys, "file_name", "unique_name")


def edge_list_objects(graphs: RouteGraphs) -> DataFrame:
    """Edge-list text per graph: a newline, then one statement per kept link in link order."""
    keys = graphs.keys
    lines = graphs.indexed_links.where(F.col("miles").isNotNull()).select(
        *keys,
        "source",
        "target",
        "airline",
        edge_statement(F.col("source_index"), F.col("target_index"), F.col("miles").cast("bigint")).alias("line"),
    )
    bodies = lines.groupBy(*keys).agg(_ordered_text(["source", "target", "airline"], F.col("line")).alias("text"))
    names = file_names(graphs)
    out = names.join(bodies, keys, "left")
    return out.select(
        *keys,
        "file_name",
        F.concat(F.lit("\n"), F.coalesce(F.col("text"), F.lit(""))).alias("body"),
    )


def graph_documents(graphs: RouteGraphs, weight: str = "miles") -> DataFrame:
    """Nested record per graph: nodes by index, links in link order, airline name."""
    keys = graphs.keys
    nodes = graphs.nodes.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("index", "name", "group"))),
            lambda n: F.struct(n["name"].alias("name"), n["index"].alias("index"), n["group"].alias("group")),
        ).alias("nodes")
    )
    links = graphs.links.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("source", "target", "airline", F.col(weight).alias("value")))),
            lambda e: F.struct(e["source"].alias("source"), e["target"].alias("target"), e["value"].alias("value")),
        ).alias("links")
    )
    out = graphs.labels.join(nodes, keys, "left").join(links, keys, "left")
    return out.select(
        *keys,
        "airline",
        F.coalesce(F.col("nodes"), F.array().cast(NODE_TYPE)).alias("nodes"),
        F.coalesce(F.col("links"), F.array().cast(LINK_TYPE)).alias("links"),
    )


def json_objects(graphs: RouteGraphs, weight: str = "miles") -> DataFrame:
    """Node-link JSON per graph, named ``..._miles.json`` or ``..._fares.json``."""
    keys = graphs.keys
    suffix = "_miles.json" if weight == "miles" else "_fares.json"
    docs = graph_documents(graphs, weight)
    body = F.to_json(F.struct("nodes", "links", "airline"), {"ignoreNullFields": "false"})
    names = file_names(graphs, suffix=suffix)
    return names.join(docs.select(*keys, body.alias("body")), keys).select(*keys, "file_name", "body")


def _sectioned(per_graph: DataFrame, keys: list[str], node_text: DataFrame, edge_text: DataFrame) -> DataFrame:
    out = per_graph.join(node_text, keys, "left").join(edge_text, keys, "left")
    body = F.concat(
        F.lit("Nodes\n"),
        F.coalesce(F.col("node_text"), F.lit("")),
        F.lit("Edges\n"),
        F.coalesce(F.col("edge_text"), F.lit("")),
        F.lit("Operator\n"),
        F.coalesce(F.col("airline"), F.lit("")),
        F.lit("\n"),
    )
    return out.select(*keys, "file_name", body.alias("body"))


def sectioned_miles(graphs: RouteGraphs) -> DataFrame:
    """Pipe-delimited Nodes / Edges / Operator text with untruncated mean miles."""
    ship_package(graphs.summary.sparkSession)
    keys = graphs.keys
    node_text = graphs.nodes.groupBy(*keys).agg(
        _ordered_text(["index"], F.concat_ws("|", F.col("index").cast("string"), F.col("name"))).alias("node_text")
    )
    edges = graphs.indexed_links.where(F.col("miles").isNotNull()).withColumn("value_text", shortest_decimal("miles"))
    edge_line = F.concat_ws(
        "|",
        F.col("source_index").cast("string"),
        F.col("target_index").cast("string"),
        F.col("value_text"),
        F.col("source"),
        F.col("target"),
    )
    edge_text = edges.groupBy(*keys).agg(_ordered_text(["source", "target", "airline"], edge_line).alias("edge_text"))
    per = _per_graph(graphs).join(file_names(graphs).drop("unique_name"), keys)
    return _sectioned(per, keys, node_text, edge_text)


def sectioned_fares(graphs: RouteGraphs) -> DataFrame:
    """Sectioned text of the fare links with airport ids, names and cities, named by carrier code."""
    ship_package(graphs.summary.sparkSession)
    keys = graphs.keys
    attrs = graphs.attributes
    nodes = graphs.nodes.join(attrs.select("name", "node_id"), "name", "left")
    node_line = F.concat_ws(
        "|", F.col("index").cast("string"), F.col("name"), F.coalesce(F.col("node_id").cast("string"), F.lit(""))
    )
    node_text = nodes.groupBy(*keys).agg(_ordered_text(["index"], node_line).alias("node_text"))
    src = attrs.select(F.col("name").alias("source"), F.col("airport_name").alias("src_name"), F.col("city").alias("src_city"))
    dst = attrs.select(F.col("name").alias("target"), F.col("airport_name").alias("dst_name"), F.col("city").alias("dst_city"))
    edges = (
        graphs.indexed_links.where(F.col("fare").isNotNull())
        .join(src, "source", "left")
        .join(dst, "target", "left")
        .withColumn("value_text", shortest_decimal("fare"))
    )
    edge_line = F.concat_ws(
        "|",
        F.col("source_index").cast("string"),
        F.col("target_index").cast("string"),
        F.col("value_text"),
        *[F.coalesce(F.col(c), F.lit("")) for c in ("src_name", "src_city", "dst_name", "dst_city")],
    )
    edge_text = edges.groupBy(*keys).agg(_ordered_text(["source", "target", "airline"], edge_line).alias("edge_text"))
    per = _per_graph(graphs)
    per = per.withColumn(
        "file_name",
        graph_object_name(F.col("year"), F.col("carrier"), F.col("n_nodes"), F.col("n_directed_edges"), "_fares.csv"),
    )
    return _sectioned(per, keys, node_text, edge_text)
