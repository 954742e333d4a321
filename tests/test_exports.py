"""Graph exports rebuilt in Python from the graph tables they render.

Nodes, kept links, names and endpoint attributes come from jobs that the SQL
tests check; here each export's objects are assembled from them directly and
compared byte for byte (sectioned text) or as parsed JSON, and the objects
written to storage must hold exactly the returned bodies.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from skyroutes.plans import exports, graphs
from skyroutes.session import new_work_folder

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def parts(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    nodes = defaultdict(list)
    for r in graphs.graph_nodes(spark, folder).collect():
        nodes[(r.year, r.carrier)].append((r["index"], r.name))
    links = defaultdict(list)
    for r in graphs.route_links(spark, folder).collect():
        links[(r.year, r.carrier)].append((r.source, r.target, r.airline, r.value))
    fares = defaultdict(list)
    for r in graphs.route_fare_links(spark, folder).collect():
        fares[(r.year, r.carrier)].append((r.source, r.target, r.airline, r.value))
    labels = {(r.year, r.carrier): r.airline for r in graphs.graph_label(spark, folder).collect()}
    names = {(r.year, r.carrier): r.file_name for r in graphs.graph_file_names(spark, folder).collect()}
    node_ids = {(r.year, r.carrier, r.name): r.node_id for r in graphs.node_ids(spark, folder).collect()}
    attrs = {}
    for r in graphs.enrich_links(spark, folder).collect():
        attrs[r.source] = (r.src_name, r.src_city)
        attrs[r.target] = (r.dst_name, r.dst_city)
    for g in list(nodes) + list(links):
        nodes[g].sort()
        links[g].sort(key=lambda e: e[:3])
        fares[g].sort(key=lambda e: e[:3])
    return folder, nodes, links, fares, labels, names, node_ids, attrs


def _written(root: str, rows) -> None:
    for r in rows:
        with open(os.path.join(root, r.file_name), encoding="utf-8") as f:
            assert f.read() == r.body


def _index(nodes, g):
    return {name: i for i, name in nodes[g]}


def test_graph_document(spark, parts):
    folder, nodes, links, _, labels, _, _, _ = parts
    for r in graphs.graph_document(spark, folder).collect():
        g = (r.year, r.carrier)
        assert r.airline == labels[g]
        assert [(n["index"], n.name, n.group) for n in r.nodes] == [(i, n, 1) for i, n in nodes[g]]
        assert [(e.source, e.target, e.value) for e in r.links] == [(s, t, v) for s, t, _, v in links[g]]


@pytest.mark.parametrize("weight", ["miles", "fare"])
def test_graph_json(spark, parts, weight):
    folder, nodes, links, fares, labels, names, _, _ = parts
    root = new_work_folder(spark, "test-json")
    job = exports.graph_json_miles if weight == "miles" else exports.graph_json_fares
    rows = job(spark, folder, out_root=root).collect()
    assert {(r.year, r.carrier) for r in rows} == set(labels)
    chosen = links if weight == "miles" else fares
    for r in rows:
        g = (r.year, r.carrier)
        suffix = "_miles.json" if weight == "miles" else "_fares.json"
        assert r.file_name == names[g][: -len("_miles.text")] + suffix
        doc = json.loads(r.body)
        assert doc == {
            "nodes": [{"name": n, "index": i, "group": 1} for i, n in nodes[g]],
            "links": [{"source": s, "target": t, "value": v} for s, t, _, v in chosen[g]],
            "airline": labels[g],
        }
    _written(root, rows)


def test_sectioned_miles(spark, parts):
    folder, nodes, links, _, labels, names, _, _ = parts
    root = new_work_folder(spark, "test-sectioned")
    rows = exports.sectioned_miles(spark, folder, out_root=root).collect()
    assert {(r.year, r.carrier) for r in rows} == set(labels)
    for r in rows:
        g = (r.year, r.carrier)
        index = _index(nodes, g)
        body = "Nodes\n" + "".join(f"{i}|{n}\n" for i, n in nodes[g])
        body += "Edges\n" + "".join(
            f"{index[s]}|{index[t]}|{v!r}|{s}|{t}\n" for s, t, _, v in links[g] if v is not None
        )
        body += f"Operator\n{labels[g]}\n"
        assert r.file_name == names[g]
        assert r.body == body
    _written(root, rows)


def test_sectioned_fares(spark, parts):
    folder, nodes, _, fares, labels, _, node_ids, attrs = parts
    root = new_work_folder(spark, "test-sectioned-fares")
    rows = exports.sectioned_fares(spark, folder, out_root=root).collect()
    counts = {(r.year, r.carrier): r for r in graphs.graph_counts(spark, folder).collect()}
    assert {(r.year, r.carrier) for r in rows} == set(labels)

    def text(v):
        return "" if v is None else v

    for r in rows:
        g = (r.year, r.carrier)
        index = _index(nodes, g)
        c = counts[g]
        assert r.file_name == f"{g[0]}_{g[1]}_{c.n_nodes}_{c.n_directed_edges}_fares.csv"
        body = "Nodes\n" + "".join(
            f"{i}|{n}|{'' if node_ids[(*g, n)] is None else node_ids[(*g, n)]}\n" for i, n in nodes[g]
        )
        lines = []
        for s, t, _, v in fares[g]:
            if v is None:
                continue
            sn, sc = attrs.get(s, (None, None))
            dn, dc = attrs.get(t, (None, None))
            lines.append(f"{index[s]}|{index[t]}|{v!r}|{text(sn)}|{text(sc)}|{text(dn)}|{text(dc)}\n")
        body += "Edges\n" + "".join(lines) + f"Operator\n{labels[g]}\n"
        assert r.body == body
    _written(root, rows)
