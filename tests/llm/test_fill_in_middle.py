"""Infilling texts against plain Python, on odd rows and on the test tables; boundary sets against plain lists."""

from __future__ import annotations

import numpy as np
import pytest

from skyroutes.llm import fill_in_middle as fim
from skyroutes.llm import queries
from tests.llm import plain


@pytest.mark.parametrize(
    ("offsets", "layout"),
    [
        (np.arange(0, 60_000, 7), fim.BitmapContainer),
        (np.arange(0, 60_000, 70), fim.ArrayContainer),
        (np.concatenate([np.arange(5, 9_000), np.arange(20_000, 50_000)]), fim.RunContainer),
        (np.array([0]), fim.ArrayContainer),
    ],
)
def test_boundary_sets_select_like_lists(offsets, layout):
    spread = np.concatenate([offsets, offsets + (3 << 16), offsets + (4 << 16)])
    found = fim.BoundarySet.of(spread)
    assert {type(c) for c in found.containers} == {layout}
    assert len(found) == len(spread)
    ranks = np.unique(np.concatenate([[0, len(offsets) - 1, len(offsets) % len(spread), len(spread) - 1], np.random.default_rng(1).integers(0, len(spread), 500)]))
    assert [found.select(int(r)) for r in ranks] == spread[ranks].tolist()


def test_odd_texts(spark):
    texts = [None, "", " ", "\n\n a  b\t", "one", "é ü ß 中文 🙂 x", "holds <S> itself", "ends in <", "P> starts so", "a " * 90_000, "x" * 70_000 + " y z", "a\x0bb\x1cc"]
    rows = [(i, t, "mine") for i, t in enumerate(texts * 12)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, form string")
    made = fim.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("restored", fim.restore_text(made.output, made.form)).collect()
    assert len(found) == len(rows) + 1
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert r.restored == (r.text or "")
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, plain.sha(r.output), plain.sha(r.restored)) == plain.infilling(r.doc_id, r.text)


def test_empty_table_and_missing_id(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
    assert fim.fill_in_middle(docs).first().n_units == 3


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, name):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()}
    found = {r[0]: tuple(r[1:]) for r in queries.fill_in_middle_texts(spark, f"{data_root}/{name}").collect()}
    assert found == {i: plain.infilling(i, t) for i, t in texts.items()}
