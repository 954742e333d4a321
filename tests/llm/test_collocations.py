"""Collocations against plain Python, on the test tables and on small made-up texts."""

from __future__ import annotations

import random

import pytest

from skyroutes.llm import collocations, queries
from tests.llm import plain


def rows(found) -> list[tuple]:
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, name):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("lang", "text").collect()]
    expected = plain.collocations(docs)
    assert expected
    assert rows(queries.phrase_collocations(spark, f"{data_root}/{name}")) == expected


def test_odd_texts(spark):
    rng = random.Random(5)
    words = ["A", "b", "É", "é", "x\x00y", "ß", "b-c", " ", "\x1c"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ", ", "\r\n", " . "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = [(rng.choice([None, "de", "und", "d e"]), t) for t in [*texts, None, "", " ", ",", *texts[:40], "a b " * 5_000]]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(7)
    assert rows(collocations.mine_collocations(frame, limit=25)) == plain.collocations(docs, limit=25)


def test_counts_stay_exact_with_a_crowded_bitmap(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    everything = collocations.np.full(collocations.BITMAP_BITS // 8, 255, "uint8")
    expected = rows(collocations.mine_collocations(docs))
    monkeypatch.setattr(collocations, "_frequent_bitmap", lambda phrases: everything)
    assert rows(collocations.mine_collocations(docs)) == expected


def test_large_counts_are_exact(spark):
    big = 9_000_000_000_000
    counts = [
        spark.createDataFrame([("xx", "a", big), ("xx", "b", big + 1)], "lang string, phrase string, n long"),
        spark.createDataFrame([("xx", "a b", big - 1)], "lang string, phrase string, n long"),
    ]
    assert collocations.score_phrases(counts).first().score == 2_000_000 * (big - 1) // (2 * big + 1)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
