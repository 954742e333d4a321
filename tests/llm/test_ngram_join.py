"""What the near-duplicate join sends between tasks."""

from __future__ import annotations

import pyarrow as pa

from skyroutes.llm import ngram_join


def test_counts_of_common_ngrams_travel_in_short_lists():
    text = " ".join(f"w{i}" for i in range(20_000))  # an invented text
    docs = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [text] * 3})
    lists = [x for part in ngram_join._describe(4)([docs]) for x in part.column("common").to_pylist() if x is not None]
    assert max(map(len, lists)) <= 100
    assert [c["n"] for x in lists for c in x] == [3] * 19_997


def test_only_texts_of_proposed_pairs_are_handed_on(spark):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    pairs = spark.createDataFrame([(7, 8), (7, 4000)], "id_a long, id_b long")
    found = {r.doc_id for r in ngram_join._texts_of(docs, pairs).collect()}
    assert found >= {7, 8, 4000} and len(found) < 100
