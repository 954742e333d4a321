"""The quality verdict on corpora of different size, and the ratio against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from skyroutes.llm import quality


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_verdict_does_not_depend_on_corpus_size(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/{name}/labels.parquet")
    judged = quality.judge_quality(docs, quality.fit_ngram_ratio(docs, labels.where("quality = 1")))
    assert judged.columns[-3:] == ["log_ratio", "base_failed", "kept"]
    found = {r.doc_id: r for r in judged.drop("text").collect()}
    good = {r.doc_id: r.quality for r in labels.collect()}
    assert all(r.kept == bool(good[i]) for i, r in found.items() if i in good and not r.base_failed)


def test_ratio_equals_plain_counts(spark):
    # Made-up texts, some odd.
    texts = ["The cat sat on the mat", "the cat ran", "@@## $$%% @@##", None, "", "abc", "éé the", "the cat ran"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    trusted = {0, 1, 6}
    grams = [[(t or "").lower().encode()[k : k + 4] for k in range(len((t or "").encode()) - 3)] for t in texts]
    raw, good = Counter(g for x in grams for g in x), Counter(g for i in trusted for g in grams[i])
    used = len(raw)
    expected = [
        sum(math.log((good[g] + 1) / (good.total() + used)) - math.log((raw[g] + 1) / (raw.total() + used)) for g in x) / max(len(x), 1) for x in grams
    ]
    model = quality.fit_ngram_ratio(docs, spark.createDataFrame([(i,) for i in [*trusted, 0, 99]], "doc_id long"))
    found = {r.doc_id: r.log_ratio for r in quality.judge_quality(docs, model).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(expected)
    assert quality.judge_quality(docs.limit(0), model).collect() == []


def test_nothing_is_dropped_without_trusted_texts(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    for ids in ([], [(7,)]):
        assert quality.judge_quality(docs, quality.fit_ngram_ratio(docs, spark.createDataFrame(ids, "doc_id long"))).first().kept
