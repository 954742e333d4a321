"""The document jobs on the test tables, held against plain Python."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from skyroutes.llm import queries
from tests.llm import plain

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(params=FOLDERS)
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture
def texts(spark, folder) -> dict:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_strict_spans(spark, folder, texts):
    found = by_id(queries.personal_data(spark, folder))
    assert set(found) == set(texts)
    for i, text in texts.items():
        spans = plain.strict_spans(text)
        listed = [":".join(map(str, s)) for s in spans]
        counts = tuple(sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone"))
        assert found[i][:5] == (*counts, plain.sha(",".join(listed)))
        assert set(listed) <= set(found[i][5].split(","))


def test_quality_measures(spark, folder, texts):
    found = by_id(queries.document_quality(spark, folder))
    assert {i: r[:6] for i, r in found.items()} == {i: plain.quality(t) for i, t in texts.items()}
    assert not any(r[5] and r[6] for r in found.values())


def test_quality_verdict_follows_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = by_id(queries.document_quality(spark, folder))
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [(good[i], r[6]) for i, r in found.items() if i in good and not r[5]]
    assert sum(bool(a) == b for a, b in judged) >= 0.97 * len(judged)
    assert all(kept for quality, kept in judged if quality)


def test_near_duplicates(spark, folder, texts):
    assert by_id(queries.near_duplicates(spark, folder)) == plain.near_duplicates(texts)


def test_licence_notices(spark, folder, texts):
    found = by_id(queries.licence_notices(spark, folder))
    assert {i: r[:5] for i, r in found.items()} == {i: plain.notices(t) for i, t in texts.items()}
    assert all(set(r[4].split(",")) - {""} <= set(r[5].split(",")) for r in found.values())


def test_benchmark_contamination(spark, folder, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert by_id(queries.benchmark_contamination(spark, folder)) == {i: plain.contamination(t, items) for i, t in texts.items()}


def test_repeated_passages(spark, folder, texts):
    assert by_id(queries.without_repeated_passages(spark, folder)) == plain.without_repeats(texts)


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.packed_sequences(spark, folder).collect()
    expected = sorted((i, *p) for i, t in texts.items() for p in plain.pieces(t, tokenizer))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert len(ends) <= sum(ends.values()) / 4096 * 1.03 + 1


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert len(found) > 100
    assert sum(r.lang_pred == lang[r.doc_id] for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
