"""Which documents the stages of the corpus pipeline keep."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _kept(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], COLUMNS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_copies_with_two_words_replaced_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]  # an invented text
    edited = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    assert _kept(spark, [(1, " ".join(words)), (2, " ".join(edited))]) == [(1, " ".join(words))]


def test_documents_without_an_id_of_their_own_are_kept(spark):
    # Invented texts; the last two are a copy and a repeated row.
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[4])]
    assert _kept(spark, [*rows, (9, texts[4]), (None, texts[4]), rows[0], rows[2]]) == sorted(rows, key=str)
