"""Quality rules: repetition checks and a trusted-against-raw n-gram likelihood ratio.

Every document gets the mean log-likelihood ratio of its hashed four-byte
n-grams under two multinomials: one over trusted texts, one over the whole
corpus.  A document whose text reads much less like the trusted texts than like
the corpus at large scores far below zero and is dropped.  The decision is a
fixed threshold, so a rerun decides alike.

Both multinomials count every document.  Short n-grams of bytes soon repeat, so
the same number of buckets serves a corpus of any size: it stays sparsely
filled, and the threshold means the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.text import COUNTED_SLICE_BYTES, LINE_FEED, LOWER, WHITE_SPACE, arrow_map, mix, per_text, prepare_workers, repeated, slices, split_spans, text_buffers, within_text

NGRAM_BYTES = 4
BUCKETS = 1 << 20
#: At most so many ids of trusted documents are broadcast; more are joined by a shuffle.
MAX_BROADCAST = 1 << 21
#: Mean log ratio per n-gram below which a document is dropped.
MIN_RATIO = -0.7
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every n-gram, with A-Z in lower case."""
    data, bounds = text_buffers(texts)
    values = np.frombuffer(LOWER, np.uint8)[data].astype(np.uint64)
    count = max(len(values) - NGRAM_BYTES + 1, 0)
    grams = np.zeros(count, np.uint64)
    for k in range(NGRAM_BYTES):
        grams |= values[k : k + count] << np.uint64(8 * k)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    inside = np.arange(count) + NGRAM_BYTES <= bounds[1:][row]
    return row[inside], (mix(grams[inside]) % np.uint64(BUCKETS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for part in slices(batches, size=COUNTED_SLICE_BYTES):
        counts += np.bincount(_ngrams(part.column("text"))[1], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def fit_ngram_ratio(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Fit both multinomials: raw over all of ``docs``, trusted over all those named by ``trusted_ids``.

    Returns the log-likelihood ratio of each bucket, trusted over raw.
    ``trusted_ids`` has a column ``doc_id``.  One is added to the count of
    every used bucket.  Without any trusted text the ratio is zero everywhere
    and nothing is dropped by it.
    """
    prepare_workers(docs.sparkSession)
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    known = ids.count()
    if not known:
        return np.zeros(BUCKETS)
    trusted = docs.join(F.broadcast(ids) if known <= MAX_BROADCAST else ids, "doc_id", "left_semi")
    raw, good = (d.select("text").mapInArrow(_count_buckets, "bucket long, n long") for d in (docs, trusted))
    both = raw.withColumn("good", F.lit(0).cast("long")).union(good.select("bucket", F.lit(0).cast("long"), "n"))
    counts = both.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toArrow()
    n, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    n[counts["bucket"].to_numpy()], good[counts["bucket"].to_numpy()] = counts["n"].to_numpy(), counts["good"].to_numpy()
    if not good.any():
        return np.zeros(BUCKETS)
    return np.log(good + 1) - np.log(good.sum() + counts.num_rows) - np.log(n + 1) + np.log(n.sum() + counts.num_rows)


def _measures(part: pa.RecordBatch, ratios: np.ndarray) -> list[np.ndarray]:
    words = split_spans(part.column("text"), WHITE_SPACE)
    lines = split_spans(part.column("text"), LINE_FEED)
    data, n = words.data, len(words.first) - 1
    covered = np.zeros(len(data) + 1, np.int8)
    covered[words.starts] += 1
    covered[words.ends] -= 1
    inside = np.cumsum(covered[:-1], dtype=np.int8).astype(bool)
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_row = lines.row[with_word]
    line_keys = within_text(lines.hashes[with_word], line_row)
    kept_rows = line_row[np.unique(line_keys, return_index=True)[1]]
    starts, triples = words.windows(3)
    twice = starts[repeated(within_text(triples, words.row[starts]))]
    in_repeat = np.zeros(len(words.hashes), bool)
    for k in range(3):
        in_repeat[twice + k] = True
    rows, buckets = _ngrams(part.column("text"))
    return [
        words.counts,
        per_text(inside & ((data & 0xC0) != 0x80), words.bounds),
        per_text(symbol, words.bounds),
        np.bincount(line_row, minlength=n) - np.bincount(kept_rows, minlength=n),
        per_text(in_repeat, words.first),
        np.bincount(rows, weights=ratios[buckets], minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1),
    ]


def judge_quality(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and the verdict ``kept``; ``ratios`` comes from :func:`fit_ngram_ratio`.

    Words are runs outside ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words in
    three-word windows found at least twice in the text.  A null or empty text
    has no words, ratio 0, and fails the length rule.  Repeated rows are judged
    alike, each on its own.  Input columns named like a measure are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sent = spark.sparkContext.broadcast(ratios)
    names = [c.split()[0] for c in _MEASURES.split(", ")]
    kept = docs.drop(*names, "base_failed", "kept")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*part.columns, *map(pa.array, _measures(part, sent.value))], [*part.schema.names, *names]
        )

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = kept.mapInArrow(arrow_map(measure), f"{types}, {_MEASURES}")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= min_ratio))
