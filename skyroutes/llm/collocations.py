"""Phrases whose words keep company: counted level by level, scored from sorted count streams.

A phrase of n words can only be frequent if both phrases of n - 1 words in it
are.  So words are counted first, then pairs of frequent words, and so on up to
the longest phrase.  Each pass aggregates inside its tasks and shuffles one row
per phrase and task.  What was frequent in the last pass is known to the tasks
as a bitmap of fixed size: a phrase it passes by mistake is counted in vain, and
none is ever missed, so counts are exact at every size of the corpus.

The frequent phrases then form two count streams, one ordered by a phrase
without its last word (prefix order) and one by a phrase without its first
(suffix order).  Sort-merge joins read them in step with the stream of the next
shorter phrases and give the counts of all left and right parts, and show which
phrases nearly always extend to the same longer one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.llm.text import COUNTED_SLICE_BYTES, LOWER, mix, prepare_workers, slices, split_spans, text_buffers, window_hashes
from skyroutes.session import materialize

#: What ends a piece of text; phrases do not reach across.
PIECE_ENDS = b".,;:!?" + bytes(range(0x0A, 0x0E))
WORD_ENDS = b" \t"
MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase is dropped if a longer one with it has at least this share of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
PHRASES_PER_LANGUAGE = 2_000
UNKNOWN = "und"

#: Size of the bitmap of frequent phrases (16 MiB), whatever the corpus.
BITMAP_BITS = 1 << 27
#: Shards in which a language is ranked before its best phrases are brought together.
_RANKED_APART = 64


def _phrase_keys(hashes: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Identity of a phrase within its language, as 64 bits."""
    return mix(hashes + mix(langs + np.uint64(1)))


def _language_hashes(langs: pa.Array) -> np.ndarray:
    return split_spans(pa.array([f"{x} " for x in langs.to_pylist()]), b"").hashes


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    bit = keys % np.uint64(BITMAP_BITS)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _cut_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings that stand in ``data`` between each start and end; ranges may overlap."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[places])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())


def _joined_by_one_space(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words copied next to each other with one space between, and where each now starts."""
    lengths = ends - starts
    places = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int(places[-1] + lengths[-1]) + 1 if len(starts) else 0, 32, np.uint8)
    shift = np.repeat(places - starts, lengths)
    source = np.arange(len(shift)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    out[source + shift] = data[source]
    return out, places


def _count_phrases(size: int, frequent: Callable[[], np.ndarray | None]):
    """A task that counts phrases of ``size`` words whose two parts of ``size - 1`` words are frequent."""

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = text_buffers(part.column("text"))
        lowered = np.frombuffer(LOWER, np.uint8)[data]
        texts = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(lowered)])
        words = split_spans(texts, PIECE_ENDS + WORD_ENDS)
        langs = _language_hashes(part.column("lang"))[words.row]
        ending = np.zeros(256, np.int64)
        ending[list(PIECE_ENDS)] = 1
        piece = np.cumsum(ending[lowered])[words.starts] if len(words.starts) else np.zeros(0, np.int64)
        at, hashes = words.windows(size)
        inside = piece[at] == piece[at + size - 1]
        at, hashes = at[inside], hashes[inside]
        known = frequent()
        if known is not None and len(at):
            shorter = _holds(known, _phrase_keys(window_hashes(words.hashes, size - 1), langs[: len(langs) - size + 2]))
            both = shorter[at] & shorter[at + 1]
            at, hashes = at[both], hashes[both]
        _, first, n = np.unique(_phrase_keys(hashes, langs[at]), return_index=True, return_counts=True)
        at = at[first]
        joined, places = _joined_by_one_space(lowered, words.starts, words.ends)
        last = at + size - 1
        phrases = _cut_ranges(joined, places[at], places[last] + (words.ends - words.starts)[last])
        return pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(words.row[at])), phrases, pa.array(n)], ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=COUNTED_SLICE_BYTES):
            yield count(part)

    return run


def _bitmap_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit of each phrase in the bitmap of frequent phrases."""
    for batch in batches:
        if batch.num_rows:
            words = split_spans(batch.column("phrase"), WORD_ENDS)
            sizes = words.counts
            hashes = np.zeros(batch.num_rows, np.uint64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                hashes[rows] = window_hashes(words.hashes, int(size))[words.first[:-1][rows]]
            keys = _phrase_keys(hashes, _language_hashes(batch.column("lang")))
            yield pa.RecordBatch.from_arrays([pa.array((keys % np.uint64(BITMAP_BITS)).astype(np.int64))], ["place"])


def _frequent_bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit per phrase; no more than :data:`BITMAP_BITS` reach the driver."""
    places = phrases.select("lang", "phrase").mapInArrow(_bitmap_places, "place long")
    # Spark numbers the buckets of a bitmap from 1 and starts a bucket at bit 0 for value 1.
    value = F.col("place") + 1
    parts = places.groupBy(F.bitmap_bucket_number(value).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    found = parts.toArrow()
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        start = (bucket - 1) * len(bits)
        out[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def count_frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> list[DataFrame]:
    """Exact counts per language: all words first, then the frequent phrases of 2 to ``max_words`` words.

    Each table has ``lang``, ``phrase`` and ``n``, and is written once.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    out: list[DataFrame] = []
    sent = None
    for size in range(1, max_words + 1):
        known = (lambda: None) if sent is None else (lambda sent=sent: sent.value)
        counted = texts.mapInArrow(_count_phrases(size, known), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        out.append(materialize(counted if size == 1 else counted.where(F.col("n") >= min_count), "phrases"))
        if sent is not None:
            sent.unpersist()
        if size < max_words:
            sent = spark.sparkContext.broadcast(_frequent_bitmap(out[-1].where(F.col("n") >= min_count)))
    return out


def _without_last(phrase: str) -> Column:
    return F.expr(f"substring_index({phrase}, ' ', size(split({phrase}, ' ')) - 1)")


def _without_first(phrase: str) -> Column:
    return F.expr(f"substring({phrase}, instr({phrase}, ' ') + 1)")


def _with_parts(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """``phrases`` with the counts of all their left parts, shortest first, and right parts, longest first.

    ``shorter`` has the same for phrases of one word less.  Both joins merge
    sorted streams: in prefix order, then in suffix order.
    """
    head = shorter.select("lang", F.col("phrase").alias("head"), F.col("n").alias("head_n"), F.col("lefts").alias("head_lefts"))
    tail = shorter.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("tail_n"), F.col("rights").alias("tail_rights"))
    keyed = phrases.withColumns({"head": _without_last("phrase"), "tail": _without_first("phrase")})
    return (
        keyed.join(head.hint("merge"), ["lang", "head"])
        .join(tail.hint("merge"), ["lang", "tail"])
        .select(
            "lang", "phrase", "n", "head", "tail", "head_n", "tail_n",
            F.concat("head_lefts", F.array("head_n")).alias("lefts"),
            F.concat(F.array("tail_n"), "tail_rights").alias("rights"),
        )
    )


def score_phrases(counts: list[DataFrame], min_count: int = MIN_COUNT, absorbed: int = ABSORBED_PERCENT) -> DataFrame:
    """Every phrase that no longer one absorbs, with its weakest cut.

    ``counts`` is what :func:`count_frequent_phrases` returns.  Adds ``a``,
    the phrase's count, ``l`` and ``r``, the counts of both sides of the cut,
    and ``score`` = floor(2000000 a / (l + r)).  A phrase inside a much longer
    one is also inside one with a single word more that is at least as
    frequent, so it is enough to look one word ahead.
    """
    none = F.array().cast("array<bigint>")
    level = counts[0].where(F.col("n") >= min_count).select("lang", "phrase", "n", none.alias("lefts"), none.alias("rights"))
    levels = []
    for phrases in counts[1:]:
        level = materialize(_with_parts(phrases, level), "parts")
        levels.append(level)
    every, gone = levels[0], None
    for i, level in enumerate(levels):
        every = every.unionByName(level) if i else level
        for part in ("head", "tail") if i else ():
            taken = level.where(100 * F.col("n") >= absorbed * F.col(f"{part}_n")).select("lang", F.col(part).alias("phrase"))
            gone = taken if gone is None else gone.union(taken)
    if gone is not None:
        every = every.join(gone.distinct().hint("merge"), ["lang", "phrase"], "left_anti")
    # Products may pass 64 bits, so they are taken as decimals.
    cuts = F.expr(
        f"""transform(lefts, (l, i) -> struct(
            cast({SCORE_SCALE} as decimal(7, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(rights[i] as decimal(19, 0))) as score,
            i, l, rights[i] as r))"""
    )
    weakest = every.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").cast("long").alias("score"))


def best_phrases(scored: DataFrame, limit: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The first ``limit`` phrases of each language by score, count and text, with their ``rank`` from 1.

    Shards of a language are ranked apart first, so no task sorts a whole language.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shard = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_APART))
    apart = scored.withColumn("shard", shard).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "shard").orderBy(*order)))
    top = apart.where(F.col("rank") <= limit).drop("shard")
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= limit)


def mine_collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, absorbed: int = ABSORBED_PERCENT, limit: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """The best collocations of each language in ``docs(lang, text)``.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of both sides of its weakest cut, ``n`` words in the language,
    and ``score``.  A-Z are lower-cased.  Pieces end at ``.,;:!?`` and line
    ends, words at spaces and tabs.  Texts without a language are one of their
    own (``und``).  Null and empty texts add nothing, repeated rows count each
    time, other columns are ignored, and an empty table gives an empty one.
    """
    counts = count_frequent_phrases(docs, max_words, min_count)
    words = counts[0].groupBy("lang").agg(F.sum("n").alias("n"))
    best = best_phrases(score_phrases(counts, min_count, absorbed), limit)
    # One row per language: as few as there are names for them.
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
