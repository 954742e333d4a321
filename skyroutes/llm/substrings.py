"""Removal of passages that occur elsewhere in the corpus, with suffix automata of reference shards.

A window of 35 words is a repeat if the same words start anywhere else too.
No automaton over the whole corpus is needed to find it: every window has an
anchor, the 12-word group in it with the smallest hash, and equal windows have
equal anchors.  Neighbouring windows with one anchor form a segment.  Only
segments whose anchor occurs again can hold repeats.  They meet in shards by
anchor; each shard builds a suffix automaton of its distinct segments and
streams them through it for matching statistics, the longest match ending at
each word that occurs at least twice.

Segments that are equal as a whole are counted before anything moves, so
thousands of copies of a text cost one.  Anchors with very many different
segments (a passage quoted in many places) would overfill a shard; their
windows are counted one by one instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.text import WHITE_SPACE, arrow_map, prepare_workers, range_hashes, repeated, split_spans, whole_groups, window_hashes
from skyroutes.session import materialize

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
#: Words of segments that one automaton holds.
SHARD_WORDS = 50_000
#: Anchors with more distinct segments than this have their windows counted one by one.
MAX_SEGMENTS = 1_000
#: Working columns that travel beside those of the documents.
ROW_KEY, WANTED, FOUND = "_passage_row", "_passage_wanted", "_passage_found"

_RANGES = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
_RANGES_SQL = "array<struct<from:int,to:int>>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _segments(size: int):
    """Runs of windows with one anchor: first window, number of windows, anchor and content hash.

    ``again`` marks a run with a window that these texts hold twice, perhaps both times in the run.
    """

    def find(part: pa.RecordBatch) -> pa.RecordBatch:
        words = split_spans(part.column("text"), WHITE_SPACE)
        starts, windows = words.windows(size)
        least = _sliding_min(window_hashes(words.hashes, ANCHOR_WORDS), size - ANCHOR_WORDS + 1)[starts] if len(starts) else starts
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(starts) != 1) | (least[1:] != least[:-1])
        opens = np.flatnonzero(new)
        n = np.diff(np.append(opens, len(starts)))
        first = starts[opens]
        row = np.searchsorted(words.first, first, "right") - 1
        content = range_hashes(words.hashes, first, first + n + size - 1)
        return pa.RecordBatch.from_arrays(
            [
                part.column("key").take(pa.array(row)),
                pa.array((first - words.first[row]).astype(np.int32)),
                pa.array(n.astype(np.int32)),
                pa.array(least[opens].astype(np.uint64).view(np.int64)),
                pa.array(content.view(np.int64)),
                pa.array(np.logical_or.reduceat(repeated(windows), opens) if len(opens) else new),
            ],
            ["key", "start", "n", "anchor", "content", "again"],
        )

    return arrow_map(find)


def longest_repeats(words: list[int], weights: list[int]) -> list[int]:
    """For each word, the length of the longest passage ending there that occurs at least twice.

    A suffix automaton of ``words``; the occurrence that ends at word ``i``
    counts ``weights[i]`` times.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, count = [-1], [0], [0]
    at = 0
    ends = []
    for word, weight in zip(words, weights):
        new = len(length)
        follow.append({})
        length.append(length[at] + 1)
        link.append(0)
        count.append(weight)
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if length[target] != length[at] + 1:
                copy = len(length)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                count.append(0)
                link[target] = copy
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                target = copy
            link[new] = target
        at = new
        ends.append(new)
    order = np.argsort(length, kind="stable").tolist()
    for state in reversed(order[1:]):
        count[link[state]] += count[state]
    longest = [0] * len(length)
    for state in order[1:]:
        longest[state] = length[state] if count[state] > 1 else longest[link[state]]
    return [longest[state] for state in ends]


def _as_ranges(marked: np.ndarray) -> list[dict]:
    edge = np.diff(np.concatenate([[0], marked.view(np.int8), [0]]))
    return [{"from": a, "to": b} for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())]


def _match_shard(segments: list[np.ndarray], copies: list[int], size: int) -> list[list[dict]]:
    """The repeated windows of each segment, as ranges of window numbers."""
    words: list[int] = []
    weights: list[int] = []
    for i, (segment, n) in enumerate(zip(segments, copies)):
        words += segment.tolist()
        words.append(-1 - i)  # occurs once, so no match reaches across segments
        weights += [n] * len(segment) + [1]
    longest = np.array(longest_repeats(words, weights))
    out, at = [], 0
    for segment in segments:
        out.append(_as_ranges(longest[at + size - 1 : at + len(segment)] >= size))
        at += len(segment) + 1
    return out


def _match(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            anchors = table["anchor"].to_numpy()
            segments = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
            copies = table["copies"].to_pylist()
            ends = np.append(np.flatnonzero(np.diff(anchors)) + 1, len(anchors)) if len(anchors) else []
            found: list[list[dict]] = []
            words = np.cumsum([0, *map(len, segments)])
            for end in map(int, ends):
                if words[end] - words[len(found)] >= SHARD_WORDS or end == len(anchors):
                    found += _match_shard(segments[len(found) : end], copies[len(found) : end], size)
            yield pa.RecordBatch.from_arrays(
                [table["anchor"].combine_chunks(), table["content"].combine_chunks(), pa.array(found, _RANGES)], ["anchor", "content", "ranges"]
            )

    return run


def _segment_words(size: int):
    """The words of the wanted segments of each text, as hashes."""

    def read(part: pa.RecordBatch) -> pa.RecordBatch:
        words = split_spans(part.column("text"), WHITE_SPACE)
        rows = []
        for first, wanted in zip(words.first.tolist(), part.column(WANTED).to_pylist()):
            for s in wanted:
                at = first + s["start"]
                rows.append((s["anchor"], s["content"], s["copies"], s["crowded"], words.hashes[at : at + s["n"] + size - 1].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
            ["anchor", "content", "copies", "crowded", "words"],
        )

    return arrow_map(read)


def _windows(size: int):
    """Each window of the segments with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [window_hashes(np.frombuffer(w, np.uint64), size) for w in batch.column("words").to_pylist()]
            if hashes:
                row = pa.array(np.repeat(np.arange(len(hashes)), [len(h) for h in hashes]))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(row) for c in ("anchor", "content", "copies")),
                        pa.array(np.concatenate([np.arange(len(h), dtype=np.int32) for h in hashes])),
                        pa.array(np.concatenate(hashes).view(np.int64)),
                    ],
                    ["anchor", "content", "copies", "at", "window"],
                )

    return run


def _cut(size: int):
    """Drop the words under repeated windows and join the others by one space."""

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        words = split_spans(part.column("text"), WHITE_SPACE)
        removed = np.zeros(len(words.starts) + 1, np.int64)
        for first, found in zip(words.first.tolist(), part.column(FOUND).to_pylist()):
            for r in found or ():
                removed[first + r["from"]] += 1
                removed[first + r["to"] + size - 1] -= 1
        gone = np.cumsum(removed[:-1]) > 0
        kept, n_removed = [], []
        for i, text in enumerate(part.column("text").to_pylist()):
            out = gone[words.first[i] : words.first[i + 1]]
            own = (text or "").encode().split()
            kept.append(b" ".join([w for w, g in zip(own, out.tolist()) if not g] if out.any() else own).decode())
            n_removed.append(int(out.sum()))
        columns = [(n, c) for n, c in zip(part.schema.names, part.columns) if n not in (ROW_KEY, FOUND)]
        names, arrays = zip(*columns)
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array(kept, pa.string()), pa.array(words.counts), pa.array(n_removed, pa.int64())],
            [*names, "kept_text", "n_words", "n_removed"],
        )

    return arrow_map(cut)


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Every word inside a window of ``size`` words (12 or more) whose sequence also starts
    anywhere else, in this or another document, is removed, the first
    occurrence too.  Words are runs outside ASCII white space; the kept ones
    are joined by one space.  Null and empty texts keep nothing, texts under
    ``size`` words keep all, repeated rows are each other's repeats.  Input
    columns named like a result are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.drop("kept_text", "n_words", "n_removed")
    placed = docs.withColumn(ROW_KEY, F.xxhash64(*docs.columns)).repartition(ROW_KEY)
    found = materialize(
        docs.select(F.xxhash64(*docs.columns).alias("key"), "text").mapInArrow(
            _segments(size), "key long, start int, n int, anchor long, content long, again boolean"
        ),
        "segments",
    )
    repeated = found.groupBy("anchor").agg(F.count("*").alias("c"), F.max("again").alias("again")).where("c > 1 or again")
    shared = materialize(found.join(repeated.select("anchor"), "anchor"), "shared-segments")

    distinct = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("n").alias("n"), F.min(F.struct("key", "start")).alias("example")
    )
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"))
    distinct = materialize(distinct.join(variants, "anchor"), "distinct-segments")
    alone = F.col("variants") == 1
    whole = distinct.where(alone & (F.col("copies") > 1)).select(
        "anchor", "content", F.expr("array(named_struct('from', 0, 'to', n))").cast(_RANGES_SQL).alias("ranges")
    )
    wanted = (
        distinct.where(~alone | (F.col("copies") == 1))
        .groupBy(F.col("example.key").alias(ROW_KEY))
        .agg(F.collect_list(F.struct("anchor", "content", "copies", "n", F.col("example.start").alias("start"), (F.col("variants") > MAX_SEGMENTS).alias("crowded"))).alias(WANTED))
    )
    # Rows that are equal in every column share a key; one of them is enough to read the words from.
    words = materialize(
        placed.join(wanted, ROW_KEY).mapInArrow(_segment_words(size), "anchor long, content long, copies long, crowded boolean, words binary")
        .dropDuplicates(["anchor", "content"]),
        "segment-words",
    )
    matched = (
        words.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_match(size), f"anchor long, content long, ranges {_RANGES_SQL}")
    )
    windows = words.where("crowded").mapInArrow(_windows(size), "anchor long, content long, copies long, at int, window long")
    twice = windows.groupBy("window").agg(F.sum("copies").alias("c")).where("c > 1").select("window")
    counted = windows.join(twice, "window").groupBy("anchor", "content").agg(
        F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("ranges")
    )
    ranges = whole.unionByName(matched).unionByName(counted)
    moved = F.expr("transform(ranges, r -> named_struct('from', r.from + start, 'to', r.to + start))")
    by_text = (
        shared.join(ranges.where(F.size("ranges") > 0), ["anchor", "content"]).select(F.col("key").alias(ROW_KEY), moved.alias("ranges"))
        .groupBy(ROW_KEY).agg(F.array_distinct(F.flatten(F.collect_list("ranges"))).alias(FOUND))
    )
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return placed.join(by_text, ROW_KEY, "left").mapInArrow(_cut(size), f"{types}, kept_text string, n_words long, n_removed long")
