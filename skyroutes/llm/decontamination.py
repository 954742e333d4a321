"""Benchmark decontamination: documents that contain passages of benchmark items.

An item is cut into windows of consecutive words.  A document can only contain
a window if it contains the window's rarest shingle, so this is a set join on
one necessary token: each window is filed under the word pair that the corpus
has least often, documents look up their pairs, and the few candidates are
held to the length and positional bounds and then compared word by word.

The item side is worked on in blocks of bounded size.  One block, all that a
usual benchmark suite fills, is one pass over the documents; more items mean
more passes, never a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.text import COUNTED_SLICE_BYTES, NOT_ALPHANUMERIC, Spans, arrow_map, prepare_workers, slices, split_spans, window_hashes

WINDOW_WORDS = 13
#: Item text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20
#: A document is contaminated if at least one in so many of its words is hit.
WORDS_PER_HIT = 20


@dataclass
class Windows:
    """Distinct windows of a block of items, as hashes of their words, and the items that hold them."""

    words: np.ndarray  # one row per window, 0 beyond its size
    sizes: np.ndarray
    items: list[list[str]]


@dataclass
class PrefixIndex:
    """Windows by their rarest shingle: keys in order, with the windows of each and the shingle's place there."""

    keys: np.ndarray
    first: np.ndarray
    window: np.ndarray
    place: np.ndarray


def _item_windows(rows: list, size: int) -> Windows:
    words = split_spans(pa.array([r.text for r in rows], pa.string()), NOT_ALPHANUMERIC, fold_case=True)
    found: dict[bytes, set[str]] = {}
    for i, row in enumerate(rows):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        for at in range(max(1, len(own) - size + 1) if len(own) else 0):
            found.setdefault(own[at : at + size].tobytes(), set()).add(str(row.item_id))
    table = np.zeros((len(found), size), np.uint64)
    sizes = np.array([len(k) // 8 for k in found], np.int64)
    for i, key in enumerate(found):
        table[i, : sizes[i]] = np.frombuffer(key, np.uint64)
    return Windows(table, sizes, [sorted(x) for x in found.values()])


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hash of each word and its successor; the last word stands alone."""
    return np.concatenate([window_hashes(words, 2), words[-1:]])


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` that hold a key, and which key."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    hit = np.flatnonzero(keys[at] == values)
    return hit, at[hit]


def _doc_shingles(words: Spans, single: bool) -> np.ndarray:
    """Word pairs of the documents, or the words themselves for windows of one word."""
    return words.hashes if single else window_hashes(words.hashes, 2)


def _rarity(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """How often each shingle occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(sent.value), np.int64)
        for part in slices(batches, size=COUNTED_SLICE_BYTES):
            words = split_spans(part.column("text"), NOT_ALPHANUMERIC, fold_case=True)
            n += np.bincount(_lookup(sent.value, _doc_shingles(words, False))[1], minlength=len(n))
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["key", "n"])

    total = np.zeros(len(keys), np.int64)
    for row in docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect():
        total[row.key] = row.n
    return total


def _prefix_index(docs: DataFrame, windows: Windows) -> tuple[PrefixIndex, PrefixIndex]:
    """Windows of two words or more under their rarest pair, and one-word windows under their word."""
    many = np.flatnonzero(windows.sizes > 1)
    pairs = [_shingles(windows.words[w, : windows.sizes[w]])[:-1] for w in many]
    keys = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)
    counts = _rarity(docs, keys) if len(keys) else keys
    places = [int(np.argmin(counts[np.searchsorted(keys, p)])) for p in pairs]
    one = np.flatnonzero(windows.sizes == 1)
    return (
        _index(np.array([p[i] for p, i in zip(pairs, places)], np.uint64), many, np.array(places, np.int64)),
        _index(windows.words[one, 0], one, np.zeros(len(one), np.int64)),
    )


def _index(shingle: np.ndarray, window: np.ndarray, place: np.ndarray) -> PrefixIndex:
    order = np.argsort(shingle, kind="stable")
    keys, first = np.unique(shingle[order], return_index=True)
    return PrefixIndex(keys, np.append(first, len(order)), window[order], place[order])


def _matches(words: Spans, windows: Windows, index: PrefixIndex, single: bool) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of each exact occurrence in the documents."""
    hit, key = _lookup(index.keys, _doc_shingles(words, single))
    n = index.first[key + 1] - index.first[key]
    entry = np.repeat(index.first[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
    window, start = index.window[entry], np.repeat(hit, n) - index.place[entry]
    ends = np.repeat(words.first[1:], words.counts)
    begins = np.repeat(words.first[:-1], words.counts)
    at = np.repeat(hit, n)
    fits = (start >= begins[at]) & (start + windows.sizes[window] <= ends[at])
    window, start = window[fits], start[fits]
    for k in range(windows.words.shape[1]):
        inside = k < windows.sizes[window]
        same = ~inside | (words.hashes[np.minimum(start + k, len(words.hashes) - 1)] == windows.words[window, k])
        window, start = window[same], start[same]
    return start, window


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages in each whole text.

    ``items`` has ``item_id`` and ``text``; an item with fewer words than
    ``window`` is one window, one without words none, and rows without an id
    are left out.  Adds ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (ids found, sorted as strings) and ``contaminated`` (hit words
    are at least one in 20).  Null and empty texts have no words and are clean;
    repeated documents are judged alike.  Input columns with these names are
    replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.drop("n_words", "n_hit", "items", "contaminated", "spans")
    named = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "spans": F.expr("cast(array() as array<struct<start:long,end:long>>)"),
        "items": F.expr("cast(array() as array<string>)"),
    })
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        windows = _item_windows(rows, window)
        out = out.mapInArrow(_finder(spark, windows, _prefix_index(docs, windows)), out.schema)
    hit = F.expr(
        "aggregate(array_sort(spans), named_struct('upto', 0L, 'n', 0L),"
        " (a, s) -> named_struct('upto', greatest(a.upto, s.end), 'n', a.n + greatest(0L, s.end - greatest(a.upto, s.start))),"
        " a -> a.n)"
    )
    out = out.withColumn("n_hit", hit).withColumn("items", F.array_sort(F.array_distinct("items")))
    return out.drop("spans").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    )


def _finder(spark, windows: Windows, indexes: tuple[PrefixIndex, PrefixIndex]):
    """Appends what one block of windows finds to each document's spans and items."""
    sent = spark.sparkContext.broadcast((windows, indexes))

    def find(part: pa.RecordBatch) -> pa.RecordBatch:
        windows, indexes = sent.value
        words = split_spans(part.column("text"), NOT_ALPHANUMERIC, fold_case=True)
        found = [_matches(words, windows, index, single) for index, single in zip(indexes, (False, True))]
        start, window = (np.concatenate(x) for x in zip(*found))
        columns = dict(zip(part.schema.names, part.columns))
        columns["n_words"] = pa.array(words.counts)
        if len(start):
            spans, items = columns["spans"].to_pylist(), columns["items"].to_pylist()
            row = np.searchsorted(words.first, start, "right") - 1
            for r, s, w in zip(row.tolist(), start.tolist(), window.tolist()):
                at = s - int(words.first[r])
                spans[r].append({"start": at, "end": at + int(windows.sizes[w])})
                items[r] = sorted({*items[r], *windows.items[w]})
            columns["spans"] = pa.array(spans, columns["spans"].type)
            columns["items"] = pa.array(items, columns["items"].type)
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return arrow_map(find)
