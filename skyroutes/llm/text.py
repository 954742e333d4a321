"""Words, lines and word windows of many texts at once, hashed straight from Arrow buffers.

Texts arrive in Python tasks as Arrow batches.  The functions here find word
bounds and 64-bit hashes with a handful of array operations per slice of a
batch, so no Python object is made per word.  Equal words always hash alike;
different ones collide with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from skyroutes.session import ship_package

#: Texts are worked on in slices of about this many bytes, which bounds the memory of a task: its arrays take some
#: hundred times as much, and a Python worker keeps most of what it ever needed.
SLICE_BYTES = 1 << 18
#: Slices for tasks that sum up counts in each slice, which costs more the more slices there are.
COUNTED_SLICE_BYTES = 1 << 20
#: Size of the Arrow batches that Spark hands to a task.  Spark, the task and its result each hold one or two.
BATCH_BYTES = 2 << 20
_CHUNK = 1 << 18
_STEP = 0x9E3779B97F4A7C15  # odd, so its powers can be divided out again
_UNSTEP = pow(_STEP, -1, 1 << 64)

#: Byte classes: everything that separates words.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())
LINE_FEED = b"\n"

#: Lower-cases A-Z and leaves every other byte of UTF-8 text alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BYTE_HASH = np.random.default_rng(20_231).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python tasks and hand them texts in small batches.

    Sets ``spark.sql.execution.arrow.maxBytesPerBatch`` for the session: at
    Spark's 64 MB, batches of long texts take most of an executor's memory
    outside the heap.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, step in enumerate((_STEP, _UNSTEP)):
            table = np.full(max(n, _CHUNK), step, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for spans in order that do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(int(np.searchsorted(ends, base + _CHUNK, "right")), i + 1)
        part = values[base : int(ends[j - 1])]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * up[: len(part)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries; windows may cross from one text into the next."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(words) - size + 1])


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the entries from each start to its end; ranges may overlap."""
    up, down = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Spans:
    """Words (or lines) of several texts: hashes, byte bounds and where each text's share begins."""

    data: np.ndarray  # the bytes of all texts, one after another
    bounds: np.ndarray  # byte bounds of each text, one more than there are texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the spans of text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each span belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start (as a span number) and hash of each window of ``size`` spans inside one text."""
        hashes = window_hashes(self.hashes, size)
        starts = np.arange(len(hashes))
        inside = np.repeat(self.first[1:], self.counts)[: len(hashes)] >= starts + size
        return starts[inside], hashes[inside]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; a null is an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[int(bounds[0]) : int(bounds[-1])], bounds - bounds[0]


def split_spans(texts: pa.Array, separators: bytes, fold_case: bool = False) -> Spans:
    """All maximal runs of bytes outside ``separators``, in each text."""
    data, bounds = text_buffers(texts)
    inner = np.ones(256, bool)
    inner[list(separators)] = False
    inside = inner[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    table = _BYTE_HASH[np.frombuffer(LOWER, np.uint8)] if fold_case else _BYTE_HASH
    first = np.searchsorted(starts, bounds)
    return Spans(data, bounds, starts, ends, span_hashes(data, starts, ends, table), first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1, at + 1)
            yield batch.slice(at, end - at)
            at = end


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's share."""
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def within_text(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Tie hashes to their text, so that only spans of one text can be equal."""
    return mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the entries that occur twice or more."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def arrow_map(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"):
    """A function for ``mapInArrow`` that applies ``work`` to slices of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield work(part)

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` in tables that never split rows with an equal value."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut or waiting and waiting[-1].column(column)[-1].as_py() != int(values[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
