"""Fill-in-the-middle training texts: cut a document at two unit boundaries and move its middle to the end.

A unit is a word with the white space before it; white space at the end of a
text is a unit of its own.  Both cuts fall on boundaries between units.  Each
text's boundaries are kept as a compressed set of code point offsets, in which
a cut is found by its rank: search the container that holds the rank, then
select inside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.text import WHITE_SPACE, arrow_map, prepare_workers, split_spans

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Texts in a hundred that are rearranged, and those of them with the suffix first.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

#: Offsets share a container if they agree in all but their lowest 16 bits.
_LOW_BITS = 16
#: Above so many offsets a bitmap (8 KiB) is smaller than an array of 16-bit integers.
_MAX_ARRAY = 4096


@dataclass(frozen=True)
class ArrayContainer:
    """Sparse offsets, listed in order."""

    low: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.low[rank])


@dataclass(frozen=True)
class BitmapContainer:
    """Dense offsets, one bit each, with the number of bits set before each word of 64."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, low: np.ndarray) -> BitmapContainer:
        bits = np.zeros(1 << _LOW_BITS, np.uint8)
        bits[low] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        return cls(words, np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words))

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - int(self.before[word])])


@dataclass(frozen=True)
class RunContainer:
    """Stretches of consecutive offsets: where each starts and how many offsets precede it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


Container = ArrayContainer | BitmapContainer | RunContainer


def _container(low: np.ndarray) -> Container:
    """The smallest of the three layouts for offsets in order."""
    runs = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-2) != 1)
    if 2 * len(runs) < min(len(low), _MAX_ARRAY):
        return RunContainer(low[runs], runs)
    return ArrayContainer(low) if len(low) <= _MAX_ARRAY else BitmapContainer.of(low)


@dataclass(frozen=True)
class BoundarySet:
    """Offsets in order, in containers of 65,536 possible offsets each."""

    high: np.ndarray
    containers: list[Container]
    before: np.ndarray  # offsets in earlier containers, and the total at the end

    @classmethod
    def of(cls, offsets: np.ndarray) -> BoundarySet:
        high = offsets >> _LOW_BITS
        first = np.flatnonzero(np.diff(high, prepend=-1))
        low = (offsets & ((1 << _LOW_BITS) - 1)).astype(np.uint16)
        before = np.append(first, len(offsets))
        return cls(high[first], [_container(low[a:b]) for a, b in zip(before[:-1], before[1:])], before)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The offset that has ``rank`` others before it."""
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return (int(self.high[at]) << _LOW_BITS) + self.containers[at].select(rank - int(self.before[at]))


def _unit_ends(texts: pa.Array) -> list[np.ndarray]:
    """Code point offsets at which each text's units end, after a 0 for the start of the text."""
    words = split_spans(texts, WHITE_SPACE)
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)])
    bounds, ends = points[words.bounds], points[words.ends]
    out = []
    for i in range(len(bounds) - 1):
        own = ends[words.first[i] : words.first[i + 1]] - bounds[i]
        length = bounds[i + 1] - bounds[i]
        tail = [length] if length and (not len(own) or own[-1] < length) else []
        out.append(np.concatenate([[0], own, tail]).astype(np.int64))
    return out


def _cuts(part: pa.RecordBatch) -> pa.RecordBatch:
    draws = zip(part.column("__fim_a").to_pylist(), part.column("__fim_b").to_pylist())
    units, first, second = [], [], []
    for ends, (a, b) in zip(_unit_ends(part.column("text")), draws):
        boundaries = BoundarySet.of(ends)
        low, high = sorted((a % len(boundaries), b % len(boundaries)))
        units.append(len(boundaries) - 1)
        first.append(boundaries.select(low))
        second.append(boundaries.select(high))
    kept = part.drop_columns(["__fim_a", "__fim_b"])
    found = [pa.array(x, pa.int64()) for x in (units, first, second)]
    return pa.RecordBatch.from_arrays([*kept.columns, *found], [*kept.schema.names, "__fim_units", "__fim_first", "__fim_second"])


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the training text ``output``.

    All choices follow from a SHA-256 of the seed and ``doc_id``, so a rerun
    repeats them.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain``: the text as it is, with null for both
    lengths.  Texts that hold a marker themselves stay plain, and so does an
    empty text; a null text counts as empty.  A null id draws like an empty
    one, repeated rows get equal results, an empty table gives an empty one,
    and input columns with these five names are replaced.
    """
    prepare_workers(docs.sparkSession)
    kept = docs.drop("n_units", "form", "prefix_chars", "middle_chars", "output")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    cut = kept.withColumns({"__fim_a": draw(0), "__fim_b": draw(1)}).mapInArrow(
        arrow_map(_cuts), f"{types}, __fim_units long, __fim_first long, __fim_second long"
    )
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= rearranged), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    )
    first, second = F.col("__fim_first").cast("int"), F.col("__fim_second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        *kept.columns,
        F.col("__fim_units").alias("n_units"),
        "form",
        F.when(moved, F.col("__fim_first")).alias("prefix_chars"),
        F.when(moved, F.col("__fim_second") - F.col("__fim_first")).alias("middle_chars"),
        F.when(~moved, text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The original text of a training text made by :func:`fill_in_middle`."""

    def between(marker: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, marker, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
