"""Near duplicates by the Jaccard similarity of word n-gram sets, as a blocked sparse matrix product.

Rows of the matrix are distinct n-gram sets, columns are n-grams.  Two sets
with similarity ``t`` or more must share a column among their first
``size - ceil(t * size) + 1`` ones when every set is put in the same order, so
only those columns enter the product.  The order puts n-grams that many
documents share last, which keeps columns short.

Pairs are dropped by bounds that never lose a true pair.  The sizes must be
close enough, and so must the counts of n-grams in each of 32 hash classes.
Then 2,048 bits per set, each the parity of one class, are compared: every
n-gram that only one set has flips one bit, so the sets differ in at least as
many n-grams as bits.  Long texts have more bits, folded to compare them with
shorter ones.  What is left is verified by the exact overlap.  Long columns
(a text with thousands of edited copies) first only compare neighbours; after
those links are joined into components, the rest of the column is compared
across components: the closest pairs first, then, between components that are
still apart, all.  So a group's pairs are not all written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.components import connected_components
from skyroutes.llm.text import WHITE_SPACE, mix, prepare_workers, slices, split_spans, whole_groups
from skyroutes.session import materialize

NGRAM_WORDS = 4
SIMILAR_PERCENT = 85
#: An n-gram found in this many documents is common; the most common ones, up to MAX_COMMON, are ordered last.
COMMON_COUNT, MAX_COMMON = 50, 1_000_000
#: Columns up to this length compare all pairs at once; longer ones compare so many neighbours first.
SHORT_COLUMN, NEIGHBOURS = 8, 1
#: A set is first held against so many of its closest sets in each other component.
CLOSEST = 2
CLASSES, PARITY_BITS = 32, 2048
#: Documents to verify are picked out by this many hash slots of their ids.
ID_SLOTS = 1 << 20
_COUNTED_AT_ONCE = 4_000_000
#: Counts travel in lists of this length and batches of so many lists: Spark holds thousands of rows at a time.
_LISTED, _LISTS_SENT = 32, 4096


def _ngram_sets(part: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, a wordless one none."""
    words = split_spans(part.column("text"), WHITE_SPACE, fold_case=True)
    starts, hashes = words.windows(size)
    bounds = np.searchsorted(starts, words.first)
    out = []
    for i, n in enumerate(words.counts.tolist()):
        if 0 < n < size:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            out.append(mix(np.array([np.bitwise_xor.reduce(mix(own + np.arange(n, dtype=np.uint64)))], np.uint64)))
            continue
        own = np.sort(hashes[bounds[i] : bounds[i + 1]])
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


def _set_id(ngrams: np.ndarray) -> int:
    return int(mix(np.array([ngrams.sum() + np.uint64(len(ngrams))], np.uint64)).view(np.int64)[0])


def _classes(ngrams: np.ndarray) -> bytes:
    """How many n-grams fall into each class, 255 at most."""
    return np.minimum(np.bincount((ngrams >> np.uint64(59)).astype(np.int64), minlength=CLASSES), 255).astype(np.uint8).tobytes()


def _parity(ngrams: np.ndarray, bits: int = PARITY_BITS) -> bytes:
    counts = np.bincount((ngrams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _fine_parity(ngrams: np.ndarray) -> bytes | None:
    """Four bits or more per n-gram, for sets that are too large for ``PARITY_BITS``."""
    bits = 1 << (4 * len(ngrams)).bit_length()
    return _parity(ngrams, bits) if bits > 2 * PARITY_BITS else None


def _differing(a: bytes, b: bytes) -> int:
    """Bits that differ, once the longer value is folded to the length of the other."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short).sum())


def _common(sets: list[np.ndarray]) -> pa.ListArray:
    """N-grams that several of these documents have, with their number, in short lists."""
    values = np.concatenate(sets)
    values.sort()
    often = np.unique(values[2:][values[2:] == values[:-2]])
    counts = np.searchsorted(values, often, "right") - np.searchsorted(values, often)
    counted = pa.StructArray.from_arrays([pa.array(often.view(np.int64)), pa.array(counts, pa.int64())], ["ngram", "n"])
    return pa.ListArray.from_arrays(pa.array([*range(0, len(often), _LISTED), len(often)], pa.int32()), counted)


def _describe(size: int):
    """One row per document, and rows without a document that carry counts of common n-grams."""
    kinds = pa.struct([("ngram", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def common(id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            found = _common(waiting)
            waiting.clear()
            for at in range(0, len(found), _LISTS_SENT):
                part = found[at : at + _LISTS_SENT]
                empty = [pa.nulls(len(part), kind) for kind in (id_type, pa.int64(), pa.int64(), *[pa.binary()] * 3)]
                yield pa.RecordBatch.from_arrays([*empty, part], names)

        names = ["doc_id", "n_shingles", "set_id", "classes", "parity", "fine", "common"]
        id_type = None
        for part in slices(batches):
            id_type = part.column("doc_id").type
            sets = _ngram_sets(part, size)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_set_id, sets), pa.int64()), pa.array(map(_classes, sets), pa.binary()),
                 pa.array(map(_parity, sets), pa.binary()), pa.array(map(_fine_parity, sets), pa.binary()), pa.nulls(len(sets), pa.list_(kinds))],
                names,
            )
            waiting += sets
            if sum(map(len, waiting)) > _COUNTED_AT_ONCE:
                yield from common(id_type)
        if waiting:
            yield from common(id_type)

    return run


def _prefixes(common, size: int, percent: int):
    """The columns each distinct set is entered under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        seen: set[int] = set()
        for part in slices(batches):
            columns, ids = [np.zeros(0, np.uint64)], []
            for ngrams in _ngram_sets(part, size):
                name = _set_id(ngrams)
                if not len(ngrams) or name in seen:
                    continue
                seen.add(name)
                if len(last):
                    late = last[np.minimum(np.searchsorted(last, ngrams), len(last) - 1)] == ngrams
                    ngrams = np.concatenate([ngrams[~late], ngrams[late]])
                n = len(ngrams)
                columns.append(ngrams[: n + (-percent * n // 100) + 1])
                ids.append((name, len(columns[-1])))
            names, lengths = np.array(ids, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(columns).view(np.int64)), pa.array(np.repeat(names, lengths))], ["ngram", "set_id"]
            )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns that several sets have, with their length and without repeated entries; most belong to one set only."""
    for table in whole_groups(batches, "ngram"):
        ngrams, ids = (table[c].to_numpy() for c in ("ngram", "set_id"))
        once = np.append(True, (ngrams[1:] != ngrams[:-1]) | (ids[1:] != ids[:-1]))[: len(ngrams)]
        ngrams, ids = ngrams[once], ids[once]
        opens = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1])[: len(ngrams)])
        length = np.repeat(*[np.diff(np.append(opens, len(ngrams)))] * 2)
        keep = length > 1
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (ngrams, ids, length)], ["ngram", "set_id", "length"])


def _possible(apart: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets that differ in ``apart`` n-grams or more can still be similar enough."""
    apart = np.maximum(apart, np.abs(size_a - size_b))
    return (100 + percent) * apart <= (100 - percent) * (size_a + size_b)


def _vectors(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """One row of numbers for each binary value; all values have one length."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _flipped(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)


def _pair_batch(one: list[np.ndarray], two: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (one, two))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _compare_near(percent: int):
    """Pairs worth a closer look: all of a short column, neighbours in a long one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "ngram"):
            ngrams, ids, sizes = (table[c].to_numpy() for c in ("ngram", "set_id", "n_shingles"))
            classes = _vectors(table["classes"], np.uint8).astype(np.int16)
            opens = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1])[: len(ngrams)])
            length = np.repeat(*[np.diff(np.append(opens, len(ngrams)))] * 2)
            one, two = [], []
            for step in range(1, SHORT_COLUMN):
                a = np.arange(max(len(ngrams) - step, 0))
                a = a[(ngrams[a] == ngrams[a + step]) & ((length[a] <= SHORT_COLUMN) | (step <= NEIGHBOURS))]
                apart = np.abs(classes[a] - classes[a + step]).sum(axis=1, dtype=np.int64)
                a = a[_possible(apart, sizes[a], sizes[a + step], percent)]
                one.append(ids[a])
                two.append(ids[a + step])
            yield _pair_batch(one, two)

    return run


def _closest(apart: np.ndarray, parts: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` smallest distances in each component."""
    order = np.lexsort((apart, parts))
    ranked = parts[order]
    opens = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
    place = np.arange(len(ranked)) - np.repeat(opens, np.diff(np.append(opens, len(ranked))))
    return order[place < count]


def _compare_across(percent: int, count: int | None):
    """Pairs worth verifying between the components of long columns: all, or the ``count`` closest of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "ngram"):
            ngrams, ids, sizes, parts = (table[c].to_numpy() for c in ("ngram", "set_id", "n_shingles", "component"))
            bits = _vectors(table["parity"], np.uint64)
            opens = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1])[: len(ngrams)])
            one, two = [], []
            for own in np.split(np.arange(len(ngrams)), opens[1:]):
                names, counts = np.unique(parts[own], return_counts=True)
                for i in own[parts[own] != names[counts.argmax()]].tolist() if len(own) else ():
                    other = own[parts[own] != parts[i]]
                    apart = _flipped(bits[other], bits[i])
                    near = _possible(apart, sizes[other], sizes[i], percent)
                    other, apart = other[near], apart[near]
                    if count:
                        other = other[_closest(apart, parts[other], count)]
                    one.append(np.full(len(other), ids[i]))
                    two.append(ids[other])
            yield _pair_batch(one, two)

    return run


def _keep_possible(percent: int):
    """Drop the pairs whose parity bits rule the similarity out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            bits = (part.column(c).to_pylist() for c in ("parity_a", "parity_b"))
            apart = np.array([_differing(a, b) for a, b in zip(*bits)], np.int64)
            sizes = [part.column(c).to_numpy() for c in ("n_a", "n_b")]
            yield part.select(["a", "b", "id_a", "id_b"]).filter(pa.array(_possible(apart, *sizes, percent)))

    return run


def _verify(size: int, percent: int):
    """Keep the pairs whose exact overlap reaches the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_b"):
            left = part.select(["text_a"]).rename_columns(["text"])
            distinct = pc.dictionary_encode(left.column("text"))
            sets = _ngram_sets(pa.RecordBatch.from_arrays([distinct.dictionary], ["text"]), size)
            others = _ngram_sets(part.select(["text_b"]).rename_columns(["text"]), size)
            keep = []
            for i, b in zip(distinct.indices.to_pylist(), others):
                a = sets[i]
                shared = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents that may occur in ``pairs``, found where they are read, so that other texts are not shuffled.

    Ids are compared by hash slot: the broadcast stays small however many pairs there are.
    """
    def slot(name: str):
        return F.pmod(F.xxhash64(name), F.lit(ID_SLOTS)).alias("slot")

    wanted = pairs.select(slot("id_a")).union(pairs.select(slot("id_b"))).distinct()
    return docs.select("doc_id", "text", slot("doc_id")).join(F.broadcast(wanted), "slot", "left_semi").drop("slot")


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of sets that are similar, checked on one document of each."""
    about = sets.select("set_id", "doc_id", "n_shingles", F.coalesce("fine", "parity"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = pairs.join(about.toDF("a", "id_a", "n_a", "parity_a"), "a").join(about.toDF("b", "id_b", "n_b", "parity_b"), "b")
    named = materialize(named.mapInArrow(_keep_possible(percent), f"a long, b long, id_a {kind}, id_b {kind}"), "pairs")
    texts = _texts_of(docs, named)
    sides = [texts.select(F.col("doc_id").alias(f"id_{x}"), F.col("text").alias(f"text_{x}")).join(named, f"id_{x}").select("a", "b", f"text_{x}") for x in "ab"]
    both = sides[0].join(sides[1], ["a", "b"])
    return materialize(both.mapInArrow(_verify(size, percent), "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents link when their sets of ``size``-word n-grams, A-Z
    lower-cased, share ``percent`` or more of their union; ``component_id`` is
    the smallest id reachable by links.  Null, empty and wordless texts have an
    empty set and stay alone; equal texts always link.  A repeated ``doc_id``
    keeps one row per repeat.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _describe(size),
            f"doc_id {kind}, n_shingles long, set_id long, classes binary, parity binary, fine binary, common array<struct<ngram:long,n:long>>",
        ),
        "ngram-sets",
    )
    common = (
        described.select(F.explode("common").alias("c")).groupBy("c.ngram").agg(F.sum("c.n").alias("n"))
        .where(F.col("n") >= COMMON_COUNT).orderBy(F.desc("n"), "ngram").limit(MAX_COMMON).select("ngram").toArrow()
    )
    last = spark.sparkContext.broadcast(np.sort(common["ngram"].to_numpy().view(np.uint64)))
    sets = described.where("n_shingles is not null").drop("common")
    example = F.min_by(F.struct("doc_id", "n_shingles", "classes", "parity", "fine"), "doc_id").alias("e")
    distinct = materialize(sets.where("n_shingles > 0").groupBy("set_id").agg(example).select("set_id", "e.*"), "distinct-sets")

    entries = docs.select("text").mapInArrow(_prefixes(last, size, percent), "ngram long, set_id long")
    shared = materialize(
        entries.repartition("ngram").sortWithinPartitions("ngram", "set_id").mapInArrow(_shared, "ngram long, set_id long, length long"), "ngram-columns"
    )
    columns = shared.select("ngram", "set_id").join(distinct.select("set_id", "n_shingles", "classes"), "set_id")
    near = columns.repartition("ngram").sortWithinPartitions("ngram", "set_id").mapInArrow(_compare_near(percent), "a long, b long")
    links = _links(docs, distinct, near.distinct(), size, percent)
    parts = connected_components(links)

    long = shared.where(F.col("length") > SHORT_COLUMN).select("ngram", "set_id")
    for count in (CLOSEST, None):
        labelled = long.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")
        )
        apart = (
            labelled.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("ngram")
        )
        rest = (
            labelled.join(apart, "ngram").join(distinct.select("set_id", "n_shingles", "parity"), "set_id")
            .repartition("ngram").sortWithinPartitions("ngram", "set_id")
            .mapInArrow(_compare_across(percent, count), "a long, b long").distinct()
        )
        more = _links(docs, distinct, rest, size, percent)
        if more.limit(1).count():
            links = links.union(more)
            parts = connected_components(links)

    group = F.coalesce("component", "set_id")
    joined = sets.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", group)
    smallest = joined.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return joined.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )
