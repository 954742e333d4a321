"""Near duplicates among embedding vectors, by product quantisation and an exact check.

Every vector lives in the inverted list of its nearest coarse centroid, and its
residual is coded with one byte per subspace.  Vectors near the border of
another list also send their code there.  In each list the members look up
their distances to all codes present, from tables of partial products.  A code
keeps the length of its own error, so by the triangle inequality no pair that
is close enough fails the lookup.  Only vectors with a near code travel once
more, and their cosines are taken exactly.

Links are counted, not listed: each comparison returns, per vector, its number
of links and one member of its group.  Lists that outgrow a block are compared
block by block, so a large group of near copies is spread over many tasks; only
there does the work grow with the square of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.components import connected_components
from skyroutes.llm.text import prepare_workers
from skyroutes.session import materialize

MIN_COSINE = 0.95
#: Centroids and codes are learned from at most so many vectors, and at most so many components in total.
MAX_SAMPLE, MAX_SAMPLE_VALUES = 1 << 17, 1 << 24
#: Lists grow with the root of the table up to this number; longer lists are then cut into blocks.
MAX_LISTS = 4096
MAX_SUBSPACES, MAX_CODES = 8, 256
#: Borders are taken so wide that a link across one is missed at this many standard deviations.
BORDER_DEVIATIONS = 4.0
#: Components of the vectors in a block; two blocks are compared in one task.
BLOCK_VALUES = 1 << 22
_TILE = 1024
_ROUNDS = 8


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centroids, codes of each subspace of the residuals, and the width of the borders."""

    centroids: np.ndarray  # lists x dimensions
    parts: list[slice]  # dimensions of each subspace
    codes: list[np.ndarray]  # per subspace, codes x its dimensions
    border: float

    def decode(self, home: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.centroids[home] + np.concatenate([book[codes[:, m]] for m, book in enumerate(self.codes)], axis=1)


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    lengths = (centroids**2).sum(axis=1)
    return np.concatenate([np.argmin(lengths - 2 * rows[i : i + _TILE] @ centroids.T, axis=1) for i in range(0, len(rows), _TILE)])


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of ``rows``, at most ``k``; one that loses all its rows stays where it was."""
    centroids = rows[rng.permutation(len(rows))[:k]].copy()
    for _ in range(_ROUNDS):
        own = _nearest(rows, centroids)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centroids[used] = np.add.reduceat(rows[order], first) / np.diff(np.append(first, len(rows)))[:, None]
    return centroids


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; by their largest component first, so no square overflows."""
    scaled = values.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reach(min_cosine: float) -> float:
    """The distance between unit vectors with this cosine."""
    return float(np.sqrt(2 - 2 * min_cosine))


def fit_index(sample: np.ndarray, rows: int, min_cosine: float = MIN_COSINE, seed: int = 7) -> VectorIndex:
    """Learn the index of a table of ``rows`` vectors from a sample of them.

    Of two close vectors on different sides of a border, one lies within half
    their distance of it.  In many dimensions only a small part of that
    distance points across the border; how small follows from the spread of
    the sample over its dimensions.
    """
    rng = np.random.default_rng(seed)
    vectors = _unit(sample).astype(np.float32)
    lists = int(min(MAX_LISTS, max(1, np.sqrt(rows)), max(1, len(vectors) // 8)))
    centroids = _k_means(vectors, lists, rng)
    residuals = vectors - centroids[_nearest(vectors, centroids)]
    width = vectors.shape[1]
    parts = [slice(int(p[0]), int(p[-1]) + 1) for p in np.array_split(np.arange(width), min(MAX_SUBSPACES, width))]
    codes = [_k_means(np.ascontiguousarray(residuals[:, p]), MAX_CODES, rng) for p in parts]
    spread = np.linalg.eigvalsh(np.cov(vectors.T).reshape(width, width)) if len(vectors) > 1 else np.ones(1)
    dimensions = max(1.0, float(spread.sum() ** 2 / max((spread**2).sum(), 1e-12)))
    border = _reach(min_cosine) / 2 * min(1.0, BORDER_DEVIATIONS / np.sqrt(dimensions))
    return VectorIndex(centroids, parts, codes, border)


def _border_lists(rows: np.ndarray, home: np.ndarray, index: VectorIndex) -> list[np.ndarray]:
    """Other lists whose border is near each vector."""
    out: list[np.ndarray] = []
    lengths = (index.centroids**2).sum(axis=1)
    for i in range(0, len(rows), _TILE):
        part, own = rows[i : i + _TILE], home[i : i + _TILE]
        squares = lengths - 2 * part @ index.centroids.T
        beyond = squares - squares[np.arange(len(part)), own][:, None]
        # The distance to a border is the difference of squares over twice the distance of the centroids, which is at most 2.
        row, other = np.nonzero(beyond <= 4 * index.border)
        apart = np.linalg.norm(index.centroids[other] - index.centroids[own[row]], axis=1)
        near = (other != own[row]) & (beyond[row, other] <= 2 * index.border * apart)
        out += np.split(other[near], np.searchsorted(row[near], np.arange(1, len(part))))
    return out


def _encode(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            model: VectorIndex = index.value
            rows = _unit(_matrix(batch.column("embedding"))).astype(np.float32)
            home = _nearest(rows, model.centroids)
            residual = rows - model.centroids[home]
            codes = np.stack([_nearest(np.ascontiguousarray(residual[:, p]), book) for p, book in zip(model.parts, model.codes)], axis=1).astype(np.uint8)
            error = np.linalg.norm(rows - model.decode(home, codes), axis=1)
            near = _border_lists(rows, home, model)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(home, pa.int32()),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(error, pa.float32()),
                    pa.array(near, pa.list_(pa.int32())),
                ],
                [*batch.schema.names, "home", "code", "error", "near"],
            )

    return run


def _near_codes(index, reach: float):
    """A task that finds, in one block of a list's members, which of them and which codes are close to each other."""

    def run(group: pa.Table) -> pa.Table:
        model: VectorIndex = index.value
        member = group.column("embedding").is_valid()
        members = group.filter(member)
        found = np.zeros(group.num_rows, bool)
        if members.num_rows:
            rows = _unit(_matrix(members.column("embedding").combine_chunks())).astype(np.float32)
            own = np.flatnonzero(member.to_numpy())
            nodes = group.column("node").to_numpy()
            home = group.column("home").to_numpy()
            codes = np.frombuffer(b"".join(group.column("code").to_pylist()), np.uint8).reshape(group.num_rows, -1)
            limit = (reach + 1e-4 + group.column("error").to_numpy()) ** 2
            lengths = (model.decode(home, codes) ** 2).sum(axis=1)
            homes, which = np.unique(home, return_inverse=True)
            for i in range(0, len(rows), _TILE):
                part = rows[i : i + _TILE]
                tables = [part[:, p] @ book.T for p, book in zip(model.parts, model.codes)]
                coarse = part @ model.centroids[homes].T
                for j in range(0, group.num_rows, _TILE):
                    to = slice(j, j + _TILE)
                    product = coarse[:, which[to]]
                    for m, table in enumerate(tables):
                        product += table[:, codes[to, m]]
                    close = 1 + lengths[to] - 2 * product <= limit[to]
                    close &= nodes[own[i : i + _TILE]][:, None] != nodes[to]
                    found[own[i : i + _TILE]] |= close.any(axis=1)
                    found[to] |= close.any(axis=0)
        return pa.table({"node": group.column("node").filter(pa.array(found)), "list": group.column("list").filter(pa.array(found))})

    return run


def _smallest_together(count: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` rows the first row of its group."""
    label = np.arange(count)
    if not links:
        return label
    a, b = (np.concatenate(x) for x in zip(*links))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _exact_links(min_cosine: float):
    """A task that compares two blocks of a list, or one with itself, by exact cosine."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        rows = _unit(_matrix(group.column("embedding").combine_chunks()))
        node, home, copies, block = (group.column(c).to_numpy() for c in ("node", "home", "copies", "block"))
        here, low, high = (int(group.column(c)[0].as_py()) for c in ("list", "low", "high"))
        lists = group.column("lists").combine_chunks()
        visits = np.sort(np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()) * MAX_LISTS + lists.flatten().to_numpy())

        def visiting(row: np.ndarray, other: np.ndarray) -> np.ndarray:
            """Whether the rows are also compared in those other lists."""
            wanted = row * MAX_LISTS + other
            return visits[np.minimum(np.searchsorted(visits, wanted), len(visits) - 1)] == wanted

        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        counts = np.zeros(len(rows), np.int64)
        links: list[tuple[np.ndarray, np.ndarray]] = []
        for i in range(0, len(first), _TILE):
            a = first[i : i + _TILE]
            for j in range(0, len(second), _TILE):
                b = second[j : j + _TILE]
                if low == high and b[-1] <= a[0]:
                    continue
                close = rows[a] @ rows[b].T >= min_cosine
                if low == high:
                    close &= a[:, None] < b
                x, y = np.nonzero(close)
                x, y = a[x], b[y]
                # Two guests are left to the lists they live in; a pair that meets in both lists counts in the smaller.
                lives = (home[x] == here) | (home[y] == here)
                other = np.where(home[x] == here, home[y], home[x])
                twice = (other < here) & visiting(x, other) & visiting(y, other)
                x, y = x[lives & ~twice], y[lives & ~twice]
                counts += np.bincount(x, copies[y], len(rows)).astype(np.int64) + np.bincount(y, copies[x], len(rows)).astype(np.int64)
                if len(x):
                    # A spanning part of the tile's links is enough to know its groups.
                    label = _smallest_together(len(rows), [(x, y)])
                    moved = np.flatnonzero(label != np.arange(len(rows)))
                    links.append((moved, label[moved]))
        linked = np.flatnonzero(counts)
        return pa.table({"node": node[linked], "links": counts[linked], "group": node[_smallest_together(len(rows), links)[linked]]})

    return run


def _in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` with the block of their ``list`` that they belong to, and how many blocks it has."""
    sizes = rows.groupBy("list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    return rows.join(F.broadcast(sizes), "list").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int | None = None) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding)``: ``n_links``, ``component_id`` and ``kept``.

    Two rows link if the cosine of their vectors is at least ``min_cosine`` (in
    double precision).  ``component_id`` is the smallest id reachable by
    links, and the row with that id is kept.  Vectors that are null, empty,
    zero, or hold a null or non-finite component link with nothing; so do
    those of another length than most.  Equal vectors are compared once
    and count as links of each other.  Repeated rows get equal results, other
    columns are ignored, and an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    # Two independent 64-bit hashes name a vector.
    names = [F.xxhash64("embedding").alias("hash_a"), F.xxhash64(F.reverse("embedding"), F.lit(1)).alias("hash_b")]
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", F.when(~bad & F.exists("embedding", lambda x: x != 0), F.col("embedding")).alias("embedding"))
    about = rows.where("embedding is not null").groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if about is None:
        return alone
    block_rows = block_rows or max(1, BLOCK_VALUES // about.width)
    rows = rows.withColumn("embedding", F.when(F.size("embedding") == about.width, F.col("embedding")))

    wanted = int(min(MAX_SAMPLE, max(1, MAX_SAMPLE_VALUES // about.width)))
    share = F.pmod(F.xxhash64("embedding", F.lit(2)), F.lit(1 << 40)) < min(1.0, wanted / about.n) * (1 << 40)
    sample = rows.where("embedding is not null").where(share).select("embedding").limit(2 * wanted).toArrow()
    if not sample.num_rows:
        sample = rows.where("embedding is not null").select("embedding").limit(1).toArrow()
    index = spark.sparkContext.broadcast(fit_index(_matrix(sample.column(0).combine_chunks()), about.n, min_cosine))

    kind = vectors.schema["embedding"].dataType.simpleString()
    id_kind = vectors.schema["vec_id"].dataType.simpleString()
    distinct = rows.where("embedding is not null").groupBy(*names).agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    coded = distinct.mapInArrow(
        _encode(index), f"hash_a long, hash_b long, embedding {kind}, copies long, first_id {id_kind}, home int, code binary, error float, near array<int>"
    )
    # The numbers are fixed once they are written.
    coded = materialize(coded.withColumn("node", F.monotonically_increasing_id()), "vectors")

    # Each block of a list's members meets each block of the codes of all members and guests.
    code = ["node", "home", "code", "error"]
    members = _in_blocks(coded.select(F.col("home").alias("list"), "embedding", *code), block_rows)
    guests = coded.select(F.explode("near").alias("list"), *code).union(members.select("list", *code))
    blocks = members.select("list", "blocks").distinct()
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    of_code = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    visiting = guests.join(F.broadcast(blocks), "list").select("list", F.lit(None).cast(kind).alias("embedding"), *code, every.alias("block"), of_code.alias("codes"))
    met = members.select("list", "embedding", *code, "block", every.alias("codes")).union(visiting)
    close = materialize(met.groupBy("list", "block", "codes").applyInArrow(_near_codes(index, _reach(min_cosine)), "node long, list int").distinct(), "close")

    # Vectors with a near code meet again, with all their components.
    lists = close.groupBy("node").agg(F.collect_list("list").alias("lists"))
    again = coded.select("node", "home", "copies", "embedding").join(lists, "node").withColumn("list", F.explode("lists"))
    pairs = _in_blocks(again, block_rows).withColumn("other", every)
    pairs = pairs.select(
        "node", "home", "copies", "embedding", "lists", "list", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    linked = materialize(
        pairs.groupBy("list", "low", "high").applyInArrow(_exact_links(min_cosine), "node long, links long, group long"), "links"
    )
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("group").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = coded.select("node", "hash_a", "hash_b", "copies", "first_id").join(counts, "node", "left").join(groups, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(smallest, "component").select(
        "hash_a", "hash_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    named = rows.select("vec_id", *(F.when(F.col("embedding").isNotNull(), n).alias(c) for n, c in zip(names, ("hash_a", "hash_b"))))
    component = F.coalesce("component_id", "vec_id")
    return named.join(known, ["hash_a", "hash_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
