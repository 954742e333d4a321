"""Near-duplicate vectors against all cosines taken one by one."""

from __future__ import annotations

import numpy as np
import pytest

from skyroutes.llm import queries
from skyroutes.llm import vector_duplicates as vd


def brute_force(rows: list[tuple], least: float = 0.95) -> dict:
    """Links and group of every row, as (n_links, component_id)."""
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([rows[i][1] for i in usable], float)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    np.fill_diagonal(near, True)
    label = np.array([rows[i][0] for i in usable])
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            break
        label = new
    out = {i: (0, i) for i, _ in rows}
    out |= {rows[i][0]: (int(n.sum()) - 1, int(g)) for i, n, g in zip(usable, near, label)}
    return out


def found(frame) -> dict:
    rows = frame.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_whole_tables(spark, data_root, name):
    table = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "embedding")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    if len({i for i, _ in rows}) == len(rows):
        expected = brute_force(rows)
        assert found(queries.near_duplicate_vectors(spark, f"{data_root}/{name}")) == expected
    else:
        assert queries.near_duplicate_vectors(spark, f"{data_root}/{name}").count() == len(rows)


def clustered(rng, dims: int) -> list[tuple]:
    """Made-up vectors: background, chains of neighbours, a large group of near copies, exact copies."""
    background = rng.normal(size=(1500, dims))
    group = rng.normal(size=dims) + 0.12 * rng.normal(size=(900, dims))
    steps = np.linspace(0, 2, 12)[:, None]
    a, b = np.linalg.qr(rng.normal(size=(dims, 2)))[0].T
    vectors = np.concatenate([background, group, np.cos(steps) * a + np.sin(steps) * b, np.repeat(background[:1], 300, axis=0) * 3])
    return [(i, v) for i, v in enumerate(vectors[rng.permutation(len(vectors))].astype(np.float32).tolist())]


@pytest.mark.parametrize("dims", [3, 48])
@pytest.mark.parametrize("block_rows", [None, 100])
def test_groups_spread_over_blocks(spark, dims, block_rows):
    rows = clustered(np.random.default_rng(dims), dims)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    actual, expected = found(vd.link_vectors(frame, block_rows=block_rows)), brute_force(rows)
    links, wanted = (sum(n for n, _ in x.values()) for x in (actual, expected))
    assert all(n <= expected[i][0] for i, (n, _) in actual.items())
    assert links >= 0.999 * wanted


def test_odd_vectors(spark):
    rows = [
        (5, [1.0, 0.0]), (3, [2.0, 0.0]), (9, [1.0, 0.01]), (1, None), (2, []), (4, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]),
        (8, [float("inf"), 1.0]), (10, [1e300, 1e300]), (11, [1e-300, 1e-300]), (12, [1.0, 2.0, 3.0]), (13, [-1.0, 0.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as node", "0 as home")
    expected = {i: (0, i) for i, _ in rows} | {5: (2, 3), 3: (2, 3), 9: (2, 3), 10: (1, 10), 11: (1, 10)}
    assert found(vd.link_vectors(frame)) == expected
    assert vd.link_vectors(frame.limit(0)).collect() == []
    assert found(vd.link_vectors(frame.where("vec_id in (1, 4)"))) == {1: (0, 1), 4: (0, 4)}
    twice = vd.link_vectors(frame.where("vec_id in (5, 12)").union(frame.where("vec_id = 5")))
    assert sorted(tuple(r) for r in twice.collect()) == [(5, 1, 5, True), (5, 1, 5, True), (12, 0, 12, True)]
