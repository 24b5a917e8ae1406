"""Whitening and hard negatives against NumPy and brute force, on small made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, search long"
NAN, INFINITE = float("nan"), float("inf")


def vectors(n: int = 400, size: int = 6) -> list[tuple]:
    """Made up for the tests: clusters by label, copies, ties, and rows that must take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, size))
    rows = [(i, int(i % 4), (centres[i % 4] + rng.normal(size=size) * 0.7).astype(np.float32).tolist(), i) for i in range(n)]
    rows += [(n + i, 1, rows[5][2], 0) for i in range(7)]
    odd = [None, [1.0] * (size - 1) + [None], [NAN] + [0.0] * (size - 1), [0.0] * (size - 1) + [-INFINITE]]
    return [*rows, *((n + 100 + 50 * i, 2, v, 0) for i, v in enumerate(odd)), (n + 50, None, rows[0][2], None)]


def usable(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[2] is not None and all(c is not None and math.isfinite(c) for c in r[2])]


def whole(rows: list[tuple]) -> np.ndarray:
    return np.array([[math.floor(256 * c) for c in r[2]] for r in rows])


def test_whitening_equals_numpy(spark, tmp_path):
    rows = vectors()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    kept = usable(rows)
    x, ids = whole(kept), [r[0] for r in kept]
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = got.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-9)
    assert len(got) == 4 * len(kept) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    first = got[got.component == 1].set_index("vec_id").loc[ids]
    assert (first.deviation.to_numpy() == ((n * x - sums) ** 2).sum(1)).all()
    assert np.allclose(got.groupby("component").explained.first(), (values[::-1] / values.sum())[:4])


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0], [1.0]], [[]]])
def test_without_spread_there_is_no_component(spark, tmp_path, rows):
    data = [(i, 0, v, 0) for i, v in enumerate(rows)]
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_fewer_components_than_wanted_and_unequal_lengths(spark, tmp_path):
    data = [(0, 0, [1.0, 0.0, 0.0], 0), (1, 0, [-1.0], 0), (2, 0, [0.5], 0)]
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert [r["component"] for r in got] == [1, 1, 1] and all(r["explained"] == 1.0 for r in got)


def test_polynomial_of_repeated_and_zero_roots(spark):
    # The basis is orthogonal with rows of length two, so the roots are 20, 20, 8 and 0.
    basis = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    matrix = (basis.T @ np.diag([5, 5, 2, 0]) @ basis).astype(object)
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == [0, -3200, 720, -48, 1]
    assert whitening.largest_roots(found, 3) == [20, 20, 8]
    assert [whitening.roots_above(found, p) for p in (-1, 0, 8, 19, 20)] == [4, 3, 2, 2, 0]
    space = whitening.null_space(matrix, whitening.Decimal(20), 2)
    assert np.allclose(space @ space.T, np.eye(2)) and np.allclose(matrix.astype(float) @ space.T, 20 * space.T)


def test_exact_sums_beyond_a_long(spark):
    big = 2**62
    rows = spark.createDataFrame([([big, 1],), ([-big, 2],), ([big - 1, 3],)], "x array<long>")
    n, sums, spread = whitening.scatter(rows)
    x = np.array([[big, 1], [-big, 2], [big - 1, 3]], object)
    assert (n, sums) == (3, list(x.sum(0))) and (spread == 3 * x.T @ x - np.outer(x.sum(0), x.sum(0))).all()


def brute_force(rows: list[tuple], step: int) -> set[tuple]:
    kept = [r for r in usable(rows) if r[1] is not None]
    x, found = whole(kept), set()
    for a, anchor in enumerate(kept):
        if anchor[0] % step:
            continue
        score = (x @ x[a]).tolist()
        order = sorted(range(len(kept)), key=lambda i: (-score[i], kept[i][0]))
        for p in [i for i in order if kept[i][1] == anchor[1] and i != a][:5]:
            hard = [i for i in order if kept[i][1] != anchor[1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(anchor[0], kept[p][0], k, kept[i][0], score[p], score[i]) for k, i in enumerate(hard[:5], 1)}
    return found


@pytest.mark.parametrize(("block", "tile"), [(4096, 2**21), (9, 50)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rows = vectors()
    mined = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in mined.collect()]
    assert set(got) == brute_force(rows, 10) and len(set(got)) == len(got) > 100


def test_hard_negatives_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0], 0), (1, None, [1.0], 0), (2, 3, None, 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).count() == 0


def test_segments_bound_the_score():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-99, 99, (2, 50, 21))
    for segments in (1, 4, 16, 40):
        a, b = hard_negatives.summary(x, segments), hard_negatives.summary(y, segments)
        n = a.shape[1] // 2
        miss = np.abs(x @ y.T - a[:, :n] @ b[:, :n].T)
        assert (miss <= a[:, n:] @ b[:, n:].T + 1e-6).all()
