"""Whitened vectors against dense linear algebra, on invented vectors."""

import numpy as np
import pytest

from reviewlake.llm import whitening


def vectors_of(spark, points, extra=()):
    rows = [(i, [float(c) for c in p], "x") for i, p in enumerate(points)] + list(extra)
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string").repartition(3)


def test_coordinates_equal_dense_eigenvectors(spark):
    random = np.random.default_rng(2)
    points = (random.normal(size=(400, 20)) @ random.normal(size=(20, 20))).astype("float32")
    points[100:200] = points[100]
    unusable = [(900, None, "x"), (901, [], "x"), (902, [1.0], "x"), (903, [float("nan")] * 20, "x"), (904, [None] * 20, "x"), (905, [3e38] * 20, "x")]
    rows = whitening.whiten(vectors_of(spark, points, [*unusable, (7, points[7].tolist(), "again")])).collect()
    x = np.floor(64 * points.astype(float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fitted - sums / n).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes / np.sqrt(values)
    assert len(rows) == 16 * 401 and {r.vec_id for r in rows} == set(range(400))
    sign = {}
    for r in rows:
        k = r.component - 1
        wanted = white[r.vec_id, k]
        if abs(wanted) > 1e-3:
            assert sign.setdefault(k, np.sign(wanted * r.whitened)) == np.sign(wanted * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(wanted), abs=1e-8)
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums, strict=True))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_vectors_without_variance_give_no_components(spark):
    assert whitening.whiten(vectors_of(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(vectors_of(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    assert whitening.whiten(vectors_of(spark, [], [(1, None, "x")])).count() == 0
    # Two of three dimensions depend on each other.
    points = [[i, 2 * i, i * i % 7] for i in range(50)]
    assert {r.component for r in whitening.whiten(vectors_of(spark, points)).collect()} == {1, 2}


def test_factor_and_rotation_rebuild_the_scatter():
    random = np.random.default_rng(4)
    for size, rank in ((1, 1), (5, 3), (40, 40), (6, 0)):
        half = random.normal(size=(size, rank))
        scatter = half @ half.T
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, scatter)
        values, axes = whitening.principal_components(scatter)
        assert np.allclose(axes.T @ axes, np.eye(rank)) and np.allclose(axes * values @ axes.T, scatter)
        assert (np.diff(values) <= 0).all()
