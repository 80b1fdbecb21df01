"""Whitening against NumPy's eigenvectors of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from cuadro.llm.whitening import complete_vectors, fit_whitening, whiten

VECTORS = "vec_id bigint, embedding array<double>, label int"


def table(spark, x):
    return complete_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], VECTORS).repartition(3))


def eigen(x, most):
    c = x - x.mean(0)
    values, vectors = np.linalg.eigh(c.T @ c / len(x))
    return values[::-1][:most], vectors[:, ::-1][:, :most]


@pytest.mark.parametrize("width, offset", [(12, 0.0), (40, 1e5)])
def test_components_are_eigenvectors(spark, width, offset):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, width)) @ np.diag(np.geomspace(30, 0.1, width)) + offset
    model = fit_whitening(table(spark, x), most=5)
    values, vectors = eigen(x, 5)
    assert model.deviations ** 2 == pytest.approx(values, rel=1e-9)
    assert np.abs((model.components * vectors).sum(0)) == pytest.approx(1, abs=1e-9)
    assert model.explained == pytest.approx(values / x.var(0).sum(), rel=1e-9)
    rows = whiten(table(spark, x), model).orderBy("vec_id").collect()
    white = np.array([r["whitened"] for r in rows])
    assert white.T @ white / len(x) == pytest.approx(np.eye(5), abs=1e-7)


def test_equal_deviations_are_all_found(spark):
    """Single directions of equal spread would hide each other."""
    x = np.r_[np.eye(6) * 3, -np.eye(6) * 3]
    model = fit_whitening(table(spark, x), most=4)
    assert model.deviations == pytest.approx([3 * np.sqrt(2 / 12)] * 4)


def test_fewer_directions_than_asked_for(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(50, 2)) @ draw.normal(size=(2, 9)) + 7
    assert fit_whitening(table(spark, x)).components.shape == (9, 2)
    assert fit_whitening(table(spark, np.full((5, 3), 0.1))).components.shape == (3, 0)
    assert fit_whitening(table(spark, x[:1])).n == 1


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, None, 1), (3, [nan, 1.0], 1), (4, [1.0, None], 1), (5, [inf, 1.0], 1), (6, [], 1),
            (7, [0.0, 0.0], None), (None, [3.0, 1.0], 1), (1, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'clash' AS vector", "1 AS whitened")
    kept = complete_vectors(df)
    model = fit_whitening(kept)
    assert model.n == 4 and model.mean == pytest.approx([1.25, 0.25])
    assert [r["vec_id"] for r in whiten(kept, model).orderBy("vec_id").collect()] == [None, 1, 1, 7]
    empty = fit_whitening(kept.limit(0))
    assert empty.n == 0 and whiten(kept.limit(0), empty).count() == 0
    with pytest.raises(ValueError):
        fit_whitening(complete_vectors(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], VECTORS)))
