"""Whitened vectors against numpy's eigenvectors, on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuenca.llm.whitening import identity_error, principal_components, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, id string, n string"  # names that the results use too


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_of_small_and_dependent_dimensions():
    dice = np.random.default_rng(3)
    x = dice.normal(size=(500, 6)) * [1e3, 30, 1, 1e-3, 1, 0]
    x[:, 4] = x[:, 2] - x[:, 1]
    covariance = np.cov(x.T, bias=True)
    values, directions = principal_components(covariance)
    assert len(values) == 4 and np.allclose(directions.T @ directions, np.eye(4), atol=1e-12)
    assert np.allclose(covariance @ directions, directions * values, rtol=1e-9, atol=1e-9 * values[0] ** 0.5)
    assert np.isclose(values[-1], 1e-6, rtol=0.2)


def test_whitened_vectors(spark):
    dice = np.random.default_rng(4)
    good = (dice.normal(size=(200, 5)) @ dice.normal(size=(5, 5)) + 9e4).tolist()
    odd = [None, [], [float("nan")] * 5, [None] * 5, [float("inf")] * 5, good[0], good[0], [1.0, 2.0], [3.0, 5.0], [3.0, 5.0]]
    out = whiten_vectors(table(spark, good + odd), components=3)
    assert out.columns == ["vec_id", "n", "deviation", "whitened", "explained"]
    got = {r.vec_id: r for r in out.collect()}
    assert set(got) == {*range(200), 205, 206, 207, 208, 209}
    kept = [*range(200), 205, 206]
    x = np.floor(np.array(good + [good[0]] * 2) * 1024).astype(np.int64)
    away = len(x) * x.astype(object) - x.sum(0)
    assert [int(got[i].deviation) for i in kept] == (away * away).sum(1).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    white = np.array([got[i].whitened for i in kept])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-8) and np.allclose(white.T @ white / len(x), np.eye(3), atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())
    assert len(got[207].whitened) == 1 and got[207].n == 3
    error = out.where(F.size("whitened") == 3)
    assert error.select(identity_error(error, 3)).first()[0] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert all(r.whitened == [] and r.deviation == 0 for r in whiten_vectors(table(spark, vectors)).collect())
