"""Whitened vectors against a dense eigendecomposition, and odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listwarden.llm.embedding_whitening import blocks_of, leading_components, usable, whiten

SCHEMA = "vec_id long, vector array<long>"


def table(spark, x):
    return spark.createDataFrame([(i, [int(v) for v in row]) for i, row in enumerate(x)], SCHEMA)


def made_up(rows, d, seed=0, offset=1_000_000):
    rng = np.random.default_rng(seed)
    return np.floor(rng.standard_normal((rows, d)) * np.linspace(9, 7, d) @ np.linalg.qr(rng.standard_normal((d, d)))[0]).astype(int) + offset


def test_equals_dense_eigenvectors(spark):
    x = made_up(3000, 70)
    n, c = len(x), (x - 1_000_000) - (x - 1_000_000).mean(axis=0)
    values, axes = np.linalg.eigh(c.T @ c / n)
    values, axes = values[::-1], axes[:, ::-1]
    found = whiten(table(spark, x).repartition(5).withColumn("n", F.lit(1)), count=20).toPandas().sort_values(["vec_id", "component"])
    got, want = found.whitened.to_numpy().reshape(n, 20), c @ axes[:, :20] / np.sqrt(values[:20])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert found.deviation.tolist() == np.repeat(((n * x - x.sum(axis=0)) ** 2).sum(axis=1), 20).tolist()
    assert np.allclose(found.explained[:20], values[:20] / values.sum(), rtol=1e-10)
    assert found.identity_error.max() < 1e-9


def test_filter_is_needed_and_certifies(spark):
    fit = leading_components(blocks_of(table(spark, made_up(500, 60)), "vec_id", "vector"), 10, guard=4)
    assert len(fit.variances) == 10
    assert np.abs(fit.axes.T @ fit.axes - np.eye(10)).max() < 1e-12
    with pytest.raises(ArithmeticError):
        leading_components(blocks_of(table(spark, made_up(500, 60)), "vec_id", "vector"), 10, guard=4, rounds=1)


def test_few_directions_give_few_components(spark):
    x = np.outer(np.arange(50), np.ones(12, int)) + np.outer(np.arange(50) % 3, np.arange(12))
    assert whiten(table(spark, x)).agg(F.max("component")).first()[0] == 2


@pytest.mark.parametrize("x", [[], [[1, 2, 3]], [[4, 4], [4, 4], [4, 4]]])
def test_no_variance_gives_no_rows(spark, x):
    assert whiten(table(spark, x)).collect() == []


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [])]
    kept = spark.createDataFrame(rows, "vec_id long, embedding array<double>").where(usable("embedding"))
    assert [r.vec_id for r in kept.collect()] == [1]
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 9]), (None, [4, 4]), (3, [1, 2, 3]), (4, None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(["1", "1", "2", "None"] * 2)
    assert {r.n for r in found} == {4}
