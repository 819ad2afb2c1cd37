"""Nearest vectors of a label against comparing all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from listwarden.operators.vector_neighbours import nearest_same_label

SCHEMA = "vec_id long, embedding array<float>, label int"


def clustered(n=6000, dims=16):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, dims))
    return (centres[rng.integers(0, 60, n)] + 0.4 * rng.normal(size=(n, dims))).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark):
    x = clustered()
    rows = [(i, v.tolist(), 0 if i % 3 else 1) for i, v in enumerate(x)]     # one label holds two thirds
    return x.astype(np.float64), spark.createDataFrame(rows, SCHEMA).repartition(6).cache()


def best_by_all_pairs(x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    label, score = np.arange(len(x)) % 3 == 0, x @ x.T
    score[label[:, None] != label] = -2
    np.fill_diagonal(score, -2)
    return score.max(axis=1)


def test_index_finds_nine_in_ten_and_exact_mode_all(table):
    x, vectors = table
    best = best_by_all_pairs(x)
    for exact in (True, False):
        got = {r.vec_id: r for r in nearest_same_label(vectors, exact, cell_rows=200).collect()}
        assert len(got) == len(x)
        found = np.array([got[i].score for i in range(len(x))])
        pairs = x[[got[i].neighbour_id for i in range(len(x))]]
        assert np.allclose(found, (x * pairs).sum(1) / np.linalg.norm(x, axis=1) / np.linalg.norm(pairs, axis=1))
        assert all(got[i].neighbour_id != i and (got[i].neighbour_id % 3 == 0) == (i % 3 == 0) for i in got)
        assert (found <= best + 1e-9).all()
        assert (found >= best - 1e-6).mean() >= (1 if exact else 0.9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [3.0, 0.0], 1), (3, [3.0, 0.0], 1), (4, [1.0], 1), (5, None, 1), (6, [], 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [1.0, 0.0], None), (12, [1.0, 0.0], 2),
            (13, [1.0, 0.0], 3), (14, [-1.0, 0.0], 3)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    for exact in (True, False):
        got = {r.vec_id: (r.neighbour_id, r.score) for r in nearest_same_label(vectors, exact).collect()}
        assert got == {1: (2, 1), 2: (1, 1), 3: (1, 1), 13: (14, -1), 14: (13, -1), **{i: (None, None) for i in range(4, 13)}}
    assert nearest_same_label(vectors.limit(0)).count() == 0
