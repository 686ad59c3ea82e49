"""Eigenpairs against numpy's own, and whitened vectors against their exact definition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gridcast.llm.whitening import eigenvalues_below, leading_eigenpairs, whitened


def _covariance(values: list[float], seed: int = 3) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        [9.0, 4.0, 1.0, 0.5, 0.1],
        [5.0, 5.0, 5.0, 2.0, 2.0, 1.0],  # equal eigenvalues
        [1.0, 1.0 - 1e-12, 0.3, 0.0, 0.0],  # nearly equal ones, and fewer dimensions than entries
        [1e9, 1e3, 1.0],
    ],
)
def test_eigenpairs(values):
    matrix = _covariance(values)
    found, vectors = leading_eigenpairs(matrix, 8)
    positive = [v for v in values if v > 0]
    assert np.allclose(found, positive, rtol=1e-6, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(positive)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * values[0]


def test_counts_of_eigenvalues():
    matrix = _covariance([4.0, 3.0, 2.0, 1.0, 0.0])
    assert [eigenvalues_below(matrix, s) for s in (-1.0, 0.5, 1.5, 2.5, 3.5, 5.0)] == [0, 1, 2, 3, 4, 5]
    assert eigenvalues_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(3, 0.1, 12)).astype(np.float32).tolist()
    # Made-up odd rows: null, empty, too short, and with null or non-finite entries; and one vector repeated.
    odd = [None, [], [1.0], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd, vectors[0]])]
    table = spark.createDataFrame(rows, "vec_id bigint, v array<float>, component string")
    found = whitened(table, "vec_id", "v").collect()
    steps = np.floor(1024 * np.array([*vectors, vectors[0]], float)).astype(int) + 100_000
    n, sums = len(steps), steps.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert len(found) == 8 * n
    ids = [*range(300), 306]
    out = {(r.vec_id, r.component): r for r in found}
    for component in range(1, 9):
        expected = (steps - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        ours = np.array([out[i, component].whitened for i in ids])
        assert np.allclose(ours * np.sign(ours[0] * expected[0]), expected, atol=1e-8)
        assert math.isclose(out[0, component].explained, values[-component] / values.sum(), rel_tol=1e-9)
    assert all(out[i, 1].deviation == int(((n * steps[k] - sums) ** 2).sum()) for k, i in enumerate(ids))
    assert found[0].n == n and 0 <= found[0].identity_error < 1e-9


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "id bigint, v array<double>")
    assert whitened(table, "id", "v").count() == 0
    assert whitened(table.limit(0), "id", "v").count() == 0
