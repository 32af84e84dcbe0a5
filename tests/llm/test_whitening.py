"""Whitened vectors against numpy's eigenvectors; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from isotherm.llm.whitening import leading_eigenpairs, whiten

ODD = [(-1, None), (-2, []), (-3, [1.0] * 5), (-4, [math.nan] + [0.0] * 11), (-5, [None] + [1.0] * 11), (-6, [-math.inf] + [1.0] * 11), (-7, [1e30] * 12)]


@pytest.mark.parametrize("size", [1, 3, 12, 64, 150])
def test_eigenpairs(size):
    draw = np.random.default_rng(size)
    matrix = np.cov(draw.normal(size=(3 * size + 2, size)).T, bias=True).reshape(size, size)
    values, vectors = leading_eigenpairs(lambda c: matrix @ c, size, 8, np.trace(matrix))
    value, vector = (x[..., ::-1][..., :8] for x in np.linalg.eigh(matrix))
    assert np.allclose(values, value, rtol=1e-13) and np.allclose(np.abs(vectors), np.abs(vector), atol=1e-11)


def test_equal_eigenvalues_and_none():
    for matrix in (np.zeros((9, 9)), np.eye(9), np.diag([2.0, 2.0] + [0.0] * 30)):
        values, vectors = leading_eigenpairs(lambda c: matrix @ c, len(matrix), 8, np.trace(matrix))
        assert np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(8))


def test_whitened_vectors(spark):
    values = np.random.default_rng(4).normal(size=(300, 12)) * np.arange(1, 13)
    rows = ODD + [(i, v.tolist()) for i, v in enumerate(values)] + [(7, values[7].tolist()), (None, values[8].tolist())]
    got, model = whiten(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, whitened int"), 8, 1024, 100_000)
    whole = np.floor(1024 * np.array([v for _, v in rows[len(ODD) :]])).astype(int) + 100_000
    n, sums = len(whole), whole.sum(axis=0)
    assert model.n == n == 302 and model.sums.tolist() == sums.tolist() and model.error < 1e-12
    value, vector = (x[..., ::-1][..., :8] for x in np.linalg.eigh(np.cov(whole.T, bias=True)))
    table = {(r.vec_id, r.component): r for r in got.collect()}
    assert got.count() == 8 * n and len(table) == 8 * 301
    for (i, _), x in zip(rows[len(ODD) :], whole):
        deviation = sum(int(n * a - s) ** 2 for a, s in zip(x, sums))
        for c in range(8):
            row = table[i, c + 1]
            sign = np.sign(model.vectors[:, c] @ vector[:, c])
            assert row.deviation == deviation and math.isclose(row.explained, value[c] / np.cov(whole.T, bias=True).trace(), rel_tol=1e-12)
            assert math.isclose(row.whitened, sign * (x - sums / n) @ vector[:, c] / value[c] ** 0.5, abs_tol=1e-9)


def test_distances_beyond_a_long(spark):
    rows = [(1, [2e6, 0.0]), (2, [-2e6, 0.0]), (3, [2e6, 1.0])] * 40
    got, _ = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2)
    whole = [[math.floor(1024 * x) for x in v] for _, v in rows]
    sums = [sum(c) for c in zip(*whole)]
    expected = {i: sum((len(rows) * a - s) ** 2 for a, s in zip(x, sums)) for (i, _), x in zip(rows, whole)}
    assert max(expected.values()) > 2**63 and all(int(r.deviation) == expected[r.vec_id] for r in got.collect())


def test_no_variance_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got, model = whiten(vectors)
    assert sorted(map(tuple, got.collect())) == [(i, c, 0, None, 0.0) for i in (1, 2) for c in (1, 2)] and model.error == 0
    none, model = whiten(vectors.where("vec_id > 5"))
    assert none.count() == 0 and model is None
