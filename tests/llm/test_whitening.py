"""Whitened vectors against a direct decomposition, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logloom.llm.whitening import eigenvectors, polar_factor, whiten_vectors

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, x STRING, component STRING"


@pytest.mark.parametrize("values", [[5.0], [3, 3, 1, 1, 0], [4, 3, 2], [0, 0, 0], [1e8, 1, 2e-3, 1e-3, 0], [2, 1, -1, -1, -7], list(range(60))])
def test_eigenvectors_of_known_values(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    size = max(np.abs(values).max(), 1e-300)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-13 * size)


def test_polar_factor_is_the_sign_of_the_matrix():
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(5, 5)))
    signs = polar_factor(turn * [9, 1e-6, -1e-9, -2, 3] @ turn.T)
    assert np.allclose(signs, turn * [1, 1, -1, -1, 1] @ turn.T, atol=1e-6)


def test_whitened_rows_equal_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 20)) + rng.normal(size=(500, 20)) / 4 + 3).tolist()
    odd = [None, [], [math.nan] * 20, [math.inf] + [0.0] * 19, [None] + [0.0] * 19, [1e300] * 20, [1.0, 2.0]]
    table = [*enumerate(rows), *[(500 + i, rows[0]) for i in range(200)], *[(900 + i, v) for i, v in enumerate(odd)], (0, rows[1])]
    found = whiten_vectors(spark.createDataFrame([(*r, "mine", "mine") for r in table], SCHEMA).repartition(7)).collect()
    good = [(i, np.floor(np.array(v) * 64).astype(int)) for i, v in table[:700] + table[-1:]]
    fit = np.unique(np.array([x for _, x in good]), axis=0)
    count, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 16 * len(good)
    got = {}
    for r in found:
        got.setdefault((r.vec_id, r.component), []).append(r)
    for k in range(16):
        expected = {i: (x - total / count) @ vectors[:, k] / math.sqrt(values[k]) for i, x in good if i}
        sign = math.copysign(1, expected[3] * got[3, k + 1][0].whitened)
        for i, x in good:
            for r in got[i, k + 1]:
                assert r.n == count and r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
                if i:
                    assert r.whitened * sign == pytest.approx(expected[i], abs=1e-7)
                    assert r.deviation == int(((x * count - total) ** 2).sum())
    assert len(got[0, 1]) == 2


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)
    assert whiten_vectors(table).count() == 0
    assert whiten_vectors(table.limit(0)).count() == 0
    # Two distinct vectors vary along one line only.
    more = table.union(spark.createDataFrame([(3, [2.0, 0.0], "", "")], SCHEMA))
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whiten_vectors(more).collect()) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
