"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from tabflow.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"


def made_up_vectors(rows=400, width=12):
    rng = np.random.default_rng(9)
    return rng.normal(size=(rows, width)) @ rng.normal(size=(width, width)) * 0.2


def test_whitening_equals_eigenvectors(spark):
    vectors = made_up_vectors().astype(np.float32)
    odd = [None, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]
    data = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])]
    rows = whiten_vectors(spark.createDataFrame(data, SCHEMA).repartition(3)).orderBy("vec_id", "component").collect()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n = len(x)
    covariance = np.cov((x - x.mean(axis=0)).T, bias=True)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:8], directions[:, ::-1][:, :8]
    want = (x - x.mean(axis=0)) @ directions / np.sqrt(variances)
    got = np.array([r.whitened for r in rows]).reshape(n, 8)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.allclose([r.explained for r in rows[:8]], variances / np.trace(covariance), rtol=1e-9)
    assert [(r.vec_id, r.component, r.n) for r in rows] == [(i, c, n) for i in range(n) for c in range(1, 9)]
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert [int(r.deviation) for r in rows[::8]] == exact
    assert rows[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[]], 0), ([None], 0),
    ([[0.0, 0.0], [1.0, 1.0], [0.5, 0.5]], 1), ([[1.0], [2.0, 5.0], [0.0]], 2),
    (np.eye(5).tolist(), 4),
])
def test_few_directions(spark, vectors, components):
    data = [(i, v, "x") for i, v in enumerate(vectors)]
    rows = whiten_vectors(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(rows) == components * len(vectors)
    assert all(r.identity_error < 1e-9 for r in rows)
    if rows:
        assert abs(sum(r.explained for r in rows) / len(vectors) - 1) < 1e-9
