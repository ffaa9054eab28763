"""Whitened vectors equal those from a full covariance matrix; odd vectors take no part."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiary.llm import whitening


@pytest.mark.parametrize(("size", "max_basis"), [(1, 96), (5, 96), (40, 32), (200, 32), (200, 96)])
def test_leading_eigenvectors(size, max_basis):
    x = np.random.default_rng(size).standard_normal((500, size)) * np.linspace(1, 3, size)
    matrix = x.T @ x / 500
    values, vectors = whitening.leading_eigenvectors(lambda columns: matrix @ columns, size, 8, max_basis)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, expected, rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(min(8, size)), atol=1e-13)


def test_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", F.transform("embedding", lambda c: F.floor(c * 1024) + 100_000).alias("x"))
    rows = {r["vec_id"]: r["x"] for r in table.collect()}
    x = np.array(list(rows.values()), float)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    model = whitening.fit(table, "x")
    assert (model.count, model.sums.tolist()) == (len(x), x.sum(axis=0).astype(int).tolist())
    assert np.allclose(model.variances, values[::-1][:8], rtol=1e-12) and np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    whitened = whitening.whiten(table, model, "x")
    found = np.array([r["whitened"] for r in whitened.orderBy("vec_id").collect()])
    expected = centred[np.argsort(list(rows))] @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert whitening.identity_error(whitened) < 1e-10


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.0, 0.0], [-1.0, 2.0, 0.0], [0.0, 3.0, 0.0], None, [None, 1.0, 1.0], [nan, 1.0, 1.0], [inf, 1.0, 1.0], [], [1.0]]
    table = spark.createDataFrame([(i // 2, v) for i, v in enumerate(vectors)], "id int, vector array<float>").withColumn("size", F.lit("other"))
    model = whitening.fit(table, "vector")
    assert model.count == 4 and len(model.variances) == 2  # the third direction has no variance
    whitened = whitening.whiten(table, model, "vector")
    assert [r["id"] for r in whitened.collect()] == [0, 0, 1, 1]
    assert whitening.identity_error(whitened) < 1e-12
    for none in (table.where("false"), table.where("id = 0"), table.where("id = 2")):
        model = whitening.fit(none, "vector")
        assert len(model.variances) == 0
        assert all(r["whitened"] == [] for r in whitening.whiten(none, model, "vector").collect())
        assert whitening.identity_error(whitening.whiten(none, model, "vector")) == 0
