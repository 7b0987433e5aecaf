"""Whitening: decomposition against NumPy's, results against a direct computation, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import queries
from fleetlens.llm.spectral import leading_eigenpairs, polar_factor
from fleetlens.llm.whitening import fit_whitening, whiten


def _symmetric(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * np.asarray(values, float)) @ q.T


def test_polar_factor_is_the_sign_of_a_symmetric_matrix():
    a = _symmetric([5.0, 1e-9, -1e-9, -3.0])
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), (vectors * np.sign(values)) @ vectors.T, atol=1e-6)


@pytest.mark.parametrize("values", [
    [9.0, 4.0, 1.0, 0.5, 0.1],
    [2.0, 1.0, 0.0],  # the mean is an eigenvalue
    [3.0, 3.0, 3.0],
    [1e6, 1.0, 1.0, 1e-6],
    [7.0],
    [0.0, 0.0],
    list(2.0 ** -np.arange(40)),
])
def test_eigenpairs(values):
    a = _symmetric(values)
    found, vectors = leading_eigenpairs(a, 3)
    k, size = min(3, len(values)), max(values)
    assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-13 * max(size, 1))
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-13)
    assert np.allclose(vectors @ a, found[:, None] * vectors, atol=1e-12 * max(size, 1))


def test_whitened_vectors_equal_a_direct_computation(spark):
    x = np.random.default_rng(3).standard_normal((500, 6)) * [5, 4, 3, 2, 1, 0.5] + 1000
    rows = [(i, v.tolist(), i * 10) for i, v in enumerate(x)]
    # vectors that take no part, a repeated row and a vector of another length
    rows += [(600, None, 1), (601, [], 1), (602, [1.0, None] + [0.0] * 4, 1), (603, [float("nan")] * 6, 1), (604, [float("inf")] * 6, 1)]
    rows += [rows[0], (605, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened int")
    fitted = fit_whitening(df, 4)
    got = {r["vec_id"]: r["whitened"] for r in whiten(df, fitted).collect()}
    assert sorted(fitted) == [2, 6] and fitted[6].n == 501 and len(fitted[2].variances) == 0
    x = np.concatenate((x, x[:1]))
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([got[i] for i in range(500)])
    assert np.allclose(np.abs(white), np.abs(expected[:500]), atol=1e-9)
    assert all(got[i] is None for i in range(600, 605)) and got[605] == []


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert fit_whitening(df) == {} and whiten(df, {}).collect() == []


def test_whitened_embeddings_of_a_folder(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = queries.whitened_embeddings(spark, folder).collect()
        table = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
        all_vectors = [r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        usable = [v for v in all_vectors if v is not None and all(c is not None and np.isfinite(c) for c in v)]
        x = np.floor(np.array(usable, float) * 1024).astype(int) + 100_000
        n, total = len(x), x.sum(axis=0)
        values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
        assert len(rows) == 8 * n
        for r in rows:
            one = np.floor(np.array(table[r["vec_id"]], float) * 1024).astype(int) + 100_000
            k = -r["component"]
            assert r["n"] == n and r["deviation"] == int(((n * one - total) ** 2).sum())
            assert abs(r["explained"] - values[k] / values.sum()) < 1e-10 and r["identity_error"] < 1e-9
            assert abs(abs(r["whitened"]) - abs((one - total / n) @ vectors[:, k]) / np.sqrt(values[k])) < 1e-7
