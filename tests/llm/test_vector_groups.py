"""Nearest vectors when blocks are many: several query blocks, groups and ties."""

from __future__ import annotations

import numpy as np

from fleetlens.llm import vector_join


def test_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 16)
    monkeypatch.setattr(vector_join, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((300, 12)), 1)
    x[200:] = x[:100]  # repeated vectors give ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, [1.0, 2.0]), (901, [2.0, 1.0])], "vec_id long, embedding array<double>")
    found = vector_join.nearest_vectors(df, df.where("vec_id % 10 = 0"), k=7).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for i in range(0, 300, 10):
        scores = (x[i] * x).sum(axis=1)
        assert got[i] == [j for j in np.lexsort((np.arange(300), -scores)).tolist() if j != i][:7]
    assert got[900] == [901]
