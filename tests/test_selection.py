"""Exact medians against Python's, on small columns and on one with many distinct values."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import selection
from fleetlens.operators.selection import exact_median


@pytest.mark.parametrize("values", [
    [], [None], [3.0], [1.0, 2.0], [5.0, 5.0, 5.0, 1.0], [-1e308, 1e308, 0.5, 0.25], [0.1, None, 0.3, 0.2], [float("nan"), 1.0, 2.0, 3.0],
    [1.0] * 50 + [2.0] * 50, [1e-300, 2e-300, 1e300, 5.0, 6.0, 7.0], [float(i % 7) for i in range(100)],
])
@pytest.mark.parametrize("few", [1, 10_000])
def test_small_columns(spark, monkeypatch, values, few):
    monkeypatch.setattr(selection, "FEW_VALUES", few)
    known = [v for v in values if v is not None and v == v]
    expected = statistics.median(known) if known else None
    assert exact_median(spark.createDataFrame([(v,) for v in values], "x double"), "x") == expected


def test_many_distinct_values(spark):
    df = spark.range(1_000_000).select((F.pow(F.rand(3), 5) * 1e6).alias("x"))
    assert exact_median(df, "x") == df.agg(F.median("x")).first()[0]
