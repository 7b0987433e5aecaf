"""Fits, tests and sketches checked against brute-force Python computations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from fleetlens.functions.statistics import two_sided_p
from fleetlens.operators import statistics
from fleetlens.plans import jobs


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def reg_inc_beta(x: float, a: float, b: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbeta) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbeta) * _betacf(b, a, 1 - x) / b


def brute_p(r: float, n: int) -> float:
    return reg_inc_beta(1 - r * r, (n - 2) / 2, 0.5)


def test_p_value_known_answer(spark):
    df = spark.createDataFrame([(0.182, 55), (0.65, 45), (0.5, 4), (0.3, 2)], "r double, n long")
    got = [row[0] for row in df.select(two_sided_p(F.col("r"), F.col("n"))).collect()]
    assert abs(got[0] - 0.1836) < 5e-4
    assert got[1] < 0.001
    assert abs(got[2] - 0.5) < 1e-12  # with n = 4 the p-value is 1 - |r|
    assert got[3] is None


def test_linear_fits_match_numpy(spark, sf_small):
    out = {(r.x_name, r.y_name): r for r in jobs.linear_fits(spark, sf_small).collect()}
    pairs = [
        (spark.read.parquet(f"{sf_small}/couriers.parquet"), "experience_yrs", "perf_rating"),
        (jobs.enrich_drivers(spark, sf_small), "experience_yrs", "delay_rate"),
        (jobs.aged_vehicles(spark, sf_small), "vehicle_age_yrs", "breakdowns"),
    ]
    assert len(out) == 3
    for df, x, y in pairs:
        pdf = df.select(x, y).toPandas().dropna()
        xs, ys = pdf[x].astype(float).to_numpy(), pdf[y].astype(float).to_numpy()
        n = len(xs)
        slope, intercept = np.polyfit(xs, ys, 1)
        r = np.corrcoef(xs, ys)[0, 1]
        row = out[(x, y)]
        assert row.n == n
        assert math.isclose(row.slope, slope, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.intercept, intercept, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.r, r, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.p_value, brute_p(r, n), rel_tol=1e-7, abs_tol=1e-12)
        sxx = ((xs - xs.mean()) ** 2).sum()
        syy = ((ys - ys.mean()) ** 2).sum()
        se = math.sqrt((1 - r * r) * syy / sxx / (n - 2))
        assert math.isclose(row.slope_stderr, se, rel_tol=1e-9)


def test_pearson_tests_verdict(spark, sf_small):
    rows = jobs.pearson_tests(spark, sf_small).collect()
    assert {(r.x_name, r.y_name) for r in rows} == {("experience_yrs", "delay_rate"), ("experience_yrs", "perf_rating")}
    for r in rows:
        assert r.significant == (r.p_value < 0.05)
        assert math.isclose(r.p_value, brute_p(r.r, r.n), rel_tol=1e-7, abs_tol=1e-12)


def test_undefined_fits_are_null(spark):
    # constant x, a single row and no complete pair
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "x double, y double")
    row = statistics.linear_fit(df, "x", "y").first()
    assert row.n == 2 and row.slope is None and row.r is None and row.p_value is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert statistics.linear_fit(one, "x", "y").first().p_value is None


def test_correlation_drops_incomplete_pairs(spark):
    # NULLs on different rows of the pair: only complete rows count
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 4.0), (3.0, 6.1, None), (4.0, 8.0, 1.0), (5.0, 9.9, 0.0)], "a double, b double, c double")
    m = {(r.x, r.y): r for r in statistics.correlation_matrix(df, ["a", "b", "c"]).collect()}
    xs = np.array([1.0, 3.0, 4.0, 5.0])
    ys = np.array([2.0, 6.1, 8.0, 9.9])
    assert m[("a", "b")].n == 4
    assert math.isclose(m[("a", "b")].r, np.corrcoef(xs, ys)[0, 1], rel_tol=1e-12)
    assert m[("b", "c")].n == 3


def test_approx_quantiles_within_rank_error(spark, sf_small):
    got = jobs.approx_delivery_hours_quantiles(spark, sf_small).collect()
    pdf = (
        spark.read.parquet(f"{sf_small}/shipments.parquet").dropDuplicates(["order_id"])
        .filter("order_status = 'Delivered' AND delivery_hrs IS NOT NULL AND hub_name IS NOT NULL")
        .select("hub_name", "delivery_hrs").toPandas()
    )
    groups = {k: np.sort(g["delivery_hrs"].to_numpy()) for k, g in pdf.groupby("hub_name")}
    assert len(got) == len(groups)
    for row in got:
        vals = groups[row.hub_name]
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = np.nonzero(vals == v)[0] + 1
            assert len(positions) > 0
            assert min(abs(positions - target)) <= 0.01 * n + 1e-9


def test_approx_distinct_within_five_percent(spark, sf_small):
    got = {r.column_name: r.approx_distinct for r in jobs.approx_profile_distinct(spark, sf_small).collect()}
    df = spark.read.parquet(f"{sf_small}/shipments.parquet")
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
    assert set(got) == set(df.columns)
    for c, e in exact.items():
        assert abs(got[c] - e) <= 0.05 * e


def test_histogram_constant_column_and_edges(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = statistics.histogram(const, "v", 4).collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert rows[0].bin_start == 2.5 and rows[-1].bin_end == 3.5
    # the maximum lands in the last bin; empty bins are kept
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    rows = statistics.histogram(df, "v", 10).collect()
    assert [r["count"] for r in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    empty = spark.createDataFrame([], "v double")
    assert statistics.histogram(empty, "v", 5).count() == 0
