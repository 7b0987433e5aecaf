"""Regression and category tests against NumPy and printed tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.statistics import chi_square_tail
from fleetlens.operators.factors import delay_factor_tests, linear_model
from fleetlens.plans import jobs


def test_chi_square_tail_by_printed_tables(spark):
    # critical values at 5 %, 1 % and 10 %
    known = [(3.841, 1, 0.05), (5.991, 2, 0.05), (18.307, 10, 0.05), (6.635, 1, 0.01), (63.167, 50, 0.10), (0.0, 3, 1.0), (None, 3, None), (1.0, 0, None)]
    df = spark.createDataFrame(known, "x double, k long, p double")
    for r in df.withColumn("got", chi_square_tail(F.col("x"), F.col("k"))).collect():
        assert r.got == r.p if r.p is None else abs(r.got - r.p) < 1e-4


def _fit(x, y):
    """Coefficients and standard errors from the design matrix itself."""
    design = np.column_stack((x, np.ones(len(x))))
    coefficients, *_ = np.linalg.lstsq(design, y, rcond=None)
    residual = y - design @ coefficients
    variance = residual @ residual / (len(x) - design.shape[1])
    errors = np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design)))
    return coefficients[:-1], errors[:-1], 1 - residual @ residual / ((y - y.mean()) ** 2).sum()


def _assert_model(rows, x, y):
    coefficients, errors, r_squared = _fit(x, y)
    effects = coefficients * x.std(axis=0) / y.std()
    for i, r in enumerate(rows):
        assert r.n == len(x)
        assert math.isclose(r.coefficient, coefficients[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.std_error, errors[i], rel_tol=1e-6)
        assert math.isclose(r.effect, effects[i], rel_tol=1e-6, abs_tol=1e-9)
        assert r.effect_rank == 1 + sum(abs(effects) > abs(effects[i]) + 1e-12)
        assert math.isclose(r.r_squared, r_squared, rel_tol=1e-6)


def test_csat_levers_equal_least_squares(spark, sf_small):
    rows = jobs.csat_levers(spark, sf_small).collect()
    features = [r.feature for r in rows]
    assert len(features) == 11
    table = jobs.order_features(spark, sf_small).select(*features, "csat").toPandas().dropna().astype(float)
    _assert_model(rows, table[features].to_numpy(), table["csat"].to_numpy())


@pytest.mark.parametrize("rows", [
    [],
    [(1.0, 2.0, 3.0)] * 3,
    [(float(i), 2.0 * i + 1, float(i % 3)) for i in range(20)],  # b depends on a
    [(float(i), 4.0, float(i % 3)) for i in range(20)],  # b is constant
    [(float(i), float(i * i), 7.0) for i in range(20)],  # the target is constant
])
def test_models_that_have_no_unique_answer(spark, rows):
    found = linear_model(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"]).collect()
    assert [tuple(r) for r in found] == [(f, len(rows), None, None, None, None, None) for f in "ab"]


def test_a_model_of_few_rows_skips_nulls(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((8, 2)) + 1e4
    y = x @ [2.0, -3.0] + rng.standard_normal(8)
    rows = [(*map(float, v), float(t)) for v, t in zip(x, y)] + [(None, 1.0, 2.0), (1.0, 2.0, None)]
    _assert_model(linear_model(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"]).collect(), x, y)


def test_delay_factors_by_hand(spark):
    # Made-up orders of one weekday and month: 30 of 100 delayed by van, 10 of 100 by truck.
    rows = [(i, "2024-01-01", "North Hub", "Van" if i < 100 else "Truck", 1, i < 30 or 100 <= i < 110) for i in range(200)]
    rows += [(200, "2024-01-01", "Unknown", None, 9, None)]
    orders = spark.createDataFrame(rows, "order_id long, order_date string, hub_name string, vehicle_type string, driver_id long, is_delayed boolean")
    orders = orders.withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))
    depots = spark.createDataFrame([("North Hub",)], "hub_name string")
    couriers = spark.createDataFrame([(1, None)], "driver_id long, employment_type string")
    found = {r.factor: r for r in delay_factor_tests(orders, depots, couriers).collect()}
    van = found["vehicle_type"]
    assert (van.orders, van.groups, van.lowest_pct, van.highest_pct, van.significant) == (200, 2, 10.0, 30.0, True)
    assert math.isclose(van.chi_square, 12.5) and math.isclose(van.cramers_v, 0.25)
    for factor in ("weekday", "month", "hub"):
        r = found[factor]
        assert (r.orders, r.groups, r.lowest_pct, r.chi_square, r.cramers_v, r.significant) == (200, 1, 20.0, None, None, None)
    assert tuple(found["employment_type"]) == ("employment_type", 0, 0, None, None, None, None, None)


def test_delay_factors_of_a_folder(spark, sf_small):
    orders = jobs.enrich_orders(spark, sf_small).toPandas().dropna(subset=["is_delayed"])
    found = {r.factor: r for r in jobs.delay_factor_tests(spark, sf_small).collect()}
    for factor, column in (("weekday", "order_dayofweek"), ("month", "order_month"), ("vehicle_type", "vehicle_type")):
        known = orders.dropna(subset=[column])
        table = known.groupby(column).is_delayed.agg(["size", "sum"]).astype(float)
        share = table["sum"].sum() / table["size"].sum()
        expected = table["size"] * share
        chi_square = ((table["sum"] - expected) ** 2 / (expected * (1 - share))).sum()
        assert found[factor].orders == len(known) and found[factor].groups == len(table)
        assert math.isclose(found[factor].chi_square, chi_square, rel_tol=1e-9)
