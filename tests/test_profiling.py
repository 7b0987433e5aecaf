"""Profiling and correlations of empty tables and of repeated keys."""

from __future__ import annotations

from fleetlens.operators.profiling import duplicate_keys, duplicate_rows, order_audit, preview_rows, profile_columns
from fleetlens.operators.statistics import correlation_matrix, top_correlations
from fleetlens.sources.tables import SHIPMENTS_SCHEMA


def test_empty_orders_have_a_profile(spark):
    orders = spark.createDataFrame([], SHIPMENTS_SCHEMA)
    audit = order_audit(orders).collect()
    assert [(r.total_orders, r.cancelled_pct, r.delayed_pct) for r in audit] == [(0, None, None)]
    profile = profile_columns(orders, "orders").collect()
    assert len(profile) == len(orders.columns) and {(r.null_count, r.null_pct, r.distinct_count) for r in profile} == {(0, None, 0)}


def test_every_pair_has_a_correlation_row_without_data(spark):
    matrix = correlation_matrix(spark.createDataFrame([], "a int, b int, c int"), ["a", "b", "c"])
    assert sorted(tuple(r) for r in matrix.collect()) == [("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)]
    assert [(r.feature, r.position) for r in top_correlations(matrix, ["a"]).collect()] == [("b", 1), ("c", 2)]


def test_repeated_keys_and_first_rows(spark):
    rows = spark.createDataFrame([(3, "x"), (1, "a"), (1, "a"), (1, "b"), (None, "n"), (2, None), (2, None)], "k int, v string")
    repeated = {(r.key_value, r.occurrences, r.distinct_rows) for r in duplicate_keys(rows, "t", "k").collect()}
    assert repeated == {("1", 3, 2), ("2", 2, 1)}
    assert [r.k for r in preview_rows(rows, "k", 4).collect()] == [None, 1, 1, 2]


def test_repeated_rows_are_counted_by_narrow_keys(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), (None, None), (None, None), ("a", "a ")], "k string, v string")
    found = duplicate_rows({"t": rows})
    assert [tuple(r) for r in found.collect()] == [("t", 6, 2)]
    # Only digests are exchanged, not the rows.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "named_struct" not in plan and "struct(" not in plan
