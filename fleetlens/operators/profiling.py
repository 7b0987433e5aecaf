"""Profiling and data-quality checks.

Every check is one or a few aggregations over the table; results are one
row per table, column or offending key, never the table itself.  Wide
per-column profiles are computed in a single pass with one aggregate per
column, then reshaped with ``stack`` into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rounding import round_half_even
from fleetlens.operators.cleaning import is_cancelled, is_delivered, is_true


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) and stored column count per table."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in tables.items()
    ])


def preview_rows(orders: DataFrame, key: str = "order_id", n: int = 5) -> DataFrame:
    """The ``n`` distinct rows with the smallest key.

    The ``n`` smallest keys are found first, from the key column alone; only
    their rows are then read in full and compared.
    """
    smallest = orders.select(F.col(key).alias("_smallest")).distinct().orderBy("_smallest").limit(n)
    found = orders.join(F.broadcast(smallest), F.col(key).eqNullSafe(F.col("_smallest")), "left_semi")
    return found.distinct().orderBy(key).limit(n)


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes that together stand for a whole row; NULL equals NULL and nothing else.

    Rows are compared by 16 bytes instead of all their text, so neither memory
    nor shuffles depend on how wide they are.  Among a billion rows, two
    different ones share a digest with a chance of about 1e-21.
    """
    # Hashing skips NULLs, so each value is preceded by whether there is one.
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def distinct_rows_count(df: DataFrame) -> Column:
    """Distinct whole rows; NULLs compare equal."""
    return F.count_distinct(*row_digest(df.columns))


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows beyond the first in each group of identical rows, per table."""
    frames = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), distinct_rows_count(df).alias("_distinct"))
        frames.append(agg.select(
            F.lit(name).alias("table_name"), "row_count",
            (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows")))
    return _union_all(frames)


def _stacked_values(df: DataFrame) -> DataFrame:
    """One (column index, value as text) row per non-null cell."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_k"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(df.columns)
    ])).alias("_cell")
    return df.select(cells).select("_cell._k", "_cell._v").filter(F.col("_v").isNotNull())


def profile_columns(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Per column: type, NULL count and share (2 dp), exact distinct count and a sample value.

    The sample is the column's value in the row with the smallest value of
    ``key`` (default: the first column).  NULL counts and samples come from
    one narrow aggregation; exact distinct counts from the stacked
    (column, value) pairs, de-duplicated map-side before one shuffle, which
    scales with the number of distinct values rather than with
    rows x columns expanded copies.
    """
    key = key or df.columns[0]
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"_n{i}"), F.min_by(col.cast("string"), F.col(key)).alias(f"_s{i}")]
    wide = df.agg(*aggs)
    types = dict(df.dtypes)
    pieces = ", ".join(f"{i}, '{c}', '{types[c]}', _n{i}, _s{i}" for i, c in enumerate(df.columns))
    long = wide.selectExpr(
        "_rows", f"stack({len(df.columns)}, {pieces}) as (_k, column_name, data_type, null_count, sample_value)")
    distinct = _stacked_values(df).distinct().groupBy("_k").agg(F.count(F.lit(1)).alias("distinct_count"))
    joined = long.join(distinct, "_k", "left")
    return joined.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "null_count",
        round_half_even(F.try_divide("null_count", "_rows") * 100, 2).alias("null_pct"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"), "sample_value",
    )


def approx_profile_distinct(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct counts for every column in one pass (HLL sketches, about 0.8% error at k = 14).

    Sketches are compact binary buffers that merge across partitions, so the
    pass is a single partial aggregation however large the table is.
    """
    def sketch_input(c: str, t: str) -> Column:
        return F.col(c) if t in ("int", "bigint", "string") else F.col(c).cast("string")

    types = dict(df.dtypes)
    aggs = [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c, types[c]), lg_config_k)), F.lit(0))
            .alias(f"_a{i}") for i, c in enumerate(df.columns)]
    pieces = ", ".join(f"'{c}', _a{i}" for i, c in enumerate(df.columns))
    return df.agg(*aggs).selectExpr(f"stack({len(df.columns)}, {pieces}) as (column_name, approx_distinct)")


def order_audit(orders: DataFrame) -> DataFrame:
    """One-row audit: cancellations, delays, missing dates and reasons, value ranges."""
    total = F.count(F.lit(1))
    return orders.agg(
        total.alias("total_orders"),
        F.count_if(is_cancelled()).alias("cancelled_orders"),
        (F.try_divide(F.count_if(is_cancelled()), total) * 100).alias("cancelled_pct"),
        F.count_if(is_true("is_delayed")).alias("delayed_orders"),
        (F.try_divide(F.count_if(is_true("is_delayed")), total) * 100).alias("delayed_pct"),
        F.count_if(F.col("actual_delivery_date").isNull()).alias("missing_delivery_date"),
        F.count_if(is_true("is_delayed") & F.col("delay_reason").isNull()).alias("missing_delay_reason"),
        F.min("csat").alias("csat_min"), F.max("csat").alias("csat_max"),
        F.min("delivery_hrs").alias("delivery_hrs_min"), F.max("delivery_hrs").alias("delivery_hrs_max"),
    )


def order_rule_violations(orders: DataFrame) -> DataFrame:
    """One row per order and data-quality rule that it breaks; a NULL breaks no rule but that of missing dates."""
    status, delayed, on_time = F.col("order_status"), F.col("is_delayed"), F.col("is_on_time")
    delivered_at, reason = F.col("actual_delivery_date"), F.col("delay_reason")
    rules = {
        "unknown_status": ~(is_delivered() | is_cancelled()),
        "cancelled_with_delivery": is_cancelled() & delivered_at.isNotNull(),
        "delivered_without_date": is_delivered() & delivered_at.isNull(),
        "delivered_before_ordered": delivered_at < F.col("order_date"),
        "delay_without_reason": delayed & reason.isNull(),
        "reason_without_delay": ~delayed & reason.isNotNull(),
        "flags_disagree": delayed == on_time,
        "csat_out_of_range": ~F.col("csat").between(1, 5),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return orders.select("order_id", F.explode(broken).alias("rule"))


def date_span(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """First and last calendar date of each timestamp column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.to_date(F.min(c)).alias(f"_f{i}"), F.to_date(F.max(c)).alias(f"_l{i}")]
    pieces = ", ".join(f"'{c}', _f{i}, _l{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(f"stack({len(columns)}, {pieces}) as (column_name, first_date, last_date)")


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values found in more than one row, with how many distinct rows share them."""
    repeated = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    # Keys are counted alone; whole rows are compared for repeated keys only.
    rows = df.join(repeated.filter(F.col("occurrences") > 1), key)
    return rows.groupBy(key, "occurrences").agg(distinct_rows_count(df).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"), "occurrences", "distinct_rows")


def orphan_references(orders: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-null order references that match no dimension row, with order counts.

    ``references`` holds (order column, dimension table, dimension column).
    Orders are counted per reference value first, so the anti join sees one
    row per distinct value.
    """
    frames = []
    for ref, dim, dim_col in references:
        per_value = orders.filter(F.col(ref).isNotNull()).groupBy(ref).agg(F.count(F.lit(1)).alias("orders"))
        keys = dim.select(F.col(dim_col).alias(ref)).distinct()
        missing = per_value.join(keys, ref, "left_anti")
        frames.append(missing.select(
            F.lit(ref).alias("reference"), F.col(ref).cast("string").alias("value"), "orders"))
    return _union_all(frames)
