"""What drives satisfaction and delays: a regression on many features, and tests of categories.

Both reduce the orders to a table whose size does not depend on their number
(products of feature pairs, counts per category) in one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.statistics import chi_square_tail
from fleetlens.operators.statistics import FEATURE_COLUMNS

MODEL_FIELDS = (
    "feature string, n bigint, coefficient double, std_error double, effect double, effect_rank int, r_squared double"
)
#: A feature explained by the others up to this share of its variance is not a feature of its own.
DEPENDENCE = 1e-10


def product_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray]:
    """Rows without a NULL in ``columns``, and the centred products of every pair of them.

    Rows are stacked into one cell per pair, so that the aggregation has a few
    narrow buffers; the driver receives one number per pair.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    cells = ", ".join(f"{i}, {j}, `{columns[i]}`, `{columns[j]}`" for i, j in pairs)
    stacked = values.selectExpr(f"stack({len(pairs)}, {cells}) as (i, j, x, y)")
    found = stacked.groupBy("i", "j").agg(F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy")).collect()
    products = np.zeros((len(columns), len(columns)))
    for r in found:
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = r["sxy"]
    return (found[0]["n"] if found else 0), products


def linear_model(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``target`` on all ``features`` and an intercept, over rows without a NULL.

    ``effect`` is the coefficient in standard deviations, by whose size the
    features are ranked.  With too few rows, a constant target, or features that
    are constant or depend on each other, only ``feature`` and ``n`` are known.
    """
    n, products = product_matrix(df, [*features, target])
    k = len(features)
    spread = np.sqrt(np.diag(products))
    rows: list[tuple] = [(f, n, None, None, None, None, None) for f in features]
    if n >= k + 2 and (spread > 0).all():
        correlations = products / np.outer(spread, spread)
        if np.linalg.eigvalsh(correlations[:k, :k])[0] > DEPENDENCE:
            inverse = np.linalg.inv(correlations[:k, :k])
            effects = inverse @ correlations[:k, k]
            unexplained = max(1 - float(effects @ correlations[:k, k]), 0.0)
            coefficients = effects * spread[k] / spread[:k]
            errors = np.sqrt(unexplained * spread[k] ** 2 / (n - k - 1) * np.diag(inverse)) / spread[:k]
            ranks = [1 + int((np.abs(effects) > abs(e)).sum()) for e in effects]
            rows = [
                (f, n, float(c), float(s), float(e), r, 1 - unexplained)
                for f, c, s, e, r in zip(features, coefficients, errors, effects, ranks, strict=True)
            ]
    return df.sparkSession.createDataFrame(rows, MODEL_FIELDS)


def csat_levers(order_features: DataFrame) -> DataFrame:
    """How much each order feature moves satisfaction when all others are held equal."""
    return linear_model(order_features, "csat", [c for c in FEATURE_COLUMNS if c != "csat"])


def _counted(orders: DataFrame, factors: Mapping[str, Column]) -> DataFrame:
    """Orders and delayed orders per factor and value, for known flags and values."""
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), value.cast("string").alias("value")) for name, value in factors.items()
    ]))
    known = orders.filter(F.col("is_delayed").isNotNull()).select(values.alias("_f"), "is_delayed")
    return known.select("_f.*", "is_delayed").filter(F.col("value").isNotNull()).groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_delayed").alias("delayed"))


def delay_factor_tests(orders: DataFrame, depots: DataFrame, couriers: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence between delay and each of five factors.

    Orders are counted per value first; only those counts meet the hubs and
    drivers.  A factor with fewer than two values, or without both delayed and
    other orders, has no test.
    """
    counts = _counted(orders, {
        "weekday": F.weekday("order_date"), "month": F.month("order_date"), "hub": F.col("hub_name"),
        "vehicle_type": F.col("vehicle_type"), "employment_type": F.col("driver_id"),
    })
    hubs = depots.select(F.lit("hub").alias("factor"), F.col("hub_name").alias("value"), F.col("hub_name").alias("group")).distinct()
    drivers = couriers.select(
        F.lit("employment_type").alias("factor"), F.col("driver_id").cast("string").alias("value"), F.col("employment_type").alias("group"))
    looked_up = F.col("factor").isin("hub", "employment_type")
    groups = counts.join(hubs.unionByName(drivers), ["factor", "value"], "left").withColumn(
        "group", F.when(looked_up, F.col("group")).otherwise(F.col("value")))
    groups = groups.filter(F.col("group").isNotNull()).groupBy("factor", "group").agg(
        F.sum("orders").alias("orders"), F.sum("delayed").alias("delayed"))

    share = F.col("delayed") / F.col("orders")
    totals = groups.groupBy("factor").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("groups"), F.sum("delayed").alias("delayed"),
        F.min(share * 100).alias("lowest_pct"), F.max(share * 100).alias("highest_pct"))
    # Per group, both cells of the table miss their expected counts by the same number of orders.
    overall = F.col("all_delayed") / F.col("all_orders")
    missed = F.col("delayed") - F.col("orders") * overall
    cells = F.try_divide(missed * missed, F.col("orders") * overall * (F.lit(1.0) - overall))
    chi_square = groups.join(
        totals.select("factor", F.col("orders").alias("all_orders"), F.col("delayed").alias("all_delayed")), "factor"
    ).groupBy("factor").agg(F.sum(cells).alias("chi_square"))
    names = orders.sparkSession.createDataFrame([(f,) for f in ("weekday", "month", "hub", "vehicle_type", "employment_type")], "factor string")
    tested = (F.col("groups") > 1) & (F.col("delayed") > 0) & (F.col("delayed") < F.col("orders"))
    return names.join(totals, "factor", "left").join(chi_square, "factor", "left").withColumn(
        "chi_square", F.when(tested, F.col("chi_square"))
    ).select(
        "factor", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("groups", F.lit(0)).alias("groups"),
        "lowest_pct", "highest_pct", "chi_square", F.sqrt(F.col("chi_square") / F.col("orders")).alias("cramers_v"),
        (chi_square_tail(F.col("chi_square"), F.col("groups") - 1) < alpha).alias("significant"))


def hub_benchmark_audit(orders: DataFrame, ranking: DataFrame) -> DataFrame:
    """Each hub's delays per reason beside those it would have at the rates of the hub with the best on-time rate.

    ``ranking`` has a row per ranked hub (hub_name, total_orders, on_time_rank).
    Every ranked hub meets every reason that occurs at one of them.
    """
    best = ranking.filter(F.col("on_time_rank") == 1).agg(
        F.min_by(F.struct("hub_name", "total_orders"), F.col("hub_name")).alias("best"))
    delayed = orders.filter(F.col("is_delayed")).groupBy("hub_name", "delay_reason").agg(F.count(F.lit(1)).alias("delays"))
    delayed = delayed.join(ranking.select("hub_name"), "hub_name", "left_semi")
    reasons = delayed.select("delay_reason").distinct()
    # Hubs times reasons: both are short lists of names, however many orders there are.
    grid = ranking.select("hub_name", "total_orders").crossJoin(reasons).crossJoin(best).alias("g")
    same = lambda a, hub: F.col("g.delay_reason").eqNullSafe(F.col(f"{a}.delay_reason")) & (hub == F.col(f"{a}.hub_name"))
    own, model = delayed.alias("own"), delayed.alias("model")
    joined = grid.join(own, same("own", F.col("g.hub_name")), "left").join(model, same("model", F.col("g.best.hub_name")), "left")
    count = lambda a: F.coalesce(F.col(f"{a}.delays"), F.lit(0))
    return joined.select(
        "g.hub_name", "g.delay_reason", F.col("g.best.hub_name").alias("benchmark_hub"), "g.total_orders",
        count("own").alias("delays"),
        (count("model") / F.col("g.best.total_orders") * F.col("g.total_orders")).alias("expected_delays"))
