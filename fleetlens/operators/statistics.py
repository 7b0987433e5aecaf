"""Statistics: fits, tests, correlations, centres, histograms and quantiles.

Correlations and fits come from aggregate moments over complete pairs (one
partial aggregation, any input size).  Histograms compute their bounds in
one aggregate and count bins in another; the grid of bins is generated,
not collected.  Exact medians come from ``selection``, in bounded memory;
``approx_delivery_hours_quantiles`` offers the bounded-memory sketch
(``percentile_approx``) for very large groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.binning import bin_edge, bin_index, widened_bounds
from fleetlens.functions.statistics import pair_moments, pearson_r, slope_stderr, two_sided_p
from fleetlens.operators.selection import exact_median

# The twelve numeric order features, in matrix order.
FEATURE_COLUMNS = [
    "csat", "delivery_hrs", "hub_processing_hrs", "experience_yrs", "perf_rating", "delay_rate",
    "vehicle_age_yrs", "breakdowns", "is_delayed_int", "is_weekend_int", "hub_capacity", "order_month",
]


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope, intercept, r, two-sided p and slope standard error of y on x."""
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.agg(*pair_moments(yv, xv))
    r = pearson_r(F.col("sxx"), F.col("syy"), F.col("sxy"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return m.select(
        F.lit(x).alias("x_name"), F.lit(y).alias("y_name"), "n",
        F.when(F.col("n") >= 2, slope).alias("slope"),
        F.when(F.col("n") >= 2, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(F.col("n") >= 2, r).alias("r"),
        two_sided_p(F.when(F.col("n") >= 2, r), F.col("n")).alias("p_value"),
        F.when(F.col("n") >= 3, slope_stderr(r, F.col("sxx"), F.col("syy"), F.col("n"))).alias("slope_stderr"),
    )


def linear_fits(pairs: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    return _union_all([linear_fit(df, x, y) for df, x, y in pairs])


def pearson_tests(pairs: Sequence[tuple[DataFrame, str, str]], alpha: float = 0.05) -> DataFrame:
    """r, two-sided p and the verdict ``p < alpha`` for each pair."""
    fits = linear_fits(pairs)
    return fits.select(
        "x_name", "y_name", "n", "r", "p_value",
        F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(alpha)).alias("significant"),
    )


def trend_line(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Observed (x, y) points plus ``points`` fitted points evenly spaced over the x range."""
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    complete = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    observed = complete.select(
        F.lit(x).alias("x_name"), F.lit(y).alias("y_name"), F.lit("observed").alias("kind"),
        F.lit(None).cast("int").alias("point_index"), xv.alias("x"), yv.alias("y"))
    fit = linear_fit(df, x, y).crossJoin(complete.agg(F.min(xv).alias("_lo"), F.max(xv).alias("_hi")))
    fitted = (
        fit.filter(F.col("slope").isNotNull())
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
        .withColumn("x", F.col("_lo") + F.col("point_index") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
        .select("x_name", "y_name", F.lit("fitted").alias("kind"), F.col("point_index").cast("int"), "x",
                (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"))
    )
    return observed.unionByName(fitted)


def trend_lines(pairs: Sequence[tuple[DataFrame, str, str]], points: int = 100) -> DataFrame:
    return _union_all([trend_line(df, x, y, points) for df, x, y in pairs])


def correlation_matrix(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson r for every unordered pair, in long form (x earlier, y later); an empty table has NULL r.

    Each row is stacked into one (pair, x value, y value) cell per pair and
    the cells are grouped by pair.  The partial aggregation runs in the scan's
    stage, so only one small row per pair and partition is shuffled, and the
    aggregate stays narrow enough for whole-stage code generation however
    many pairs there are (one wide row of four moments per pair does not).
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    typed = features.select(*[F.col(c).cast("double").alias(c) for c in columns])
    cells = ", ".join(f"'{a}', '{b}', `{a}`, `{b}`" for a, b in pairs)
    stacked = typed.selectExpr(f"stack({len(pairs)}, {cells}) as (x, y, xv, yv)")
    moments = stacked.groupBy("x", "y").agg(
        F.regr_count("yv", "xv").alias("n"), F.regr_sxx("yv", "xv").alias("sxx"),
        F.regr_syy("yv", "xv").alias("syy"), F.regr_sxy("yv", "xv").alias("sxy"))
    r = pearson_r(F.col("sxx"), F.col("syy"), F.col("sxy"))
    every_pair = features.sparkSession.createDataFrame(pairs, "x string, y string")
    return every_pair.join(moments, ["x", "y"], "left").select(
        "x", "y", F.coalesce("n", F.lit(0)).alias("n"), F.when(F.col("n") >= 2, r).alias("r"))


def top_correlations(matrix: DataFrame, targets: Sequence[str] = ("csat", "is_delayed_int")) -> DataFrame:
    """Per target, the other features by absolute r descending (NULL last, ties by name)."""
    both_ways = matrix.select(F.explode(F.array(
        F.struct(F.col("x").alias("target"), F.col("y").alias("feature"), F.col("r")),
        F.struct(F.col("y").alias("target"), F.col("x").alias("feature"), F.col("r")),
    )).alias("_p")).select("_p.*")
    picked = both_ways.filter(F.col("target").isin(list(targets)))
    w = Window.partitionBy("target").orderBy(F.abs("r").desc_nulls_last(), F.col("feature").asc())
    return picked.withColumn("position", F.row_number().over(w).cast("int")).orderBy("target", "position")


def center(values: DataFrame, col: str, mean_name: str, median_name: str) -> DataFrame:
    """n, mean and exact (interpolated) median of the non-null values of ``col``."""
    v = F.col(col).cast("double")
    median = F.lit(exact_median(values, col)).cast("double").alias(median_name)
    return values.filter(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias(mean_name)).select("*", median)


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max], last bin closed, empty bins kept; no rows for no values."""
    v = values.select(F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    raw = v.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).filter(F.col("_lo0").isNotNull())
    lo, hi = widened_bounds(F.col("_lo0"), F.col("_hi0"))
    bounds = F.broadcast(raw.select(lo.alias("_lo"), hi.alias("_hi")))
    counts = v.crossJoin(bounds).groupBy(bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = bounds.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        F.col("bin").cast("int"),
        bin_edge(F.col("_lo"), F.col("_hi"), F.col("bin"), bins).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(bin_edge(F.col("_lo"), F.col("_hi"), F.col("bin") + 1, bins)).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def approx_quantiles(values: DataFrame, group: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Per group: exact n and sketch-based p50, p90, p99 (rank error about n / accuracy)."""
    q = F.percentile_approx(F.col(col), [0.5, 0.9, 0.99], accuracy)
    per = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
