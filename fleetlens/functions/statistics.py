"""Correlation and regression from aggregate moments.

Everything is computed from ``regr_*`` aggregates over complete pairs, so a
constant column or too few rows gives NULL instead of a division error, and
the work is a single partial aggregation however large the input is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_moments(y: Column, x: Column) -> list[Column]:
    """n, Sxx, Syy, Sxy, mean x and mean y over rows where both are non-null."""
    return [
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
    ]


def pearson_r(sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson's r from centred sums; NULL when either column is constant.

    Clamped to [-1, 1] against rounding in the moments.
    """
    denom = F.sqrt(sxx * syy)
    r = sxy / denom
    return F.when(denom > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def two_sided_p(r: Column, n: Column) -> Column:
    """Two-sided p of ``t = r sqrt((n-2)/(1-r^2))`` with ``n - 2`` degrees of freedom.

    Uses ``P(|T| > t) = I_{1-r^2}((n-2)/2, 1/2)``, the regularised incomplete
    beta function of the Apache Commons Math library that ships with Spark.
    NULL when n < 3 or r is NULL.
    """
    x = (F.lit(1.0) - r * r).cast("double")
    a = ((n - 2) / F.lit(2.0)).cast("double")
    ib = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), x, a, F.lit(0.5)
    ).cast("double")
    return F.when((n >= 3) & r.isNotNull(), ib)


def chi_square_tail(x: Column, degrees: Column) -> Column:
    """Chance of a chi-square value of at least ``x``: the upper regularised incomplete gamma function; NULL for NULLs."""
    q = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
        F.coalesce(degrees / F.lit(2.0), F.lit(1.0)).cast("double"), F.coalesce(x / F.lit(2.0), F.lit(0.0)).cast("double"),
    ).cast("double")
    return F.when(x.isNotNull() & (degrees > 0), q)


def slope_stderr(r: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Standard error of the least-squares slope."""
    return F.when((n > 2) & (sxx > 0), F.sqrt((F.lit(1.0) - r * r) * syy / sxx / (n - 2)))
