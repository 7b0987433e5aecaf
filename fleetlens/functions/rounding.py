"""Rounding rules.

Two rules appear in the reports:

* half to even on doubles, the way NumPy and pandas round
  (scale, ``rint``, unscale) - used for the enriched tables;
* half away from zero on exact decimal values, the way SQL databases round
  exact numbers - used for the business reports.  Ratios of counts and means
  of fixed-point measures are computed as decimals so the rounding sees the
  exact value, not a binary approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """NumPy-style rounding of a double: ``rint(x * 10^d) / 10^d``."""
    scale = float(10**places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(col: Column, places: int) -> Column:
    """Half-away-from-zero rounding of an exact (decimal) value, as a double."""
    return F.round(col, places).cast("double")


def exact_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``numerator / denominator * scale`` in decimal arithmetic, NULL on a zero divisor."""
    num = numerator.cast("decimal(20,0)") * F.lit(scale).cast("decimal(6,0)")
    return F.try_divide(num, denominator.cast("decimal(20,0)"))


def exact_mean(col: Column, input_scale: int = 2) -> Column:
    """Mean of non-null values of a fixed-point measure, computed exactly.

    Integer scores use ``input_scale=0``; hours recorded to two places use 2.
    """
    return exact_quotient(F.sum(col.cast(f"decimal(13,{input_scale})")), F.count(col))


def exact_quotient(total: Column, count: Column) -> Column:
    """A decimal(23) sum by a count, NULL on zero; these widths leave the quotient at least 14 places.

    With fewer places the quotient is itself rounded, and rounding it again could go the wrong way.
    """
    return F.try_divide(total, count.cast("decimal(13,0)"))


def exact_value(col: Column, places: int) -> Column:
    """A double that already carries at most ``places`` decimals, as an exact decimal."""
    return col.cast(f"decimal(28,{places})")
