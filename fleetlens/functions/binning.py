"""Equal-width histogram bins.

Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` and the last bin also holds
``hi``.  The bin index is computed arithmetically and then corrected by one
step when floating-point division put a value on the wrong side of an edge,
so the edges are exactly the ones reported.  A constant column is widened
by 0.5 on each side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def bin_edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    return lo + i.cast("double") * width


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Index 0..bins-1 of ``x`` for the range ``[lo, hi]`` (already widened)."""
    raw = F.floor((x - lo) / (hi - lo) * F.lit(float(bins)))
    i0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    start = bin_edge(lo, hi, i0, bins)
    end = bin_edge(lo, hi, i0 + 1, bins)
    stepped = (
        F.when((x < start) & (i0 > 0), i0 - 1)
        .when((x >= end) & (i0 < bins - 1), i0 + 1)
        .otherwise(i0)
    )
    return stepped.cast("int")
