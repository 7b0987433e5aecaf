"""Exact medians of columns of any size.

A sort or a buffer of all distinct values would gather the column in one
place.  Here the range that holds the middle is narrowed instead: each pass
counts the values per part of the range and keeps the part where the middle
falls.  Once few enough values are left, they are sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of the range that are counted in one pass.
PARTS = 4096
#: At most so many distinct values are looked at one by one.
FEW_VALUES = 10_000


def _values_at(values: DataFrame, positions: list[int]) -> list[float]:
    """The values at neighbouring 0-based ``positions`` of the sorted column ``v`` (no NULLs, no NaN)."""
    low, high, count = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    before = 0
    while count > FEW_VALUES and low < high:
        # Halving first keeps very wide ranges finite.
        width = high / PARTS - low / PARTS
        if width == 0 or low + width == low:
            break
        part = F.least(F.floor((F.col("v") - low) / width), F.lit(PARTS - 1))
        inside = values.filter(F.col("v").between(low, high))
        parts = inside.groupBy(part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("part").collect()
        at, chosen = before, []
        for p in parts:
            if at <= positions[-1] and at + p["n"] > positions[0]:
                chosen.append((at, p))
            at += p["n"]
        if len(chosen) == len(parts):
            break
        before, low, high = chosen[0][0], chosen[0][1]["low"], chosen[-1][1]["high"]
        count = sum(p["n"] for _, p in chosen)
        if len(chosen) > 1:
            # The middle lies between two parts: at the end of one and the start of the next.
            return [chosen[0][1]["high"], chosen[-1][1]["low"]]
    counted = values.filter(F.col("v").between(low, high)).groupBy("v").agg(F.count(F.lit(1)).alias("n")).orderBy("v")
    found, at = [], before
    for row in counted.toLocalIterator():
        while len(found) < len(positions) and positions[len(found)] < at + row["n"]:
            found.append(row["v"])
        at += row["n"]
        if len(found) == len(positions):
            break
    return found


def exact_median(df: DataFrame, column: str) -> float | None:
    """The middle value of ``column``, or the mean of the two middle ones; NULLs and NaN do not count; None without values.

    The driver receives a few numbers per pass, whatever the number of rows or
    of distinct values.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return None
    positions = [n // 2] if n % 2 else [n // 2 - 1, n // 2]
    found = _values_at(values, positions)
    return found[0] if len(found) == 1 else math.fsum(x / 2 for x in found)
