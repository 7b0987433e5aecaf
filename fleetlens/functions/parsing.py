"""Typed values from the text of landed order lines.

Every rule is a JVM-side column expression, so parsing runs inside
whole-stage code generation.  Rules:

* empty text is NULL everywhere;
* dates are day first: ``d/M/yyyy`` optionally followed by a space and
  ``H:mm`` or ``H:mm:ss``, leading zeros optional; anything else (an ISO
  date, an impossible day such as 31/02, other text) does not parse;
* flags: after trimming, ``true``/``1`` in any case is true, ``false``/``0``
  is false, anything else NULL;
* satisfaction: a whole number from 1 to 5;
* hours: a decimal number with a point (a decimal comma does not parse).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/year with an optional time of day: numbers day, month, year, hour, minute, second
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2})(?::([0-5]?\d))?)?$"
WHOLE_NUMBER_PATTERN = r"^\d+$"
DECIMAL_POINT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def parse_whole_number(col: Column) -> Column:
    """A non-negative whole number after trimming spaces, else NULL."""
    t = F.trim(col)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def parse_day_first(col: Column) -> Column:
    """Day-first date with optional time, as ``timestamp_ntz``; NULL when it does not parse.

    The numbers are taken from a matching text in one pass, which Spark shares between all the parts.
    """
    numbers = F.regexp_extract_all(F.when(col.rlike(DAY_FIRST_PATTERN), col), F.lit(r"\d+"), F.lit(0))

    def part(i: int) -> Column:
        return F.get(numbers, F.lit(i))

    def time_part(i: int) -> Column:
        return F.coalesce(part(i), F.lit("0"))

    return F.try_make_timestamp_ntz(
        years=part(2).try_cast("int"),
        months=part(1).try_cast("int"),
        days=part(0).try_cast("int"),
        hours=time_part(3).try_cast("int"),
        mins=time_part(4).try_cast("int"),
        secs=time_part(5).try_cast("decimal(16,6)"),
    )


def parse_flag(col: Column) -> Column:
    t = F.lower(F.trim(col))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def parse_score(col: Column) -> Column:
    t = F.trim(col)
    v = F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))
    return F.when(v.between(1, 5), v)


def parse_decimal_point(col: Column) -> Column:
    t = F.trim(col)
    return F.when(t.rlike(DECIMAL_POINT_PATTERN), t.try_cast("double"))
