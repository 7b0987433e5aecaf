"""Calendar attributes of a date or timestamp column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (ISO day 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def iso_weekday(col: Column) -> Column:
    """1 for Monday to 7 for Sunday, independent of locale."""
    return (F.weekday(col) + 1).cast("int")


def weekday_name(col: Column) -> Column:
    """Full English weekday name (Monday to Sunday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, iso_weekday(col))


def month_abbreviation(col: Column) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS])
    return F.element_at(names, F.month(col))


def calendar_columns(date_col: str = "order_date") -> dict[str, Column]:
    """Year, month, month name, quarter, weekday name and weekend flag."""
    c = F.col(date_col)
    return {
        "order_year": F.year(c).cast("int"),
        "order_month": F.month(c).cast("int"),
        "order_month_name": month_abbreviation(c),
        "order_quarter": F.quarter(c).cast("int"),
        "order_dayofweek": weekday_name(c),
        "is_weekend": iso_weekday(c) >= 6,
    }
