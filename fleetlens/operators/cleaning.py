"""Order populations and de-duplication.

The order table can hold exact re-sent copies of a row.  Every analysis
works on one row per ``order_id``; because copies are identical, keeping
any one of them is exact.  Select the needed columns first: Catalyst prunes
the rest at the Parquet scan and the de-duplication shuffle only moves the
columns a plan uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERED = "Delivered"
CANCELLED = "Cancelled"


def unique_orders(shipments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``order_id`` (rows sharing an id are copies).

    Because copies are identical, a plain ``distinct`` over the selected
    columns keeps exactly one row per order.  It plans as a hash aggregate
    that drops copies on the map side before the shuffle, where
    ``dropDuplicates(["order_id"])`` would need a sort-based aggregate to
    carry the other columns.
    """
    df = shipments if columns is None else shipments.select(*dict.fromkeys(["order_id", *columns]))
    return df.distinct()


def repeated_ids(shipments: DataFrame) -> DataFrame:
    """The order ids that more than one row has, as ``repeated_id``."""
    counted = shipments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return counted.filter(F.col("_n") > 1).select(F.col("order_id").alias("repeated_id"))


def without_copies(shipments: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``unique_orders(shipments)``, comparing only rows whose id is one of the ``repeated_ids``.

    With ``repeated`` read from files Spark knows how few they are, and all
    other rows stay where they are instead of being shuffled.
    """
    same = F.col("order_id").eqNullSafe(F.col("repeated_id"))
    return shipments.join(repeated, same, "left_anti").unionByName(shipments.join(repeated, same, "left_semi").distinct())


def order_rows(shipments: DataFrame, columns: Sequence[str], already_unique: bool = False) -> DataFrame:
    """``unique_orders`` of ``columns``, or just their projection when the input already has one row per order.

    Passing a table that is already de-duplicated (an enriched order table,
    or one ``unique_orders`` result shared by several aggregates) saves the
    de-duplication shuffle.
    """
    if already_unique:
        return shipments.select(*dict.fromkeys(["order_id", *columns]))
    return unique_orders(shipments, columns)


def is_delivered() -> Column:
    return F.col("order_status") == F.lit(DELIVERED)


def is_cancelled() -> Column:
    return F.col("order_status") == F.lit(CANCELLED)


def is_true(col: str) -> Column:
    """True only for a true flag; NULL counts as false."""
    return F.coalesce(F.col(col), F.lit(False))


def order_population(orders: DataFrame, which: str) -> DataFrame:
    """``all``, ``delivered``, ``cancelled`` or ``delayed`` (by flag, any status)."""
    if which == "all":
        return orders
    if which == "delivered":
        return orders.filter(is_delivered())
    if which == "cancelled":
        return orders.filter(is_cancelled())
    if which == "delayed":
        return orders.filter(is_true("is_delayed"))
    raise ValueError(f"unknown population {which!r}")


def delayed_with_reason(orders: DataFrame) -> DataFrame:
    """Delayed orders of any status that carry a delay reason."""
    return orders.filter(is_true("is_delayed") & F.col("delay_reason").isNotNull())
