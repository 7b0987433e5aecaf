"""Repair of order references that match no hub, driver or vehicle.

Reports join orders to the dimensions by exact keys, so an order with
"north hub " instead of "North Hub" drops out of them.  Such a reference takes
the dimension's value where only one can be meant, and stays otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.cleaning import unique_orders
from fleetlens.operators.enrichment import ORDER_COLUMNS

VALID, REPAIRED, UNRESOLVED = "valid", "repaired", "unresolved"
REFERENCES = {"hub_reference": "hub_name", "driver_reference": "driver_id", "vehicle_reference": "vehicle_code"}


def loose_text(text: str) -> Column:
    """Lower case without white space of any kind at the ends; NULL for blank text."""
    return F.nullif(F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+$", ""), F.lit(""))


def _with_name(orders: DataFrame, dimension: DataFrame, name: str, reference: str) -> DataFrame:
    """``orders`` with the text column ``name`` repaired, the old value in ``_old_<name>`` and the outcome in ``reference``."""
    names = dimension.filter(F.col(name).isNotNull()).select(F.col(name).alias("_name")).distinct()
    loose = names.groupBy(loose_text("_name").alias("_loose")).agg(
        F.count(F.lit(1)).alias("_spellings"), F.min("_name").alias("_only")).filter("_loose is not null and _spellings = 1")
    joined = orders.join(names, F.col(name) == F.col("_name"), "left").join(
        loose, loose_text(name) == F.col("_loose"), "left")
    outcome = F.when(F.col("_name").isNotNull(), VALID).when(F.col("_only").isNotNull(), REPAIRED).otherwise(UNRESOLVED)
    return joined.withColumns({
        reference: outcome, f"_old_{name}": F.col(name), name: F.when(outcome == REPAIRED, F.col("_only")).otherwise(F.col(name)),
    }).drop("_name", "_loose", "_spellings", "_only")


def _with_driver(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """``orders`` with ``driver_id`` repaired by the driver's name where only one driver has it."""
    ids = couriers.filter("driver_id is not null").select(F.col("driver_id").alias("_id")).distinct()
    named = couriers.select("driver_id", loose_text("driver_name").alias("_loose")).distinct().groupBy("_loose").agg(
        F.count(F.lit(1)).alias("_drivers"), F.min("driver_id").alias("_only")).filter("_loose is not null and _drivers = 1")
    joined = orders.join(ids, F.col("driver_id") == F.col("_id"), "left").join(
        named, loose_text("driver_name") == F.col("_loose"), "left")
    outcome = F.when(F.col("_id").isNotNull(), VALID).when(F.col("_only").isNotNull(), REPAIRED).otherwise(UNRESOLVED)
    return joined.withColumns({
        "driver_reference": outcome, "_old_driver_id": F.col("driver_id"),
        "driver_id": F.when(outcome == REPAIRED, F.col("_only")).otherwise(F.col("driver_id")),
    }).drop("_id", "_loose", "_drivers", "_only")


def repair_references(shipments: DataFrame, depots: DataFrame, couriers: DataFrame, fleet_units: DataFrame) -> DataFrame:
    """One row per order with repaired references, what became of each, and the old values in ``_old_*`` columns."""
    orders = unique_orders(shipments).select(*ORDER_COLUMNS)
    hubs = _with_name(orders, depots, "hub_name", "hub_reference")
    return _with_name(_with_driver(hubs, couriers), fleet_units, "vehicle_code", "vehicle_reference")


def repaired_orders(repaired: DataFrame) -> DataFrame:
    """The order table after the repair, with the outcome per reference."""
    return repaired.select(*ORDER_COLUMNS, *REFERENCES)


def repair_log(repaired: DataFrame) -> DataFrame:
    """One row per repaired reference: order_id, the column, its old and its new value."""
    entries = F.array(*[
        F.struct(F.col(reference).alias("outcome"), F.lit(column).alias("column_name"),
                 F.col(f"_old_{column}").cast("string").alias("old_value"), F.col(column).cast("string").alias("new_value"))
        for reference, column in REFERENCES.items()])
    log = repaired.select("order_id", F.explode(entries).alias("_e")).filter(F.col("_e.outcome") == REPAIRED)
    return log.select("order_id", "_e.column_name", "_e.old_value", "_e.new_value")
