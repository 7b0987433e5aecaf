"""Enriched order and dimension tables.

Each dimension gets lifetime aggregates over the unique orders.  Orders are
aggregated first (partial aggregation on the map side, so a hot hub or a
busy driver never gathers its rows in one task) and the small result is then
joined to the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.calendar import calendar_columns
from fleetlens.functions.rounding import round_half_even
from fleetlens.operators.cleaning import is_cancelled, is_delivered, is_true, order_rows, unique_orders

ORDER_COLUMNS = [
    "order_id", "order_date", "actual_delivery_date", "order_status", "hub_name", "driver_id", "driver_name",
    "vehicle_code", "vehicle_type", "is_delayed", "is_on_time", "delay_reason", "csat", "delivery_hrs",
    "hub_processing_hrs",
]

# Age bucket edges (right-closed) and labels applied to the rounded vehicle age.
AGE_BUCKETS = [(0.0, 2.0, "0-2 yrs"), (2.0, 4.0, "3-4 yrs"), (4.0, 6.0, "5-6 yrs"), (6.0, 15.0, "7+ yrs")]
AGE_BUCKET_LABELS = [label for _, _, label in AGE_BUCKETS]


def enrich_orders(shipments: DataFrame, columns: Sequence[str] = ORDER_COLUMNS, already_unique: bool = False) -> DataFrame:
    """One row per order with year, month, month name, quarter, weekday and weekend flag.

    Only ``columns`` (and the order's id and date) are read and de-duplicated.
    ``already_unique``: ``shipments`` already holds one row per order.
    """
    names = [c for c in ORDER_COLUMNS if c in {"order_id", "order_date", *columns}]
    return order_rows(shipments, names, already_unique).select(*names).withColumns(calendar_columns("order_date"))


def enrich_drivers(couriers: DataFrame, shipments: DataFrame, already_unique: bool = False) -> DataFrame:
    """Drivers with order count, delays, mean CSAT (2 dp), mean delivery hours and delay % (1 dp).

    ``already_unique``: ``shipments`` already holds one row per order.
    """
    orders = order_rows(shipments, ["driver_id", "is_delayed", "csat", "delivery_hrs"], already_unique)
    stats = (
        orders.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(is_true("is_delayed")).alias("delayed_orders"),
            F.avg("csat").alias("_csat"),
            # delivery hours carry two decimals: summing whole hundredths makes the mean independent of
            # summation order, so rounding it later never flips between runs
            (F.try_divide(F.sum(F.round(F.col("delivery_hrs") * 100).cast("bigint")), F.count("delivery_hrs"))
             / F.lit(100.0)).alias("avg_delivery"),
        )
    )
    out = couriers.join(stats, "driver_id", "left")
    return out.select(
        "driver_id", "driver_name", "employment_type", "hire_date", "experience_yrs", "perf_rating",
        "total_orders", "delayed_orders",
        round_half_even(F.col("_csat"), 2).alias("avg_csat"),
        "avg_delivery",
        round_half_even(F.col("delayed_orders") / F.col("total_orders") * 100, 1).alias("delay_rate"),
    )


def enrich_hubs(depots: DataFrame, shipments: DataFrame, period_months: int = 24,
                already_unique: bool = False) -> DataFrame:
    """Hubs with lifetime orders, delays, cancellations, means, rates and utilisation.

    Orders match on the exact hub name.  Utilisation is orders per month
    over ``period_months`` against the monthly capacity.
    ``already_unique``: ``shipments`` already holds one row per order.
    """
    orders = order_rows(shipments, ["hub_name", "is_delayed", "order_status", "csat", "hub_processing_hrs"],
                        already_unique)
    stats = (
        orders.filter(F.col("hub_name").isNotNull())
        .groupBy("hub_name")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(is_true("is_delayed")).alias("delayed_orders"),
            F.avg("csat").alias("_csat"),
            F.avg("hub_processing_hrs").alias("avg_proc_hrs"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )
    out = depots.join(stats, "hub_name", "left")
    capacity = F.col("hub_capacity").cast("double") * F.lit(float(period_months))
    return out.select(
        "hub_id", "hub_name", "hub_capacity", "total_orders", "delayed_orders",
        round_half_even(F.col("_csat"), 2).alias("avg_csat"),
        "avg_proc_hrs", "cancelled",
        round_half_even(F.col("delayed_orders") / F.col("total_orders") * 100, 1).alias("delay_rate"),
        round_half_even(F.col("cancelled") / F.col("total_orders") * 100, 1).alias("cancel_rate"),
        round_half_even(F.try_divide(F.col("total_orders"), F.nullif(capacity, F.lit(0.0))) * 100, 1)
        .alias("utilisation_pct"),
    )


def vehicle_age_years(purchase_date: str = "purchase_date", as_of: str = "2025-01-01"):
    """Whole days from purchase to ``as_of`` / 365.25, rounded half to even at 1 place."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col(purchase_date))
    return round_half_even(days / F.lit(365.25), 1)


def age_bucket(age_col: str = "vehicle_age_yrs"):
    """Right-closed buckets over the rounded age; 0, above 15 and NULL get NULL."""
    age = F.col(age_col)
    expr = None
    for lo, hi, label in AGE_BUCKETS:
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def modal_vehicle_type(shipments: DataFrame, already_unique: bool = False) -> DataFrame:
    """Most frequent recorded type per vehicle code; ties go to the smallest value."""
    orders = order_rows(shipments, ["vehicle_code", "vehicle_type"], already_unique)
    return (
        orders.filter(F.col("vehicle_code").isNotNull() & F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_code")
        .agg(F.mode("vehicle_type", deterministic=True).alias("vehicle_type"))
    )


def enrich_vehicles(fleet_units: DataFrame, shipments: DataFrame, as_of: str = "2025-01-01",
                    already_unique: bool = False) -> DataFrame:
    """Vehicles with age on ``as_of``, age bucket and modal recorded vehicle type.

    ``already_unique``: ``shipments`` already holds one row per order.
    """
    aged = fleet_units.withColumn("vehicle_age_yrs", vehicle_age_years("purchase_date", as_of))
    aged = aged.withColumn("age_bucket", age_bucket("vehicle_age_yrs"))
    out = aged.join(modal_vehicle_type(shipments, already_unique), "vehicle_code", "left")
    return out.select(
        "vehicle_id", "vehicle_code", "vehicle_model", "vehicle_status", "purchase_date", "breakdowns",
        "maintenance_alert", "vehicle_age_yrs", "age_bucket", "vehicle_type",
    )


def widen_delivered_orders(orders: DataFrame, drivers: DataFrame, vehicles: DataFrame, hubs: DataFrame) -> DataFrame:
    """Delivered orders (calendar columns present) widened with enriched driver, vehicle and hub attributes."""
    delivered = orders.filter(is_delivered())
    drv = drivers.select("driver_id", "experience_yrs", "perf_rating", "delay_rate", "employment_type")
    veh = vehicles.select("vehicle_code", "vehicle_age_yrs", "breakdowns", "vehicle_type")
    hub = hubs.select("hub_name", "hub_capacity", F.col("avg_proc_hrs").alias("hub_avg_proc"))
    out = (
        delivered.drop("vehicle_type")
        .join(drv, "driver_id", "left")
        .join(veh, "vehicle_code", "left")
        .join(hub, "hub_name", "left")
    )
    return out.select(
        "order_id", "driver_id", "hub_name", "vehicle_code", "is_delayed", "csat", "delivery_hrs",
        "hub_processing_hrs", "order_month", "order_dayofweek", "is_weekend", "experience_yrs", "perf_rating",
        "delay_rate", "employment_type", "vehicle_age_yrs", "breakdowns", "vehicle_type", "hub_capacity",
        "hub_avg_proc",
        F.when(is_true("is_delayed"), 1).otherwise(0).alias("is_delayed_int"),
        F.when(is_true("is_weekend"), 1).otherwise(0).alias("is_weekend_int"),
    )


def order_features(shipments: DataFrame, couriers: DataFrame, fleet_units: DataFrame, depots: DataFrame,
                   as_of: str = "2025-01-01", period_months: int = 24) -> DataFrame:
    """Delivered orders widened with driver, vehicle and hub attributes and 0/1 flags.

    Each dimension aggregate de-duplicates only the columns it reads, with
    its key filter pushed into the scan; one shared de-duplication of all
    columns would be wider and, since each branch filters on its own key, is
    not reused by the planner.
    """
    cols = ["order_date", "order_status", "driver_id", "hub_name", "vehicle_code", "is_delayed", "csat",
            "delivery_hrs", "hub_processing_hrs"]
    orders = unique_orders(shipments, cols).withColumns(
        {k: v for k, v in calendar_columns("order_date").items()
         if k in ("order_month", "order_dayofweek", "is_weekend")})
    return widen_delivered_orders(
        orders, enrich_drivers(couriers, shipments), enrich_vehicles(fleet_units, shipments, as_of),
        enrich_hubs(depots, shipments, period_months))
