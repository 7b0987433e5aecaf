"""Distributions, comparisons and trends behind the exploratory analysis.

All of them aggregate first and then work on the small aggregate: hub-,
reason-, weekday-, model- and month-level results are bounded by the hub
list, the reason list and the calendar, so their whole-table windows and
one-row cross joins never see order-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.calendar import WEEKDAY_NAMES, iso_weekday
from fleetlens.functions.rounding import round_half_even, round_half_up, exact_ratio
from fleetlens.operators.cleaning import delayed_with_reason, is_delivered, is_true
from fleetlens.operators.enrichment import AGE_BUCKET_LABELS
from fleetlens.plans.reports import INTERNAL_REASONS, cause_category


def _one_row(df: DataFrame) -> DataFrame:
    return F.broadcast(df)


def value_distribution(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Count per non-null value of ``col``, in value order."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name)).orderBy(col)


def monthly_volume(orders: DataFrame) -> DataFrame:
    """Orders per observed calendar month (first day of the month)."""
    month = F.trunc(F.col("order_date"), "month").alias("month")
    return orders.groupBy(month).agg(F.count(F.lit(1)).alias("orders")).orderBy("month")


def orders_by_hub(orders: DataFrame) -> DataFrame:
    """Orders per hub name as recorded; the busiest hub(s) marked."""
    counts = value_distribution(orders, "hub_name", "orders")
    top = _one_row(counts.agg(F.max("orders").alias("_max")))
    return counts.crossJoin(top).select(
        "hub_name", "orders", (F.col("orders") == F.col("_max")).alias("is_largest")
    ).orderBy("orders", "hub_name")


def hub_delay_ranking(hubs: DataFrame) -> DataFrame:
    """Hubs by delay rate descending, worst marked, with the unweighted mean of rates."""
    whole = Window.partitionBy()
    return hubs.withColumns({"_max": F.max("delay_rate").over(whole),
                             "network_mean": F.avg("delay_rate").over(whole)}).select(
        "hub_name", "delay_rate",
        F.coalesce(F.col("delay_rate") == F.col("_max"), F.lit(False)).alias("is_worst"),
        "network_mean",
    ).orderBy(F.col("delay_rate").desc_nulls_last(), "hub_name")


def hub_delay_vs_csat(hubs: DataFrame) -> DataFrame:
    """Delay rate, CSAT and volume per hub with ' Hub' removed from the label."""
    return hubs.select(
        F.replace(F.col("hub_name"), F.lit(" Hub"), F.lit("")).alias("hub_label"),
        "delay_rate", "avg_csat", "total_orders",
    )


def hub_processing_ranking(hubs: DataFrame) -> DataFrame:
    """Hubs by mean processing hours ascending, slowest marked."""
    return hubs.withColumn("_max", F.max("avg_proc_hrs").over(Window.partitionBy())).select(
        "hub_name", "avg_proc_hrs",
        F.coalesce(F.col("avg_proc_hrs") == F.col("_max"), F.lit(False)).alias("is_slowest"),
    ).orderBy(F.col("avg_proc_hrs").asc_nulls_last(), "hub_name")


def hub_extremes(hubs: DataFrame) -> DataFrame:
    """Best and worst hub by delay rate (ties to the smallest hub id) and the gap."""
    rated = hubs.filter(F.col("delay_rate").isNotNull())
    best = F.min_by(F.struct("hub_name", "delay_rate"), F.struct("delay_rate", "hub_id"))
    worst = F.min_by(F.struct("hub_name", "delay_rate"), F.struct(-F.col("delay_rate"), F.col("hub_id")))
    agg = rated.agg(best.alias("_b"), worst.alias("_w"))
    return agg.select(
        F.col("_b.hub_name").alias("best_hub"), F.col("_b.delay_rate").alias("best_rate"),
        F.col("_w.hub_name").alias("worst_hub"), F.col("_w.delay_rate").alias("worst_rate"),
        round_half_even(F.col("_w.delay_rate") - F.col("_b.delay_rate"), 1).alias("gap_pts"),
    )


def delay_reason_volume(orders: DataFrame) -> DataFrame:
    """Delayed orders per reason; the top two (count desc, reason asc) marked."""
    counts = delayed_with_reason(orders).groupBy("delay_reason").agg(F.count(F.lit(1)).alias("delayed_orders"))
    w = Window.orderBy(F.col("delayed_orders").desc(), F.col("delay_reason").asc())
    return counts.select(
        "delay_reason", "delayed_orders", (F.row_number().over(w) <= 2).alias("is_top_two")
    ).orderBy(F.col("delayed_orders").desc(), "delay_reason")


def delay_reason_csat(orders: DataFrame) -> DataFrame:
    """Mean CSAT per reason over delayed orders beside the mean over delivered orders."""
    per_reason = delayed_with_reason(orders).groupBy("delay_reason").agg(F.avg("csat").alias("avg_csat"))
    delivered = _one_row(orders.filter(is_delivered()).agg(F.avg("csat").alias("delivered_avg_csat")))
    return per_reason.crossJoin(delivered).orderBy(F.col("avg_csat").asc_nulls_last(), "delay_reason")


def _weekday_grid(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, name) for i, name in enumerate(WEEKDAY_NAMES)]
    return spark.createDataFrame(rows, "day_number int, day_name string")


def delay_by_weekday(orders: DataFrame) -> DataFrame:
    """Delay % of all orders per weekday, Monday to Sunday, with the unweighted mean."""
    flagged = orders.filter(F.col("is_delayed").isNotNull())
    per_day = flagged.groupBy(iso_weekday(F.col("order_date")).alias("day_number")).agg(
        (F.avg(F.col("is_delayed").cast("int")) * 100).alias("delay_pct"))
    grid = _weekday_grid(orders.sparkSession).join(F.broadcast(per_day), "day_number", "left")
    mean = _one_row(grid.agg(F.avg("delay_pct").alias("mean_delay_pct")))
    return grid.crossJoin(mean).select("day_number", "day_name", "delay_pct", "mean_delay_pct").orderBy("day_number")


def delay_by_employment(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Order-weighted delay % per employment type; orders of unknown drivers drop out.

    Orders are first counted per driver (partial aggregation absorbs busy
    drivers), then the per-driver counts meet the driver table.
    """
    per_driver = orders.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count(F.col("is_delayed")).alias("_flagged"),
        F.count_if(is_true("is_delayed")).alias("_delayed"),
    )
    joined = per_driver.join(couriers.select("driver_id", "employment_type"), "driver_id")
    per_type = joined.filter(F.col("employment_type").isNotNull()).groupBy("employment_type").agg(
        F.sum("_orders").alias("orders"), F.sum("_flagged").alias("_flagged"), F.sum("_delayed").alias("_delayed"))
    return per_type.select(
        "employment_type", "orders",
        F.try_divide(F.col("_delayed").cast("double"), F.col("_flagged").cast("double")) * 100,
    ).toDF("employment_type", "orders", "delay_pct").orderBy(F.col("delay_pct").desc_nulls_last())


def breakdowns_by_model(vehicles: DataFrame) -> DataFrame:
    """Mean breakdowns per model, highest marked."""
    per_model = vehicles.filter(F.col("vehicle_model").isNotNull()).groupBy("vehicle_model").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("breakdowns").alias("avg_breakdowns"))
    top = _one_row(per_model.agg(F.max("avg_breakdowns").alias("_max")))
    return per_model.crossJoin(top).select(
        "vehicle_model", "vehicles", "avg_breakdowns",
        F.coalesce(F.col("avg_breakdowns") == F.col("_max"), F.lit(False)).alias("is_highest"),
    ).orderBy(F.col("avg_breakdowns").asc_nulls_first(), "vehicle_model")


def status_by_age(vehicles: DataFrame) -> DataFrame:
    """Vehicle counts by age bucket and status; every bucket present, zeros filled."""
    grid = vehicles.sparkSession.createDataFrame([(b,) for b in AGE_BUCKET_LABELS], "age_bucket string")
    counts = vehicles.filter(F.col("age_bucket").isNotNull()).groupBy("age_bucket").agg(
        F.count_if(F.col("vehicle_status") == "Active").alias("active"),
        F.count_if(F.col("vehicle_status") == "Maintenance").alias("maintenance"),
    )
    out = grid.join(F.broadcast(counts), "age_bucket", "left")
    return out.select(
        "age_bucket", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("maintenance", F.lit(0)).cast("bigint").alias("maintenance"),
    ).orderBy("age_bucket")


def _year_month_grid(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    rows = [(y, m) for y in years for m in range(1, 13)]
    return spark.createDataFrame(rows, "order_year int, order_month int")


def _on_grid(orders: DataFrame, years: Sequence[int], measure, name: str) -> DataFrame:
    year = F.year("order_date").cast("int")
    month = F.month("order_date").cast("int")
    per_month = (
        orders.filter(year.isin(list(years)))
        .groupBy(year.alias("order_year"), month.alias("order_month"))
        .agg(measure.alias(name))
    )
    grid = _year_month_grid(orders.sparkSession, years)
    return grid.join(F.broadcast(per_month), ["order_year", "order_month"], "left").orderBy(
        "order_year", "order_month")


def seasonal_volume(orders: DataFrame, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Orders per month on a fixed year-by-month grid; empty months NULL."""
    return _on_grid(orders, years, F.count(F.lit(1)), "orders")


def seasonal_delay_rate(orders: DataFrame, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Delay % of all orders (non-null flag) per month on the grid."""
    measure = F.try_divide(F.count_if(F.col("is_delayed")).cast("double"),
                           F.count(F.col("is_delayed")).cast("double")) * 100
    return _on_grid(orders, years, measure, "delay_pct")


def seasonal_csat(orders: DataFrame, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Mean CSAT of delivered orders per month on the grid."""
    return _on_grid(orders.filter(is_delivered()), years, F.avg("csat"), "avg_csat")


def quarterly_volume(orders: DataFrame, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Orders per quarter with the given years side by side; empty cells NULL."""
    year = F.year("order_date").cast("int")
    src = orders.filter(year.isin(list(years))).select(
        F.quarter("order_date").cast("int").alias("order_quarter"), year.alias("_year"))
    pivoted = src.groupBy("order_quarter").pivot("_year", list(years)).agg(F.count(F.lit(1)))
    return pivoted.select(
        "order_quarter", *[F.col(str(y)).cast("bigint").alias(f"orders_{y}") for y in years]
    ).orderBy("order_quarter")


def key_insights(hubs: DataFrame, fleet_units: DataFrame, model_a: str = "Tamsin HD",
                 model_b: str = "Korvan 210") -> DataFrame:
    """One row of headline numbers about hubs and two vehicle models."""
    rated = hubs.filter(F.col("delay_rate").isNotNull())
    best = F.min_by(F.struct("hub_name", "delay_rate", "total_orders"), F.struct("delay_rate", "hub_id"))
    worst = F.min_by(F.struct("hub_name", "delay_rate"), F.struct(-F.col("delay_rate"), F.col("hub_id")))
    h = rated.agg(best.alias("_b"), worst.alias("_w"), F.avg("delay_rate").alias("_mean"))
    model = F.col("vehicle_model")
    m = fleet_units.agg(
        F.avg(F.when(model == model_a, F.col("breakdowns"))).alias("model_a_avg"),
        F.avg(F.when(model == model_b, F.col("breakdowns"))).alias("model_b_avg"),
    )
    return h.crossJoin(m).select(
        F.col("_b.hub_name").alias("best_hub"), F.col("_b.delay_rate").alias("best_rate"),
        F.col("_b.total_orders").alias("best_orders"),
        F.col("_w.hub_name").alias("worst_hub"), F.col("_w.delay_rate").alias("worst_rate"),
        (F.col("_w.delay_rate") - F.col("_mean")).alias("worst_excess_pts"),
        "model_a_avg", "model_b_avg",
        F.try_divide(F.col("model_a_avg"), F.nullif(F.col("model_b_avg"), F.lit(0.0))).alias("breakdown_ratio"),
    )


def controllable_share(orders: DataFrame, internal_reasons: Sequence[str] = INTERNAL_REASONS) -> DataFrame:
    """Network-wide share of delays per cause category."""
    per_cat = delayed_with_reason(orders).groupBy(
        cause_category(F.col("delay_reason"), internal_reasons).alias("cause_category")
    ).agg(F.count(F.lit(1)).alias("delay_count"))
    total = _one_row(per_cat.agg(F.sum("delay_count").alias("_all")))
    return per_cat.crossJoin(total).select(
        "cause_category", "delay_count",
        round_half_up(exact_ratio(F.col("delay_count"), F.col("_all"), 100), 2).alias("pct_of_delays"),
    ).orderBy(F.col("delay_count").desc(), "cause_category")


def csat_delay_gap(orders: DataFrame) -> DataFrame:
    """Mean CSAT of on-time minus delayed deliveries, per hub and per recorded vehicle type."""
    delivered = orders.filter(is_delivered()).select(
        "hub_name", "vehicle_type", "is_delayed", "csat")
    src = delivered.select(
        F.explode(F.array(
            F.struct(F.lit("hub").alias("dimension"), F.col("hub_name").alias("value")),
            F.struct(F.lit("vehicle_type").alias("dimension"), F.col("vehicle_type").alias("value")),
        )).alias("_k"),
        "is_delayed", "csat",
    ).select("_k.dimension", "_k.value", "is_delayed", "csat").filter(F.col("value").isNotNull())
    per = src.groupBy("dimension", "value").agg(
        F.avg(F.when(F.col("is_delayed") == F.lit(False), F.col("csat"))).alias("on_time_csat"),
        F.avg(F.when(F.col("is_delayed"), F.col("csat"))).alias("delayed_csat"),
    )
    return per.withColumn("csat_gap", F.col("on_time_csat") - F.col("delayed_csat")).orderBy("dimension", "value")


def hub_on_time_ranking(orders: DataFrame, depots: DataFrame) -> DataFrame:
    """On-time rate as (orders - delayed) / delivered per known hub, ranked descending."""
    per_hub = orders.filter(F.col("hub_name").isNotNull()).groupBy("hub_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_true("is_delayed")).alias("delayed_orders"),
        F.count_if(is_delivered()).alias("delivered_orders"),
    )
    known = per_hub.join(depots.select("hub_name").distinct(), "hub_name", "left_semi").filter(
        F.col("delivered_orders") > 0)
    rate = round_half_even(
        (F.col("total_orders") - F.col("delayed_orders")) / F.col("delivered_orders") * 100, 1)
    ranked = known.withColumn("on_time_rate_pct", rate)
    w = Window.orderBy(F.col("on_time_rate_pct").desc())
    return ranked.withColumn("on_time_rank", F.rank().over(w).cast("int")).orderBy("on_time_rank", "hub_name")


def _half_up_ratio(numerator: Column, denominator: Column, scale: int, places: int) -> Column:
    """``numerator / denominator * scale`` rounded half away from zero, exactly; NULL on a zero divisor."""
    return round_half_up(exact_ratio(numerator, denominator, scale), places)


def _month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so calendar months are consecutive integers."""
    return year.cast("int") * F.lit(12) + month.cast("int") - F.lit(1)


def vehicle_type_mismatch(orders: DataFrame) -> DataFrame:
    """Vehicles whose orders record more than one vehicle type, with each type's share of them.

    Only orders naming both a vehicle and a type count.  The orders are
    counted per (vehicle, type) first, so the per-vehicle window only sees a
    few aggregated rows per vehicle however busy the vehicle is.
    """
    per_type = orders.filter(F.col("vehicle_code").isNotNull() & F.col("vehicle_type").isNotNull()).groupBy(
        "vehicle_code", "vehicle_type").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("vehicle_code")
    both = per_type.withColumns({"vehicle_orders": F.sum("orders").over(w),
                                 "recorded_types": F.count(F.lit(1)).over(w).cast("int")})
    return both.filter(F.col("recorded_types") > 1).select(
        "vehicle_code", "vehicle_type", "orders", "vehicle_orders", "recorded_types",
        _half_up_ratio(F.col("orders"), F.col("vehicle_orders"), 100, 2).alias("share_pct"),
    ).orderBy("vehicle_code", F.col("orders").desc(), "vehicle_type")


def driver_on_time_trend(orders: DataFrame) -> DataFrame:
    """Per driver and month of delivered orders: volume, on-time rate and its rolling three-month rate.

    The rolling rate pools the driver's delivered and on-time orders over the
    month and the two calendar months before it (months without deliveries
    add nothing).  A NULL on-time flag counts as not on time.  Rates are
    percentages rounded half away from zero to two places.  The window runs
    per driver over monthly aggregates (at most one row per month), so a
    driver with a third of all orders still has only a few rows to window.
    """
    delivered = orders.filter(is_delivered() & F.col("driver_id").isNotNull())
    year, month = F.year("order_date").cast("int"), F.month("order_date").cast("int")
    monthly = delivered.groupBy("driver_id", year.alias("order_year"), month.alias("order_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(is_true("is_on_time")).alias("on_time_orders"),
    )
    w = (Window.partitionBy("driver_id").orderBy(_month_index(F.col("order_year"), F.col("order_month")))
         .rangeBetween(-2, 0))
    rolled = monthly.withColumns({"rolling_3m_orders": F.sum("delivered_orders").over(w),
                                  "_rolling_on_time": F.sum("on_time_orders").over(w)})
    return rolled.select(
        "driver_id", "order_year", "order_month", "delivered_orders", "on_time_orders",
        _half_up_ratio(F.col("on_time_orders"), F.col("delivered_orders"), 100, 2).alias("on_time_rate_pct"),
        "rolling_3m_orders",
        _half_up_ratio(F.col("_rolling_on_time"), F.col("rolling_3m_orders"), 100, 2).alias(
            "rolling_3m_on_time_pct"),
    ).orderBy("driver_id", "order_year", "order_month")


def hub_capacity_forecast(orders: DataFrame, depots: DataFrame, horizon: int = 3) -> DataFrame:
    """Per hub, monthly orders against the hub's monthly capacity, plus a linear projection.

    ``observed`` rows: every month with orders (any status) at a hub listed
    in ``depots``, its utilisation (orders / capacity, percent, one place,
    half away from zero) and whether the month went above capacity.
    ``projected`` rows: the ``horizon`` months after the hub's last observed
    month, from a least-squares line of monthly orders on the month (needs
    two observed months), with the same capacity check on the projection.
    ``trend_orders`` is the line's value in every row.  Orders are counted
    per hub and month before the dimension join, and the fit is one
    aggregate per hub over those monthly counts.
    """
    monthly = orders.filter(F.col("hub_name").isNotNull()).groupBy(
        "hub_name", F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
    ).agg(F.count(F.lit(1)).alias("orders")).withColumn(
        "_m", _month_index(F.col("order_year"), F.col("order_month")))
    y, x = F.col("orders").cast("double"), F.col("_m").cast("double")
    fit = monthly.groupBy("hub_name").agg(
        F.regr_slope(y, x).alias("_slope"), F.regr_avgx(y, x).alias("_mean_m"), F.regr_avgy(y, x).alias("_mean_y"),
        F.max("_m").alias("_last"),
    )
    hubs = depots.select("hub_id", "hub_name", "hub_capacity")
    # the line through the means, evaluated relative to the mean month (no cancellation at large month numbers)
    trend = F.col("_mean_y") + F.col("_slope") * (F.col("_m").cast("double") - F.col("_mean_m"))
    observed = monthly.join(fit, "hub_name").select(
        "hub_name", "order_year", "order_month", F.lit("observed").alias("kind"), "orders",
        trend.alias("trend_orders"), "_m")
    ahead = fit.filter(F.col("_slope").isNotNull()).select(
        "hub_name", "_slope", "_mean_m", "_mean_y", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"),
    ).withColumn("_m", F.col("_last") + F.col("_step"))
    projected = ahead.select(
        "hub_name", (F.floor(F.col("_m") / 12)).cast("int").alias("order_year"),
        (F.col("_m") % 12 + 1).cast("int").alias("order_month"), F.lit("projected").alias("kind"),
        F.lit(None).cast("bigint").alias("orders"), trend.alias("trend_orders"), "_m")
    rows = observed.unionByName(projected).join(hubs, "hub_name")
    capacity = F.col("hub_capacity")
    observed_row = F.col("kind") == F.lit("observed")
    return rows.select(
        "hub_id", "hub_name", "hub_capacity", "order_year", "order_month", "kind", "orders", "trend_orders",
        F.when(observed_row, _half_up_ratio(F.col("orders"), capacity, 100, 1))
        .otherwise(F.try_divide(F.col("trend_orders") * 100, capacity.cast("double"))).alias("utilisation_pct"),
        F.when(observed_row, F.col("orders") > capacity)
        .otherwise(F.col("trend_orders") > capacity).alias("above_capacity"),
    ).orderBy("hub_name", "hub_id", "order_year", "order_month")


def driver_hub_mix(orders: DataFrame) -> DataFrame:
    """Per driver and hub: the driver's share of orders there and the delay rate there, beside the
    driver's delay rate over all hubs and the hub's delay rate over all drivers.

    A driver delayed mostly at one hub whose own rate is high points at the
    hub; a driver delayed everywhere points at the driver.  Only orders with
    both a driver and a hub count; rates are percentages rounded half away
    from zero to two places.  Orders are counted per (driver, hub) first.
    The per-driver window sees at most one row per hub; the per-hub totals
    are a grouped aggregate joined back, so a hub served by a great many
    drivers never becomes one window partition.
    """
    pairs = orders.filter(F.col("driver_id").isNotNull() & F.col("hub_name").isNotNull()).groupBy(
        "driver_id", "hub_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_true("is_delayed")).alias("delayed_orders"),
    )
    by_driver = Window.partitionBy("driver_id")
    with_driver = pairs.withColumns({"driver_orders": F.sum("orders").over(by_driver),
                                     "_driver_delayed": F.sum("delayed_orders").over(by_driver)})
    hub_totals = pairs.groupBy("hub_name").agg(F.sum("orders").alias("_hub_orders"),
                                               F.sum("delayed_orders").alias("_hub_delayed"))
    out = with_driver.join(hub_totals, "hub_name")
    return out.select(
        "driver_id", "hub_name", "orders", "driver_orders",
        _half_up_ratio(F.col("orders"), F.col("driver_orders"), 100, 2).alias("share_pct"),
        "delayed_orders",
        _half_up_ratio(F.col("delayed_orders"), F.col("orders"), 100, 2).alias("delay_rate_pct"),
        _half_up_ratio(F.col("_driver_delayed"), F.col("driver_orders"), 100, 2).alias("driver_delay_rate_pct"),
        _half_up_ratio(F.col("_hub_delayed"), F.col("_hub_orders"), 100, 2).alias("hub_delay_rate_pct"),
    ).orderBy("driver_id", F.col("orders").desc(), "hub_name")
