"""Dataset-level jobs: load the tables from a folder and answer one question.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
the project's Parquet tables (``shipments``, ``order_feed``, ``depots``,
``couriers``, ``fleet_units``), and returns a lazy DataFrame over the whole
tables.  They are thin compositions of the operators; the operators hold
the logic and can be reused on any DataFrames with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import analyses, enrichment, factors, feed, history, profiling, statistics
from fleetlens.operators.cleaning import is_delivered, unique_orders
from fleetlens.plans import reports
from fleetlens.sources.tables import ALL_TABLES, SOURCE_TABLES, Tables, table_path

AS_OF = "2025-01-01"
PERIOD_MONTHS = 24


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---- enriched tables -------------------------------------------------------

#: What the reports on delivery service measure.
SERVICE_COLUMNS = ["order_status", "is_delayed", "is_on_time", "csat", "delivery_hrs", "hub_processing_hrs"]


def _dated_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Unique orders with calendar columns, and only the others that a report uses."""
    return enrichment.enrich_orders(_t(spark, data_dir).shipments, columns)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_orders(_t(spark, data_dir).shipments)


def enrich_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return enrichment.enrich_drivers(t.couriers, t.shipments)


def enrich_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return enrichment.enrich_hubs(t.depots, t.shipments, PERIOD_MONTHS)


def enrich_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return enrichment.enrich_vehicles(t.fleet_units, t.shipments, AS_OF)


def aged_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with age and age bucket only (no order scan), for fleet-level reports."""
    v = _t(spark, data_dir).fleet_units.withColumn("vehicle_age_yrs", enrichment.vehicle_age_years("purchase_date", AS_OF))
    return v.withColumn("age_bucket", enrichment.age_bucket("vehicle_age_yrs"))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return enrichment.order_features(t.shipments, t.couriers, t.fleet_units, t.depots, AS_OF, PERIOD_MONTHS)


def _orders(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return unique_orders(_t(spark, data_dir).shipments, columns)


# ---- business reports ------------------------------------------------------

def hub_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hub_scorecard(enrich_hubs(spark, data_dir))


def hub_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hub_utilisation(enrich_hubs(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_dated_orders(spark, data_dir, *SERVICE_COLUMNS))


def hub_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hub_year_over_year(_dated_orders(spark, data_dir, "order_status", "hub_name", "is_on_time", "csat"))


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir, ["hub_name", "is_delayed", "delay_reason"])
    return reports.delay_root_causes(orders, _t(spark, data_dir).depots)


def driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_leaderboard(enrich_drivers(spark, data_dir))


def csat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.csat_segments(
        _dated_orders(spark, data_dir, "order_status", "is_delayed", "vehicle_type", "delivery_hrs", "csat"))


def vehicle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vehicle_risk(enrich_vehicles(spark, data_dir))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_status(aged_vehicles(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_kpis(_dated_orders(spark, data_dir, *SERVICE_COLUMNS), aged_vehicles(spark, data_dir),
                                  enrich_drivers(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_cube(
        _dated_orders(spark, data_dir, "hub_name", "driver_id", "vehicle_code", *SERVICE_COLUMNS))


# ---- profiling and data quality --------------------------------------------

def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns as stored, also where a file has columns that no analysis reads."""
    return profiling.table_shapes({n: spark.read.parquet(table_path(data_dir, n)) for n in ALL_TABLES})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(_t(spark, data_dir).shipments)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    frames = [profiling.profile_columns(t.get(n), n) for n in SOURCE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return profiling.duplicate_rows({n: t.get(n) for n in ALL_TABLES})


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_audit(_orders(spark, data_dir, [
        "order_status", "is_delayed", "actual_delivery_date", "delay_reason", "csat", "delivery_hrs"]))


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_rule_violations(_orders(spark, data_dir, [
        "order_date", "actual_delivery_date", "order_status", "is_delayed", "is_on_time", "delay_reason", "csat"]))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_span(_t(spark, data_dir).shipments, ["order_date", "actual_delivery_date"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    checks = [("shipments", "order_id"), ("couriers", "driver_id"), ("depots", "hub_id"), ("depots", "hub_name"),
              ("fleet_units", "vehicle_id"), ("fleet_units", "vehicle_code")]
    frames = [profiling.duplicate_keys(t.get(table), table, key) for table, key in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    orders = unique_orders(t.shipments, ["driver_id", "vehicle_code", "hub_name"])
    return profiling.orphan_references(orders, [
        ("driver_id", t.couriers, "driver_id"),
        ("vehicle_code", t.fleet_units, "vehicle_code"),
        ("hub_name", t.depots, "hub_name"),
    ])


def vehicle_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.vehicle_type_mismatch(_orders(spark, data_dir, ["vehicle_code", "vehicle_type"]))


def driver_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.driver_on_time_trend(
        _orders(spark, data_dir, ["driver_id", "order_date", "order_status", "is_on_time"]))


def driver_hub_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.driver_hub_mix(_orders(spark, data_dir, ["driver_id", "hub_name", "is_delayed"]))


def hub_capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir, ["hub_name", "order_date"])
    return analyses.hub_capacity_forecast(orders, _t(spark, data_dir).depots)


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_profile_distinct(_t(spark, data_dir).shipments)


# ---- distributions, comparisons and trends --------------------------------

def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_volume(_orders(spark, data_dir, ["order_date"]))


def orders_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.orders_by_hub(_orders(spark, data_dir, ["hub_name"]))


def hub_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.hub_delay_ranking(enrich_hubs(spark, data_dir))


def hub_delay_vs_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.hub_delay_vs_csat(enrich_hubs(spark, data_dir))


def hub_processing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.hub_processing_ranking(enrich_hubs(spark, data_dir))


def hub_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.hub_extremes(enrich_hubs(spark, data_dir))


def delay_reason_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_reason_volume(_orders(spark, data_dir, ["is_delayed", "delay_reason"]))


def delay_reason_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_reason_csat(_orders(spark, data_dir, ["is_delayed", "delay_reason", "csat", "order_status"]))


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_by_weekday(_orders(spark, data_dir, ["order_date", "is_delayed"]))


def delay_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_by_employment(_orders(spark, data_dir, ["driver_id", "is_delayed"]),
                                        _t(spark, data_dir).couriers)


def breakdowns_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.breakdowns_by_model(_t(spark, data_dir).fleet_units)


def status_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.status_by_age(aged_vehicles(spark, data_dir))


def seasonal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.seasonal_volume(_orders(spark, data_dir, ["order_date"]))


def seasonal_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.seasonal_delay_rate(_orders(spark, data_dir, ["order_date", "is_delayed"]))


def seasonal_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.seasonal_csat(_orders(spark, data_dir, ["order_date", "order_status", "csat"]))


def quarterly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.quarterly_volume(_orders(spark, data_dir, ["order_date"]))


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.key_insights(enrich_hubs(spark, data_dir), _t(spark, data_dir).fleet_units)


def controllable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.controllable_share(_orders(spark, data_dir, ["is_delayed", "delay_reason"]))


def csat_delay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.csat_delay_gap(
        _orders(spark, data_dir, ["order_status", "hub_name", "vehicle_type", "is_delayed", "csat"]))


def hub_on_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.hub_on_time_ranking(_orders(spark, data_dir, ["hub_name", "is_delayed", "order_status"]),
                                        _t(spark, data_dir).depots)


def hub_benchmark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir, ["hub_name", "is_delayed", "order_status", "delay_reason"])
    return factors.hub_benchmark_audit(orders, analyses.hub_on_time_ranking(orders, _t(spark, data_dir).depots))


def delivered_csat_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir, ["order_status", "csat"]).filter(is_delivered())
    return analyses.value_distribution(orders, "csat", "orders")


def driver_experience_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.value_distribution(_t(spark, data_dir).couriers, "experience_yrs", "drivers")


# ---- statistics ------------------------------------------------------------

def _delivered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir, ["order_status", "delivery_hrs"]).filter(is_delivered())


def delivery_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.histogram(_delivered_hours(spark, data_dir), "delivery_hrs", 40)


def breakdowns_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.histogram(_t(spark, data_dir).fleet_units, "breakdowns", 15)


def delivery_hours_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.center(_delivered_hours(spark, data_dir), "delivery_hrs", "mean_hrs", "median_hrs")


def breakdowns_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.center(_t(spark, data_dir).fleet_units, "breakdowns", "mean_breakdowns", "median_breakdowns")


def approx_delivery_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = _orders(spark, data_dir, ["order_status", "delivery_hrs", "hub_name"]).filter(
        is_delivered() & F.col("delivery_hrs").isNotNull() & F.col("hub_name").isNotNull())
    return statistics.approx_quantiles(hours, "hub_name", "delivery_hrs")


def _fit_pairs(spark: SparkSession, data_dir: str):
    t = _t(spark, data_dir)
    return [
        (t.couriers, "experience_yrs", "perf_rating"),
        (enrich_drivers(spark, data_dir), "experience_yrs", "delay_rate"),
        (aged_vehicles(spark, data_dir), "vehicle_age_yrs", "breakdowns"),
    ]


def linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.linear_fits(_fit_pairs(spark, data_dir))


def pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers = enrich_drivers(spark, data_dir)
    return statistics.pearson_tests([(drivers, "experience_yrs", "delay_rate"),
                                     (drivers, "experience_yrs", "perf_rating")])


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.trend_lines(_fit_pairs(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.correlation_matrix(order_features(spark, data_dir))


def csat_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.csat_levers(order_features(spark, data_dir))


def delay_factor_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    orders = _orders(spark, data_dir, ["order_date", "hub_name", "vehicle_type", "driver_id", "is_delayed"])
    return factors.delay_factor_tests(orders, t.depots, t.couriers)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.top_correlations(correlation_matrix(spark, data_dir))


# ---- order feed -------------------------------------------------------------

def feed_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return feed.feed_batch_summary(t.order_feed, t.shipments)


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return history.late_line_audit(t.order_feed, feed.ingest_order_feed(t.order_feed), t.feed_arrivals)


def monthly_kpi_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return history.monthly_kpi_vintages(t.shipments, t.order_feed, feed.ingest_order_feed(t.order_feed), t.feed_arrivals)


def hub_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.hub_backlog(_t(spark, data_dir).shipments)
