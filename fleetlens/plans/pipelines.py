"""Jobs that write tables: export, read-back check, report runs and the full analysis run.

Each writes through ``fleetlens.sources.versioned``: a new version folder per
table, made visible by a commit marker once complete, so readers never see
a half-written table and nothing earlier is deleted.  Enriched tables are
built once, written, and read back by every later step, which both shares
the work and cuts the lineage (a lost executor recomputes from the written
tables, not from the raw scan).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ensure_checkpoint_dir
from fleetlens.operators import analyses, enrichment, profiling, statistics
from fleetlens.operators.cleaning import is_delivered, repeated_ids, without_copies
from fleetlens.plans import jobs, reports
from fleetlens.sources import versioned
from fleetlens.sources.files import export_csv, read_enriched
from fleetlens.sources.scratch import work_folder
from fleetlens.sources.tables import SOURCE_TABLES, Tables, flat_schema

ENRICHED_ORDER_DDL = (
    "order_id bigint, order_date timestamp_ntz, actual_delivery_date timestamp_ntz, order_status string, "
    "hub_name string, driver_id bigint, driver_name string, vehicle_code string, vehicle_type string, "
    "is_delayed boolean, is_on_time boolean, delay_reason string, csat int, delivery_hrs double, "
    "hub_processing_hrs double, order_year int, order_month int, order_month_name string, order_quarter int, "
    "order_dayofweek string, is_weekend boolean"
)
EXPORT_SCHEMAS = {
    "orders_all": flat_schema(ENRICHED_ORDER_DDL),
    "orders_delivered": flat_schema(ENRICHED_ORDER_DDL),
    "drivers_enriched": flat_schema(
        "driver_id bigint, driver_name string, employment_type string, hire_date date, experience_yrs int, "
        "perf_rating int, total_orders bigint, delayed_orders bigint, avg_csat double, avg_delivery double, "
        "delay_rate double"),
    "hubs_enriched": flat_schema(
        "hub_id bigint, hub_name string, hub_capacity int, total_orders bigint, delayed_orders bigint, "
        "avg_csat double, avg_proc_hrs double, cancelled bigint, delay_rate double, cancel_rate double, "
        "utilisation_pct double"),
    "vehicles_enriched": flat_schema(
        "vehicle_id bigint, vehicle_code string, vehicle_model string, vehicle_status string, purchase_date date, "
        "breakdowns int, maintenance_alert int, vehicle_age_yrs double, age_bucket string, vehicle_type string"),
}


# Independent tables written at the same time: Spark runs jobs from several
# threads side by side, which keeps executors busy while small jobs start.
CONCURRENT_JOBS = 4


def run_concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = CONCURRENT_JOBS) -> dict[str, object]:
    """Run independent Spark actions from a few driver threads; results keyed like ``tasks``."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _counts(spark: SparkSession, counts: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_col} string, row_count bigint")


def build_enriched(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Build the four enriched tables once, write them, and return readers of the written copies.

    The order table (one row per order) is written first; the driver, hub
    and vehicle aggregates then read the written copy, pruned to their
    columns, instead of each de-duplicating the raw order table again.
    """
    t = Tables(spark, data_dir)
    root = out_dir.rstrip("/")
    shipments = t.shipments.select(*enrichment.ORDER_COLUMNS)
    repeated = spark.read.parquet(versioned.publish(repeated_ids(shipments), f"{root}/enriched/repeated_ids"))
    enriched = enrichment.enrich_orders(without_copies(shipments, repeated), already_unique=True)
    orders_path = versioned.publish(enriched, f"{root}/enriched/orders")
    orders = spark.read.parquet(orders_path)
    built = {
        "drivers": enrichment.enrich_drivers(t.couriers, orders, already_unique=True),
        "hubs": enrichment.enrich_hubs(t.depots, orders, jobs.PERIOD_MONTHS, already_unique=True),
        "vehicles": enrichment.enrich_vehicles(t.fleet_units, orders, jobs.AS_OF, already_unique=True),
    }
    paths = run_concurrently({
        name: (lambda df=df, name=name: versioned.publish(df, f"{root}/enriched/{name}"))
        for name, df in built.items()
    })
    paths["orders"] = orders_path
    return {name: spark.read.parquet(paths[name]) for name in ("orders", "drivers", "hubs", "vehicles")}


def export_tables(e: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five export tables from the enriched tables."""
    return {
        "orders_all": e["orders"],
        "orders_delivered": e["orders"].filter(is_delivered()),
        "drivers_enriched": e["drivers"],
        "hubs_enriched": e["hubs"],
        "vehicles_enriched": e["vehicles"],
    }


def export_enriched(spark: SparkSession, e: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the export tables of ``e`` as CSV folders; return each table's data-row count as read back."""
    tables = export_tables(e)
    folder = f"{out_dir.rstrip('/')}/export"
    run_concurrently({name: (lambda name=name, df=df: export_csv({name: df}, folder)) for name, df in tables.items()})
    counts = run_concurrently({
        name: (lambda name=name: read_enriched(spark, folder, name, EXPORT_SCHEMAS[name]).count()) for name in tables})
    return _counts(spark, [(name, counts[name]) for name in tables], "table_name")


def enrich_and_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five export tables as CSV folders; return each table's data-row count as read back."""
    out_dir = out_dir or work_folder(spark, "export")
    return export_enriched(spark, build_enriched(spark, data_dir, out_dir), out_dir)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets (NULL equals NULL): every distinct row has the same multiplicity on both sides.

    Each side is read once and summed up to its row count and the sums of its
    rows' digests, which do not depend on order.  No row is shuffled.
    """
    sums = [F.sum(h.cast("decimal(20,0)")) for h in profiling.row_digest(a.columns)]
    return a.agg(F.count(F.lit(1)), *sums).first() == b.agg(F.count(F.lit(1)), *sums).first()


def read_enriched_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export, read the CSV folders back with fixed schemas and check them against the enriched tables."""
    out_dir = out_dir or work_folder(spark, "export")
    e = build_enriched(spark, data_dir, out_dir)
    export_enriched(spark, e, out_dir)
    def check(name: str, src: DataFrame) -> tuple[str, int, bool]:
        back = read_enriched(spark, f"{out_dir.rstrip('/')}/export", name, EXPORT_SCHEMAS[name])
        return name, back.count(), same_multiset(back, src.select(*back.columns))

    tables = export_tables(e)
    results = run_concurrently({name: (lambda name=name, src=src: check(name, src)) for name, src in tables.items()})
    rows = [results[name] for name in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches boolean")


def business_reports(e: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten reports over enriched tables, with default parameters."""
    vehicles = e["vehicles"]
    return {
        "hub_scorecard": reports.hub_scorecard(e["hubs"]),
        "hub_utilisation": reports.hub_utilisation(e["hubs"]),
        "monthly_trend": reports.monthly_trend(e["orders"]),
        "hub_year_over_year": reports.hub_year_over_year(e["orders"]),
        "delay_root_causes": reports.delay_root_causes(e["orders"], e["depots"]),
        "driver_leaderboard": reports.driver_leaderboard(e["drivers"]),
        "csat_segments": reports.csat_segments(e["orders"]),
        "vehicle_risk": reports.vehicle_risk(vehicles),
        "fleet_status": reports.fleet_status(vehicles),
        "executive_kpis": reports.executive_kpis(e["orders"], vehicles, e["drivers"]),
    }


def _write_all(spark: SparkSession, results: Mapping[str, DataFrame], out_dir: str,
               name_col: str) -> DataFrame:
    def write(name: str, df: DataFrame) -> int:
        return spark.read.parquet(versioned.publish(df, f"{out_dir.rstrip('/')}/{name}")).count()

    counts = run_concurrently({name: (lambda name=name, df=df: write(name, df)) for name, df in results.items()})
    return _counts(spark, [(name, counts[name]) for name in results], name_col)


def run_business_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the enriched tables once, run the ten reports and write each as a table."""
    out_dir = out_dir or work_folder(spark, "reports")
    e = dict(build_enriched(spark, data_dir, out_dir))
    e["depots"] = Tables(spark, data_dir).depots
    return _write_all(spark, business_reports(e), f"{out_dir.rstrip('/')}/reports", "report_name")


def notebook_analyses(spark: SparkSession, data_dir: str, e: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every exploratory result of the analysis run, keyed by name, over the written enriched tables."""
    t = Tables(spark, data_dir)
    orders, drivers, hubs, vehicles = e["orders"], e["drivers"], e["hubs"], e["vehicles"]
    delivered = orders.filter(is_delivered())
    features = enrichment.widen_delivered_orders(orders, drivers, vehicles, hubs)
    # Two results need the matrix, which is the run's dearest aggregate and has few rows.
    ensure_checkpoint_dir(spark)
    matrix = statistics.correlation_matrix(features).checkpoint()
    fit_pairs = [(t.couriers, "experience_yrs", "perf_rating"), (drivers, "experience_yrs", "delay_rate"),
                 (vehicles, "vehicle_age_yrs", "breakdowns")]
    sources = {n: t.get(n) for n in SOURCE_TABLES}
    profiles = [profiling.profile_columns(df, n) for n, df in sources.items()]
    profile = profiles[0]
    for p in profiles[1:]:
        profile = profile.unionByName(p)
    return {
        "table_shapes": profiling.table_shapes(sources),
        "profile_columns": profile,
        "duplicate_rows": profiling.duplicate_rows(sources),
        "order_audit": profiling.order_audit(orders),
        "date_span": profiling.date_span(t.shipments, ["order_date", "actual_delivery_date"]),
        "delivered_csat_distribution": analyses.value_distribution(delivered, "csat", "orders"),
        "delivery_hours_histogram": statistics.histogram(delivered, "delivery_hrs", 40),
        "delivery_hours_center": statistics.center(delivered, "delivery_hrs", "mean_hrs", "median_hrs"),
        "orders_by_hub": analyses.orders_by_hub(orders),
        "driver_experience_distribution": analyses.value_distribution(t.couriers, "experience_yrs", "drivers"),
        "breakdowns_histogram": statistics.histogram(t.fleet_units, "breakdowns", 15),
        "breakdowns_center": statistics.center(t.fleet_units, "breakdowns", "mean_breakdowns", "median_breakdowns"),
        "monthly_volume": analyses.monthly_volume(orders),
        "hub_delay_ranking": analyses.hub_delay_ranking(hubs),
        "hub_delay_vs_csat": analyses.hub_delay_vs_csat(hubs),
        "hub_processing_ranking": analyses.hub_processing_ranking(hubs),
        "hub_extremes": analyses.hub_extremes(hubs),
        "delay_reason_volume": analyses.delay_reason_volume(orders),
        "delay_reason_csat": analyses.delay_reason_csat(orders),
        "delay_by_weekday": analyses.delay_by_weekday(orders),
        "linear_fits": statistics.linear_fits(fit_pairs),
        "pearson_tests": statistics.pearson_tests(fit_pairs[1:2] + fit_pairs[:1]),
        "trend_lines": statistics.trend_lines(fit_pairs),
        "delay_by_employment": analyses.delay_by_employment(orders, t.couriers),
        "breakdowns_by_model": analyses.breakdowns_by_model(t.fleet_units),
        "status_by_age": analyses.status_by_age(vehicles),
        "correlation_matrix": matrix,
        "top_correlations": statistics.top_correlations(matrix),
        "seasonal_volume": analyses.seasonal_volume(orders),
        "seasonal_delay_rate": analyses.seasonal_delay_rate(orders),
        "seasonal_csat": analyses.seasonal_csat(orders),
        "quarterly_volume": analyses.quarterly_volume(orders),
        "key_insights": analyses.key_insights(hubs, t.fleet_units),
    }


def notebook_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploratory analysis as one scheduled job.

    Loads and audits the sources, builds and writes the enriched tables,
    computes every distribution, ranking, trend and statistic, writes each
    result as a table, exports the five CSV tables, and returns one row per
    written result with its row count.
    """
    out_dir = out_dir or work_folder(spark, "analysis")
    e = build_enriched(spark, data_dir, out_dir)
    summary = _write_all(spark, notebook_analyses(spark, data_dir, e), f"{out_dir.rstrip('/')}/analysis",
                         "analysis_name")
    exported = export_enriched(spark, e, out_dir)
    return summary.unionByName(exported.select(
        F.concat(F.lit("export:"), F.col("table_name")).alias("analysis_name"), "row_count"))
