"""Jobs that bring landed data into tables: the order feed, its history, and raw source files.

Each job writes one release (see ``fleetlens.sources.releases``): all its
tables become visible together, or none if the job fails.  Without ``out_dir``
the release goes to a new folder on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import enrichment, feed, history, references
from fleetlens.plans import jobs, pipelines, reports
from fleetlens.sources.raw_tables import read_typed_files
from fleetlens.sources.releases import Release
from fleetlens.sources.scratch import work_folder
from fleetlens.sources.tables import SCHEMAS, SOURCE_TABLES, Tables


def _release(spark: SparkSession, out_dir: str | None, purpose: str) -> Release:
    return Release(spark, out_dir or work_folder(spark, purpose))


def _land_lines(release: Release, order_feed: DataFrame) -> DataFrame:
    """Write the typed lines and, apart from them, the rejected ones with their reason; return the typed lines."""
    release.write("rejected_lines", feed.rejected_lines(feed.parse_feed(order_feed)))
    return release.write("order_lines", feed.ingest_order_feed(order_feed))


def _merge(release: Release, t: Tables) -> DataFrame:
    return release.write("orders", feed.merge_order_feed(t.shipments, _land_lines(release, t.order_feed)))


def ingest_order_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the landed lines into typed order lines; set the others aside with a reason."""
    release = _release(spark, out_dir, "order-lines")
    lines = _land_lines(release, Tables(spark, data_dir).order_feed)
    release.publish()
    return lines


def merge_order_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the order table by one in which every order has its latest state."""
    release = _release(spark, out_dir, "merged-orders")
    orders = _merge(release, Tables(spark, data_dir))
    release.publish()
    return orders


def refresh_hub_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the hub table by one computed over the orders after the feed is merged in."""
    t = Tables(spark, data_dir)
    release = _release(spark, out_dir, "hub-kpis")
    hubs = enrichment.enrich_hubs(t.depots, _merge(release, t), jobs.PERIOD_MONTHS, already_unique=True)
    hubs = release.write("hubs", hubs)
    release.publish()
    return hubs


def order_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep every state an order has had, so that past reports can be reproduced after corrections."""
    t = Tables(spark, data_dir)
    release = _release(spark, out_dir, "order-history")
    states = release.write("order_history", history.order_history(t.shipments, feed.ingest_order_feed(t.order_feed)))
    release.publish()
    return states


def repair_order_references(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the order table by one whose hub, driver and vehicle references match again, and log every repair."""
    t = Tables(spark, data_dir)
    release = _release(spark, out_dir, "repaired-orders")
    # Written once with the old values; the order table and the log are both read from there.
    repaired = release.write("order_references", references.repair_references(t.shipments, t.depots, t.couriers, t.fleet_units))
    release.write("repairs", references.repair_log(repaired))
    orders = release.write("orders", references.repaired_orders(repaired))
    release.publish()
    return orders


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly figures of two trend reports side by side; a month missing on one side has NULLs there."""
    figures = {"total_orders": "orders", "on_time_rate_pct": "on_time_pct", "avg_csat": "avg_csat"}
    month = ["order_year", "order_month"]

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(*month, *[F.col(c).alias(f"{short}_{name}") for c, short in figures.items()])

    pairs = [(f"{short}_before", f"{short}_after") for short in figures.values()]
    changed = reduce(lambda a, b: a | b, [~F.col(x).eqNullSafe(F.col(y)) for x, y in pairs])
    both = side(before, "before").join(side(after, "after"), month, "full")
    return both.select(*month, *[c for pair in pairs for c in pair], changed.alias("restated"))


def nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the landed feed into every table that depends on the orders, and tell which months it restated.

    One release holds the merged orders, the rejected lines, the four enriched
    tables, the ten business reports and ``restated_months``, the result.
    Whoever reads while the job runs sees the tables of the night before.
    """
    t = Tables(spark, data_dir)
    release = _release(spark, out_dir, "nightly")
    orders = release.write("enriched_orders", enrichment.enrich_orders(_merge(release, t), already_unique=True))

    def write_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        tasks: dict[str, Callable[[], object]] = {n: (lambda n=n, df=df: release.write(n, df)) for n, df in tables.items()}
        return pipelines.run_concurrently(tasks)

    dimensions = write_all({
        "enriched_drivers": enrichment.enrich_drivers(t.couriers, orders, already_unique=True),
        "enriched_hubs": enrichment.enrich_hubs(t.depots, orders, jobs.PERIOD_MONTHS, already_unique=True),
        "enriched_vehicles": enrichment.enrich_vehicles(t.fleet_units, orders, jobs.AS_OF, already_unique=True),
    })
    enriched = {"orders": orders, "depots": t.depots} | {n.removeprefix("enriched_"): df for n, df in dimensions.items()}
    written = write_all(pipelines.business_reports(enriched))
    before = reports.monthly_trend(enrichment.enrich_orders(t.shipments, jobs.SERVICE_COLUMNS))
    result = release.write("restated_months", restated_months(before, written["monthly_trend"]))
    release.publish()
    return result


def load_raw_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw order, driver, hub and vehicle files under ``folder`` into four typed tables.

    A missing header, or an order, hire or purchase date that is no date, fails
    the load; the tables of the previous load then stay as they are.  Returns
    the rows of all four tables; columns that a table lacks are NULL.
    """
    release = _release(spark, out_dir, "loaded")
    tables = pipelines.run_concurrently({
        name: (lambda name=name: release.write(name, read_typed_files(spark, f"{folder.rstrip('/')}/{name}", name)))
        for name in SOURCE_TABLES})
    release.publish()
    types = {f.name: f.dataType for name in SOURCE_TABLES for f in SCHEMAS[name].fields}

    def widened(name: str) -> DataFrame:
        own = set(SCHEMAS[name].names)
        columns = [F.col(c) if c in own else F.lit(None).cast(t).alias(c) for c, t in types.items()]
        return tables[name].select(F.lit(name).alias("table_name"), *columns)

    return reduce(DataFrame.unionByName, [widened(name) for name in SOURCE_TABLES])
