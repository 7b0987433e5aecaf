"""Landing data as releases: what readers see, what stops a load, and how orders changed over time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fleetlens.operators import history
from fleetlens.operators.feed import ingest_order_feed
from fleetlens.plans import feed_jobs, jobs
from fleetlens.sources.raw_tables import RAW_HEADERS
from fleetlens.sources.releases import Release, read_release
from fleetlens.sources.tables import ORDER_FEED_SCHEMA, SHIPMENTS_SCHEMA, read_table


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"fleetlens-{prefix}-")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_tables_of_a_release_appear_together(spark):
    root = _fresh("release")
    assert read_release(spark, root) == {}
    first = Release(spark, root)
    first.write("a", spark.range(1))
    assert read_release(spark, root) == {}
    first.write("b", spark.range(2))
    first.publish()
    second = Release(spark, root)
    second.write("a", spark.range(10))
    seen = read_release(spark, root)
    assert {name: df.count() for name, df in seen.items()} == {"a": 1, "b": 2}
    second.publish()
    assert [df.count() for df in read_release(spark, root).values()] == [10]
    # tables opened before stay as they were
    assert seen["a"].count() == 1


def test_nightly_refresh_writes_one_consistent_set(spark, sf_tiny):
    root = _fresh("nightly")
    result = _rows(feed_jobs.nightly_refresh(spark, sf_tiny, root))
    tables = read_release(spark, root)
    reports = {"hub_scorecard", "hub_utilisation", "monthly_trend", "hub_year_over_year", "delay_root_causes",
               "driver_leaderboard", "csat_segments", "vehicle_risk", "fleet_status", "executive_kpis"}
    enriched = {"enriched_orders", "enriched_drivers", "enriched_hubs", "enriched_vehicles"}
    assert set(tables) == reports | enriched | {"orders", "order_lines", "rejected_lines", "restated_months"}
    merged = feed_jobs.merge_order_feed(spark, sf_tiny)
    assert _rows(tables["orders"]) == _rows(merged)
    assert _rows(tables["enriched_hubs"]) == _rows(feed_jobs.refresh_hub_kpis(spark, sf_tiny))
    feed = read_table(spark, sf_tiny, "order_feed")
    assert tables["order_lines"].count() + tables["rejected_lines"].count() == feed.count()
    assert tables["rejected_lines"].filter("reject_reason is null").isEmpty()
    # a second run over the same sources gives the same tables
    assert _rows(feed_jobs.nightly_refresh(spark, sf_tiny, root)) == result
    again = read_release(spark, root)
    assert all(_rows(again[name]) == _rows(tables[name]) for name in reports | {"orders"})


# Made-up raw files, one row each; fields with a tab or a quote are quoted.
RAW = {
    "shipments": ["7", "03/04/2023 10:00:00", "99/99/2023", "Delivered", "Łódź Hub ", "1", 'Zoë "Z"\tB', "VAN-1", "Van", "True", "False", "", "4", "12.5", "1.25"],
    "couriers": ["1", 'Zoë "Z"\tB', "Full-time", "05/06/2020", "3", "4"],
    "depots": ["1", "Łódź Hub ", "100"],
    "fleet_units": ["1", "VAN-1", "Tamsin HD", "Active", "", "2", "0"],
}


def _raw_folder(**changes: list[str]) -> str:
    folder = _fresh("raw")
    for table, headers in RAW_HEADERS.items():
        quote = lambda v: '"' + v.replace('"', '""') + '"' if "\t" in v or '"' in v else v
        lines = [list(headers.values()), RAW[table]] if table not in changes else changes[table]
        os.mkdir(os.path.join(folder, table))
        with open(os.path.join(folder, table, "part.csv"), "w", encoding="utf-16", newline="") as f:
            f.write("\r\n".join("\t".join(map(quote, line)) for line in lines) + "\r\n")
    return folder


def test_load_raw_files(spark):
    root = _fresh("loaded")
    rows = {r.table_name: r for r in feed_jobs.load_raw_files(spark, _raw_folder(), root).collect()}
    order = rows["shipments"]
    assert (order.order_id, order.order_date, order.hub_name, order.driver_name) == (7, dt.datetime(2023, 4, 3, 10), "Łódź Hub ", 'Zoë "Z"\tB')
    assert order.actual_delivery_date is None and order.is_delayed is True and order.delay_reason is None and order.delivery_hrs == 12.5
    assert rows["couriers"].hire_date == dt.date(2020, 6, 5) and rows["fleet_units"].purchase_date is None
    assert rows["depots"].hub_capacity == 100 and rows["depots"].order_id is None


@pytest.mark.parametrize(("table", "column", "value", "message"), [
    ("couriers", 3, "31/02/2020", "hire_date is not a day-first date: 31/02/2020"),
    ("shipments", 1, "2023-04-03", "order_date is not a day-first date"),
    ("fleet_units", 4, "soon", "purchase_date is not a day-first date"),
    ("depots", None, None, "missing or incomplete header"),
])
def test_a_bad_file_stops_the_load_and_leaves_the_old_tables(spark, table, column, value, message):
    root = _fresh("loaded")
    feed_jobs.load_raw_files(spark, _raw_folder(), root)
    row = list(RAW[table])
    if column is not None:
        row[column] = value
    lines = [row] if column is None else [list(RAW_HEADERS[table].values()), row]
    with pytest.raises(Exception, match=message):
        feed_jobs.load_raw_files(spark, _raw_folder(**{table: lines}), root)
    assert {name: df.count() for name, df in read_release(spark, root).items()} == dict.fromkeys(RAW, 1)


def _order(order_id, **values):
    row = dict.fromkeys(SHIPMENTS_SCHEMA.names) | {"order_id": order_id, "order_date": dt.datetime(2024, 1, 1), "order_status": "Delivered"}
    return tuple((row | values)[c] for c in SHIPMENTS_SCHEMA.names)


def _line(batch, day, line_no=1, order_id="1", **values):
    row = dict.fromkeys(ORDER_FEED_SCHEMA.names) | {
        "batch_id": batch, "landed_at": dt.datetime(2024, 7, day), "line_no": line_no, "order_id": order_id,
        "order_date": "01/01/2024", "order_status": "Delivered"}
    return tuple((row | values)[c] for c in ORDER_FEED_SCHEMA.names)


def test_order_history_by_hand(spark):
    shipments = spark.createDataFrame([_order(1), _order(1), _order(2, csat=5)], SHIPMENTS_SCHEMA)
    lines = ingest_order_feed(spark.createDataFrame([
        _line(1, 2),  # changes nothing
        _line(2, 3, csat="2"),
        _line(3, 4, csat="2"),  # sent again
        _line(4, 5, line_no=1, csat="3"), _line(4, 5, line_no=2, csat="4"),  # landed together: the last one counts
        _line(5, 6),  # back to the first state
        _line(5, 6, line_no=3, order_id="3"),
        _line(6, 7, order_id="x"),
    ], ORDER_FEED_SCHEMA))
    day = lambda d: dt.datetime(2024, 7, d)
    got = [(r.order_id, r.version, r.valid_from, r.valid_to, r.csat)
           for r in history.order_history(shipments, lines).orderBy("order_id", "version").collect()]
    assert got == [
        (1, 1, None, day(3), None), (1, 2, day(3), day(5), 2), (1, 3, day(5), day(6), 4), (1, 4, day(6), None, None),
        (2, 1, None, None, 5), (3, 1, day(6), None, None),
    ]


def test_open_versions_are_the_merged_orders(spark, sf_small):
    states = feed_jobs.order_history(spark, sf_small)
    merged = feed_jobs.merge_order_feed(spark, sf_small)
    now = states.filter("valid_to is null").select(*merged.columns)
    assert now.exceptAll(merged).isEmpty() and merged.exceptAll(now).isEmpty()


def test_late_lines_by_hand(spark):
    feed = spark.createDataFrame([
        _line(1, 1), _line(2, 2), _line(3, 3), _line(3, 3, line_no=2, order_id="2"), _line(4, 4, order_id=""),
    ], ORDER_FEED_SCHEMA)
    # batch 1 is overtaken by 2 and 3, batch 2 arrives together with 3, the arrival of 3 is unknown
    arrivals = spark.createDataFrame(
        [(1, dt.datetime(2024, 7, 9)), (2, dt.datetime(2024, 7, 3)), (9, dt.datetime(2024, 7, 1))], "batch_id long, arrived_at timestamp_ntz")
    rows = history.late_line_audit(feed, ingest_order_feed(feed), arrivals).orderBy("batch_id").collect()
    assert [(r.batch_id, r.valid_lines, r.late_lines, r.late_pct) for r in rows] == [(1, 1, 1, 100.0), (2, 1, 0, 0.0), (3, 2, 0, 0.0), (4, 0, 0, None)]


def test_seconds_end_at_59(spark):
    feed = spark.createDataFrame([_line(1, 1, order_date="01/02/2024 10:15:60"), _line(1, 1, line_no=2, order_date="01/02/2024 10:15:59")], ORDER_FEED_SCHEMA)
    assert [r.order_date for r in ingest_order_feed(feed).collect()] == [dt.datetime(2024, 2, 1, 10, 15, 59)]


def test_benchmark_audit_laws(spark, sf_small):
    audit = jobs.hub_benchmark_audit(spark, sf_small).toPandas()
    ranking = jobs.hub_on_time_ranking(spark, sf_small).toPandas().set_index("hub_name")
    assert audit.groupby("hub_name").delays.sum().to_dict() == ranking.delayed_orders.to_dict()
    own = audit[audit.hub_name == audit.benchmark_hub]
    assert len(own) and (abs(own.expected_delays - own.delays) < 1e-9).all()
