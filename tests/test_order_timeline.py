"""Made-up orders for the backlog of hubs, vintages of monthly figures, repaired references and delay risks."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from fleetlens.operators import history, references, risk
from fleetlens.operators.feed import ingest_order_feed
from fleetlens.plans import risk_jobs
from fleetlens.sources.tables import (
    COURIERS_SCHEMA,
    DEPOTS_SCHEMA,
    FEED_ARRIVALS_SCHEMA,
    FLEET_UNITS_SCHEMA,
    ORDER_FEED_SCHEMA,
    SHIPMENTS_SCHEMA,
)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _at(day, hour=0, month=1, year=2024):
    return dt.datetime(year, month, day, hour)


def test_backlog_counts_orders_open_at_one_moment(spark):
    spans = [
        (_at(1, 8), _at(3)), (_at(1, 9), _at(1, 10)), (_at(1, 10), _at(1, 12)),  # one goes as another comes: two open, not three
        (_at(2, 5), _at(2, 5)),  # placed and delivered at once: never open
        (_at(5, 8), _at(4)),  # delivered before it was placed: no order
    ]
    rows = [{"order_id": i, "hub_name": None, "order_status": "Delivered", "order_date": a, "actual_delivery_date": b}
            for i, (a, b) in enumerate(spans)]
    found = history.hub_backlog(_rows(spark, SHIPMENTS_SCHEMA, [*rows, rows[0]])).orderBy("day").collect()
    day = lambda d: dt.date(2024, 1, d)
    # On the 3rd the only open order leaves at midnight, so none is open at any moment of that day.
    assert [tuple(r)[1:] for r in found] == [(day(1), 3, 2, 1, 2), (day(2), 1, 1, 1, 1), (day(3), 0, 1, 0, 0)]


def test_vintages_follow_arrivals_not_landing_times(spark):
    order = {"order_id": 1, "order_status": "Delivered", "order_date": _at(5, 9), "is_on_time": True, "csat": 5}
    line = {"line_no": 1, "order_id": "1", "order_date": "05/01/2024", "order_status": "Delivered", "is_on_time": "true"}
    feed = _rows(spark, ORDER_FEED_SCHEMA, [
        line | {"batch_id": 1, "landed_at": _at(10, month=2), "csat": "4"},
        # Landed first but arrived last: it changes nothing.
        line | {"batch_id": 2, "landed_at": _at(9, month=2), "csat": "1"},
        # Another order of the month, known from April on, and cancelled in May.
        line | {"batch_id": 3, "landed_at": _at(3, month=4), "order_id": "2", "is_on_time": "false"},
        line | {"batch_id": 4, "landed_at": _at(3, month=5), "order_id": "2", "order_status": "Cancelled"},
    ])
    arrivals = _rows(spark, FEED_ARRIVALS_SCHEMA, [{"batch_id": 2, "arrived_at": _at(1, month=3)}])
    found = history.monthly_kpi_vintages(_rows(spark, SHIPMENTS_SCHEMA, [order, order]), feed, ingest_order_feed(feed), arrivals)
    month_end = lambda m: dt.date(2024, m, 1)
    assert sorted(map(tuple, found.collect())) == [
        (month_end(3), 2024, 1, 1, 100.0, 4.0, False), (month_end(4), 2024, 1, 1, 100.0, 4.0, False),
        (month_end(5), 2024, 1, 2, 50.0, 4.0, False), (month_end(6), 2024, 1, 1, 100.0, 4.0, True)]


def test_references_are_repaired_only_where_one_value_can_be_meant(spark):
    depots = _rows(spark, DEPOTS_SCHEMA, [{"hub_id": i, "hub_name": n} for i, n in enumerate(["North Hub", "Süd Hub", "east hub", "East Hub"])])
    couriers = _rows(spark, COURIERS_SCHEMA, [{"driver_id": i, "driver_name": n} for i, n in [(1, "Ann"), (2, "Bo"), (3, "bo ")]])
    vehicles = _rows(spark, FLEET_UNITS_SCHEMA, [{"vehicle_id": 1, "vehicle_code": "V-1"}])
    cases = [
        ("North Hub", 1, "Bo", "V-1"), (" north hub\t", None, " ANN", "v-1 "), ("Sud Hub", 9, "Bo", None), ("EAST HUB", 9, None, " "),
    ]
    orders = _rows(spark, SHIPMENTS_SCHEMA, [
        {"order_id": i, "hub_name": h, "driver_id": d, "driver_name": n, "vehicle_code": v} for i, (h, d, n, v) in enumerate(cases)])
    repaired = references.repair_references(orders, depots, couriers, vehicles)
    result = references.repaired_orders(repaired)
    found = [tuple(r) for r in result.orderBy("order_id").select("hub_name", "driver_id", "vehicle_code", *references.REFERENCES).collect()]
    assert found == [
        ("North Hub", 1, "V-1", "valid", "valid", "valid"), ("North Hub", 1, "V-1", "repaired", "repaired", "repaired"),
        ("Sud Hub", 9, None, "unresolved", "unresolved", "unresolved"), ("EAST HUB", 9, " ", "unresolved", "unresolved", "unresolved")]
    assert {tuple(r) for r in references.repair_log(repaired).collect()} == {
        (1, "hub_name", " north hub\t", "North Hub"), (1, "driver_id", None, "1"), (1, "vehicle_code", "v-1 ", "V-1")}
    again = references.repair_references(result.select(*SHIPMENTS_SCHEMA.names), depots, couriers, vehicles)
    assert references.repair_log(again).count() == 0


def test_delay_risks_match_the_rates_of_hubs_and_ignore_outcomes(spark):
    rng = random.Random(3)
    shares = {"A": 0.1, "B": 0.5}
    rows = [{"order_id": i, "hub_name": "AB"[i % 2], "order_date": _at(1 + i % 28, year=2023 + (i // 2) % 2), "hub_processing_hrs": rng.random() * 5,
             "is_delayed": rng.random() < shares["AB"[i % 2]]} for i in range(6000)]
    rows.append({"order_id": 9000, "hub_name": "New", "order_date": _at(1)})
    none = spark.createDataFrame([], COURIERS_SCHEMA), spark.createDataFrame([], FLEET_UNITS_SCHEMA)
    orders = risk.departures(_rows(spark, SHIPMENTS_SCHEMA, rows), *none)
    model = risk.fit_delay_model(orders.filter("order_year = 2023"))
    scored = {r.order_id: r.delay_risk for r in risk.score_delays(model, orders.filter("order_year = 2024")).collect()}
    assert len(scored) == 3001 and 0 < scored[9000] < 1
    for k, hub in enumerate("AB"):
        of_hub = [s for i, s in scored.items() if i % 2 == k and i != 9000]
        assert abs(sum(of_hub) / len(of_hub) - shares[hub]) < 0.05
    assert risk.fit_delay_model(orders.filter("not is_delayed")) is None
    assert risk.score_delays(None, orders).filter("delay_risk is not null").count() == 0


def test_saved_delay_model_gives_the_same_scores(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="fleetlens-risk-")
    scores = risk_jobs.delay_risk(spark, sf_tiny, root)
    orders = spark.read.parquet(*[f.rsplit("/", 2)[0] + "/departures" for f in scores.inputFiles()[:1]]).filter("order_year = 2024")
    again = risk.score_delays(risk_jobs.saved_delay_model(spark, root), orders)
    assert scores.count() == orders.count() > 0
    assert again.exceptAll(scores).count() == 0
