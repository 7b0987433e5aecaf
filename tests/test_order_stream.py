"""Incremental per-hub KPIs of the order stream, against a recompute from the current rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from fleetlens.sources.tables import ORDER_FEED_SCHEMA
from fleetlens.streaming.order_stream import (
    FeedBatchWriter,
    current_orders,
    hub_kpis,
    latest_hub_kpis,
    start_order_stream,
)

FEED_COLUMNS = ORDER_FEED_SCHEMA.names


def _line(batch, line_no, day, order_id, hub, status="Delivered", delayed="False", csat="4"):
    # Made-up feed lines: only the fields the KPIs read carry meaning.
    values = {
        "batch_id": batch, "line_no": line_no, "landed_at": dt.datetime(2024, 1, day, 6),
        "order_id": order_id, "order_date": "3/1/2024", "actual_delivery_date": "4/1/2024",
        "order_status": status, "hub_name": hub, "driver_id": "7", "driver_name": "D", "vehicle_name": "V1",
        "vehicle_type": "Van", "is_delayed": delayed, "is_on_time": "True", "delay_reason": "",
        "csat": csat, "delivery_hrs": "20.5", "hub_processing_hrs": "2.0",
    }
    return tuple(values[c] for c in FEED_COLUMNS)


def _batch(spark, rows):
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_incremental_hub_kpis_follow_moves_late_lines_replays_and_crashes(spark):
    table = tempfile.mkdtemp(prefix="fleetlens-stream-") + "/orders"
    writer = FeedBatchWriter(table, compact_every=2)
    epochs = [
        [_line(1, 1, 1, "10", "North"), _line(1, 2, 1, "11", "North", delayed="True"),
         _line(1, 3, 1, "12", "", csat="")],
        # order 10 moves to South and is cancelled; a bad line is quarantined
        [_line(2, 1, 2, "10", "South", status="Cancelled"), _line(2, 2, 2, "x", "South")],
        # a late line for order 11 (landed before its winner) must change nothing
        [_line(0, 9, 1, "11", "South", csat="1")],
        # order 12 gets its hub; order 13 is new
        [_line(3, 1, 3, "12", "North", csat="5"), _line(3, 2, 3, "13", "East", csat="2")],
        # every order leaves North
        [_line(4, 1, 4, "11", "East"), _line(4, 2, 4, "12", "East")],
    ]
    for epoch, rows in enumerate(epochs[:2]):
        writer(_batch(spark, rows), epoch)
    writer(_batch(spark, epochs[1]), 1)  # a replayed epoch is applied once
    # a crash after the change log commit but before the KPI update ...
    FeedBatchWriter(table, compact_every=2, refresh_hub_kpis=False)(_batch(spark, epochs[2]), 2)
    # ... is caught up by the next micro-batch
    for epoch, rows in enumerate(epochs[3:], start=3):
        writer(_batch(spark, rows), epoch)

    expected = _rows(hub_kpis(current_orders(spark, table)))
    assert _rows(latest_hub_kpis(spark, table)) == expected
    assert [r[0] for r in expected] == ["East", "South"]
    east = dict(zip(["hub_name", "orders", "delayed_orders", "cancelled", "avg_csat"], expected[0]))
    assert east["orders"] == 3 and east["delayed_orders"] == 0
    assert abs(east["avg_csat"] - (4 + 4 + 2) / 3) < 1e-12


def test_a_second_checkpoint_on_the_same_table_adds_its_lines(spark):
    root = tempfile.mkdtemp(prefix="fleetlens-stream-")
    for name, order in (("first", "10"), ("second", "11"), ("second", "12")):
        _batch(spark, [_line(1, 1, 1, order, "North")]).write.mode("append").parquet(f"{root}/{name}-landing")
        start_order_stream(spark, f"{root}/{name}-landing", f"{root}/orders", f"{root}/{name}-checkpoint").awaitTermination()
    assert sorted(r.order_id for r in current_orders(spark, f"{root}/orders").collect()) == [10, 11, 12]
    assert [r.orders for r in latest_hub_kpis(spark, f"{root}/orders").collect()] == [3]
