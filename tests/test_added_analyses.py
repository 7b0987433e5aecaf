"""Hand-built cases for the driver trend, vehicle type and hub capacity analyses."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import analyses

ORDER_DDL = ("order_id long, order_date timestamp_ntz, order_status string, driver_id long, "
             "is_on_time boolean, hub_name string, vehicle_code string, vehicle_type string")


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_DDL)


def _d(y, m, day=5):
    return dt.datetime(y, m, day, 9)


def test_rolling_rate_spans_calendar_months_not_rows(spark):
    rows = [
        (1, _d(2023, 11), "Delivered", 7, True, "A", "V1", "Van"),
        (2, _d(2023, 11), "Delivered", 7, None, "A", "V1", "Van"),  # NULL flag: not on time
        (3, _d(2023, 12), "Delivered", 7, True, "A", "V1", "Van"),
        (4, _d(2024, 3), "Delivered", 7, True, "A", "V1", "Van"),  # Jan and Feb have no deliveries
        (5, _d(2024, 3), "Cancelled", 7, False, "A", "V1", "Van"),  # not delivered: ignored
        (6, _d(2024, 3), "Delivered", None, False, "A", "V1", "Van"),  # no driver: ignored
    ]
    out = [tuple(r) for r in analyses.driver_on_time_trend(_orders(spark, rows)).collect()]
    assert out == [
        (7, 2023, 11, 2, 1, 50.0, 2, 50.0),
        (7, 2023, 12, 1, 1, 100.0, 3, 66.67),
        (7, 2024, 3, 1, 1, 100.0, 1, 100.0),
    ]


def test_type_mismatch_lists_only_vehicles_with_several_types(spark):
    rows = [(i, _d(2024, 1), "Delivered", 1, True, "A", "V1", "Van") for i in range(2)]
    rows += [(2, _d(2024, 1), "Delivered", 1, True, "A", "V1", "Truck"),
             (3, _d(2024, 1), "Delivered", 1, True, "A", "V1", None),  # no type recorded: ignored
             (4, _d(2024, 1), "Delivered", 1, True, "A", "V2", "Van"),
             (5, _d(2024, 1), "Delivered", 1, True, "A", None, "Truck")]
    out = [tuple(r) for r in analyses.vehicle_type_mismatch(_orders(spark, rows)).collect()]
    assert out == [("V1", "Van", 2, 3, 2, 66.67), ("V1", "Truck", 1, 3, 2, 33.33)]


def test_capacity_projection_follows_the_monthly_line(spark):
    counts = {(2024, 1): 10, (2024, 2): 20, (2024, 3): 30}
    rows, i = [], 0
    for (y, m), n in counts.items():
        for _ in range(n):
            rows.append((i, _d(y, m), "Delivered", 1, True, "North", "V1", "Van"))
            i += 1
    rows.append((i, _d(2024, 1), "Delivered", 1, True, "Unlisted", "V1", "Van"))  # hub not in depots
    depots = spark.createDataFrame([(1, "North", 25)], "hub_id long, hub_name string, hub_capacity int")
    out = analyses.hub_capacity_forecast(_orders(spark, rows), depots).collect()
    assert [(r.order_year, r.order_month, r.kind, r.orders, r.above_capacity) for r in out] == [
        (2024, 1, "observed", 10, False), (2024, 2, "observed", 20, False), (2024, 3, "observed", 30, True),
        (2024, 4, "projected", None, True), (2024, 5, "projected", None, True), (2024, 6, "projected", None, True),
    ]
    assert [round(r.trend_orders, 9) for r in out] == [10.0, 20.0, 30.0, 40.0, 50.0, 60.0]
    assert out[0].utilisation_pct == 40.0 and abs(out[-1].utilisation_pct - 240.0) < 1e-9


def test_driver_hub_mix_compares_driver_and_hub_rates(spark):
    rows = [
        (1, _d(2024, 1), "Delivered", 1, True, "North", "V1", "Van"),
        (2, _d(2024, 1), "Delivered", 1, True, "North", "V1", "Van"),
        (3, _d(2024, 1), "Delivered", 1, True, "South", "V1", "Van"),
        (4, _d(2024, 1), "Delivered", 2, True, "North", "V1", "Van"),
        (5, _d(2024, 1), "Delivered", 2, True, None, "V1", "Van"),  # no hub: ignored
    ]
    flags = {1: True, 2: None, 3: False, 4: False, 5: True}  # NULL delay flag counts as not delayed
    df = _orders(spark, rows).drop("is_on_time").join(
        spark.createDataFrame(list(flags.items()), "order_id long, is_delayed boolean"), "order_id")
    out = [tuple(r) for r in analyses.driver_hub_mix(df).collect()]
    assert out == [
        (1, "North", 2, 3, 66.67, 1, 50.0, 33.33, 33.33),
        (1, "South", 1, 3, 33.33, 0, 0.0, 33.33, 0.0),
        (2, "North", 1, 1, 100.0, 0, 0.0, 0.0, 33.33),
    ]
