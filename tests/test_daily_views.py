"""Anomaly days, busiest hours and identical rows, on small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderpulse.operators import couriers, quality, timeseries
from orderpulse.schema import ORDERS_SCHEMA


def _orders(spark, specs):
    """specs: (order_time, status, courier, delivery_time). Made-up rows for the test."""
    rows = [(i, t, d, Decimal("3.00"), "L", c, s) for i, (t, s, c, d) in enumerate(specs, start=1)]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def test_anomaly_needs_seven_baseline_days(spark):
    specs = []
    start = dt.datetime(2024, 1, 1, 10)
    for day in range(8):
        t = start + dt.timedelta(days=day)
        specs += [(t, "Delivered", "C", None), (t, "Failed", "C", None)]
    spike = start + dt.timedelta(days=8)
    specs += [(spike, "Delivered", "C", None)] * 2
    got = {r["order_date"]: r for r in timeseries.kpi_anomaly_days(_orders(spark, specs)).collect()}
    # Days 1..7 have fewer than seven earlier days with orders.
    assert sorted(got) == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
    assert got[dt.date(2024, 1, 8)]["is_anomaly"] is False
    last = got[dt.date(2024, 1, 9)]
    assert (last["ratio"], last["baseline_mean"], last["baseline_sd"], last["is_anomaly"]) == (1.0, 0.5, 0.0, True)


def test_busiest_hour_counts_one_clock_hour(spark):
    day = dt.datetime(2024, 3, 3)
    times = [day.replace(hour=9, minute=m) for m in (0, 30, 59)] + [day.replace(hour=10, minute=0), day.replace(hour=23, minute=59)]
    specs = [(t, "Delivered" if i % 2 == 0 else "Failed", "C", None) for i, t in enumerate(times)]
    r = couriers.courier_daily_workload(_orders(spark, specs)).first()
    assert (r["orders"], r["delivered_orders"], r["busiest_hour_orders"]) == (5, 3, 3)


def test_identical_rows_group_nulls_together(spark):
    t = dt.datetime(2024, 5, 5, 5)
    specs = [(t, "Failed", "C", None), (t, "Failed", "C", None), (t, "Failed", "C", t + dt.timedelta(hours=1)), (t, "failed", "C", None)]
    got = [(r["n_orders"], r["min_order_id"], r["max_order_id"]) for r in quality.identical_order_rows(_orders(spark, specs)).collect()]
    assert got == [(2, 1, 2)]
