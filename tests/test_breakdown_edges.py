"""Band edges, negative buckets and calendar gaps, on small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderpulse.operators import breakdowns, timeseries
from orderpulse.schema import ORDERS_SCHEMA


def _orders(spark, specs):
    """specs: (order_time, seconds to delivery or None, value, status). Made-up rows for the test."""
    rows = []
    for i, (t, secs, value, status) in enumerate(specs, start=1):
        d = None if secs is None else t + dt.timedelta(seconds=secs)
        rows.append((i, t, d, Decimal(value), "L", "C", status))
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


T = dt.datetime(2024, 1, 10, 8, 0, 0)


def test_value_bands_at_edges(spark):
    values = ["-3.00", "0.00", "99.99", "100.00", "249.99", "250.00", "5000.00", "99999999.99"]
    df = _orders(spark, [(T, None, v, "Delivered") for v in values])
    got = {r["band"]: (r["band_low"], r["total_orders"]) for r in breakdowns.kpis_by_value_band(df).collect()}
    assert got == {
        0: (None, 3),
        1: (Decimal("100.00"), 2),
        2: (Decimal("250.00"), 1),
        5: (Decimal("5000.00"), 2),
    }


def test_histogram_puts_minus_one_in_minus_ten(spark):
    df = _orders(spark, [(T, -60, "1.00", "Delivered"), (T, 30, "1.00", "Delivered"), (T, 600, "1.00", "Delivered"), (T, 600, "1.00", "Cancelled")])
    got = {r["bucket_start_mins"]: r["orders"] for r in breakdowns.processing_time_histogram(df).collect()}
    assert got == {-10: 1, 0: 1, 10: 1}


def test_month_over_month_needs_the_calendar_month_before(spark):
    jan, mar, apr = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5), dt.datetime(2024, 4, 5)
    specs = [(jan, None, "1.00", "Delivered"), (jan, None, "1.00", "Failed")]
    specs += [(mar, None, "1.00", "Delivered")]
    specs += [(apr, None, "1.00", "Cancelled"), (apr, None, "1.00", "Delivered")]
    got = {
        r["order_month"]: (r["fulfillment_rate_pct"], r["fulfillment_change"], r["cancellation_change"])
        for r in timeseries.month_over_month_kpis(_orders(spark, specs)).collect()
    }
    assert got == {
        dt.date(2024, 1, 1): (Decimal("50.00"), None, None),
        dt.date(2024, 3, 1): (Decimal("100.00"), None, None),
        dt.date(2024, 4, 1): (Decimal("50.00"), Decimal("-50.00"), Decimal("50.00")),
    }


def test_rolling_window_fills_empty_days(spark):
    specs = [(dt.datetime(2024, 1, 1, 9), None, "1.00", "Delivered"), (dt.datetime(2024, 1, 9, 9), None, "1.00", "Failed")]
    got = {r["order_date"]: (r["window_orders"], r["fulfillment_rate_pct"]) for r in timeseries.rolling_7day_kpis(_orders(spark, specs)).collect()}
    assert len(got) == 9
    assert got[dt.date(2024, 1, 7)] == (1, Decimal("100.00"))
    assert got[dt.date(2024, 1, 8)] == (0, None)
    assert got[dt.date(2024, 1, 9)] == (1, Decimal("0.00"))
