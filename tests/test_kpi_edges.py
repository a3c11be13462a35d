"""KPI edge cases on small made-up order rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderpulse.operators import kpis
from orderpulse.schema import ORDERS_SCHEMA

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _orders(spark, specs):
    """specs: (status, seconds to delivery or None). Made-up rows for the test."""
    rows = []
    for i, (status, secs) in enumerate(specs, start=1):
        start = T0 + dt.timedelta(minutes=i)
        delivered = None if secs is None else start + dt.timedelta(seconds=secs)
        rows.append((i, start, delivered, Decimal("10.00"), "Somewhere", "C-1", status))
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def _report(spark, specs):
    return kpis.kpi_report(_orders(spark, specs)).first().asDict()


def _num(v):
    return None if v is None else float(v)


CASES = [
    # (specs, avg, (total, delivered, rate), (total, cancelled, rate))
    ([], None, (0, None, None), (0, None, None)),
    ([("Cancelled", None), ("Failed", None)], None, (2, 0, 0.0), (2, 1, 50.0)),
    ([("Delivered", 80)], 1.0, (1, 1, 100.0), (1, 0, 0.0)),
    ([("Delivered", 30)], 0.0, (1, 1, 100.0), (1, 0, 0.0)),
    ([("Delivered", 600), ("Delivered", None)], 10.0, (2, 2, 100.0), (2, 0, 0.0)),
    ([("Delivered", 600), ("Cancelled", 5400)], 10.0, (2, 1, 50.0), (2, 1, 50.0)),
    ([("Delivered", 600)] + [("Cancelled", None)] * 31, 10.0, (32, 1, 3.13), (32, 31, 96.88)),
    ([("Delivered", 60)] * 199 + [("Delivered", 120)], 1.01, (200, 200, 100.0), (200, 0, 0.0)),
    ([("Delivered", 60)] * 200 + [("Delivered", 120)], 1.0, (201, 201, 100.0), (201, 0, 0.0)),
    # Delivery before the order: minus 90 seconds is -1 minute, and it takes part.
    ([("Delivered", -90), ("Delivered", 150)], 0.5, (2, 2, 100.0), (2, 0, 0.0)),
]


@pytest.mark.parametrize("specs,avg,ful,can", CASES)
def test_kpi_report_edges(spark, specs, avg, ful, can):
    r = _report(spark, specs)
    assert _num(r["avg_processing_time_mins"]) == avg
    assert (r["total_orders"], r["delivered_orders"], _num(r["fulfillment_rate_pct"])) == ful
    assert (r["total_orders"], r["cancelled_orders"], _num(r["cancellation_rate_pct"])) == can


def test_single_kpis_agree_with_report(spark):
    df = _orders(spark, [("Delivered", 600)] + [("Cancelled", None)] * 31)
    assert float(kpis.avg_processing_time(df).first()[0]) == 10.0
    assert tuple(kpis.fulfillment_rate(df).first()) == (32, 1, Decimal("3.13"))
    assert tuple(kpis.cancellation_rate(df).first()) == (32, 31, Decimal("96.88"))
    assert tuple(kpis.status_counts(df).first()) == (32, 1, 31)
    assert kpis.row_count(df).first()[0] == 32


def test_status_is_case_sensitive(spark):
    df = _orders(spark, [("delivered", 60), ("Delivered", 60)])
    r = kpis.kpi_report(df).first()
    assert r["delivered_orders"] == 1
    flags = {row["order_id"]: (row["is_delivered"], row["is_cancelled"]) for row in kpis.status_flags_table(df).collect()}
    assert flags == {1: (0, 0), 2: (1, 0)}


def test_result_types(spark):
    schema = kpis.kpi_report(_orders(spark, [("Delivered", 60)])).schema
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types == {
        "total_orders": "bigint",
        "delivered_orders": "bigint",
        "cancelled_orders": "bigint",
        "fulfillment_rate_pct": "decimal(5,2)",
        "cancellation_rate_pct": "decimal(5,2)",
        "avg_processing_time_mins": "decimal(18,2)",
    }


def test_grouped_kpis_sum_to_whole(spark, sf0001):
    from orderpulse.sources.tables import read_orders

    df = read_orders(spark, sf0001)
    whole = kpis.kpi_report(df).first()
    by_loc = kpis.kpis_by_location(df).agg({"total_orders": "sum", "delivered_orders": "sum"}).first()
    assert by_loc["sum(total_orders)"] == whole["total_orders"]
    assert by_loc["sum(delivered_orders)"] == whole["delivered_orders"]
