"""Tie rules of rankings and main-location picks, on small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderpulse.operators import breakdowns, couriers
from orderpulse.schema import ORDERS_SCHEMA

T0 = dt.datetime(2024, 2, 1, 9, 0, 0)


def _orders(spark, specs):
    """specs: (courier, location, status). Made-up rows for the test."""
    rows = [
        (i, T0 + dt.timedelta(minutes=i), None, Decimal("5.00"), loc, courier, status)
        for i, (courier, loc, status) in enumerate(specs, start=1)
    ]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def test_main_location_tie_goes_to_smallest_text(spark):
    df = _orders(spark, [("A", "b-town", "Delivered"), ("A", "a-town", "Failed"), ("A", "b-town", "Failed"), ("A", "a-town", "Delivered")])
    r = couriers.courier_location_coverage(df).first()
    assert (r["orders"], r["locations"], r["main_location"], r["main_location_orders"]) == (4, 2, "a-town", 2)


def test_top_couriers_keep_boundary_ties(spark):
    specs = [("A", "L", "Delivered")] * 3 + [("B", "L", "Delivered")] * 2 + [("C", "L", "Delivered")] * 2
    specs += [("D", "L", "Delivered")] * 1 + [("E", "L", "Failed")] * 5
    got = {(r["courier_id"], r["rank"]) for r in breakdowns.top_couriers_per_location(_orders(spark, specs), k=2).collect()}
    assert got == {("A", 1), ("B", 2), ("C", 2)}


def test_fulfillment_rank_shares_and_skips(spark):
    specs = [("A", "L", "Delivered")] * 2  # 100%
    specs += [("B", "L", "Delivered"), ("B", "L", "Failed")]  # 50%
    specs += [("C", "L", "Delivered")] * 2 + [("C", "L", "Cancelled")] * 2  # 50%, same exact ratio
    specs += [("D", "L", "Delivered"), ("D", "L", "Failed"), ("D", "L", "Failed")]  # 33.33%
    got = {r["courier_id"]: r["rank"] for r in breakdowns.courier_fulfillment_rank(_orders(spark, specs), min_orders=2).collect()}
    assert got == {"A": 1, "B": 2, "C": 2, "D": 4}
