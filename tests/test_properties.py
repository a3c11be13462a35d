"""Results do not depend on session time zone, shuffle width or input order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import batches, breakdowns, kpis, ordered
from orderpulse.sources.tables import read_feed, read_orders

JOBS = {
    "kpi_report": lambda o, f: kpis.kpi_report(o),
    "kpis_by_day": lambda o, f: kpis.kpis_by_day(o),
    "kpis_by_week": lambda o, f: kpis.kpis_by_week(o),
    "hourly_order_profile": lambda o, f: breakdowns.hourly_order_profile(o),
    "processing_time_percentiles": lambda o, f: breakdowns.processing_time_percentiles(o),
    "late_entered_orders": lambda o, f: ordered.late_entered_orders(o),
    "validate_feed_batches": lambda o, f: batches.validate_feed_batches(f),
    "assign_order_ids": lambda o, f: batches.assign_order_ids(f),
}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def baseline(spark, sf0001):
    o, f = read_orders(spark, sf0001), read_feed(spark, sf0001)
    return {name: _rows(job(o, f)) for name, job in JOBS.items()}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_independent_of_session_time_zone(spark, sf0001, baseline, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        o, f = read_orders(spark, sf0001), read_feed(spark, sf0001)
        for name, job in JOBS.items():
            assert _rows(job(o, f)) == baseline[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_independent_of_shuffle_width_and_input_order(spark, sf0001, baseline):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        o = read_orders(spark, sf0001).orderBy(F.rand(7)).repartition(5)
        f = read_feed(spark, sf0001).orderBy(F.rand(11)).repartition(4)
        for name, job in JOBS.items():
            assert _rows(job(o, f)) == baseline[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_rates_stay_within_bounds(spark, sf0001):
    for r in kpis.kpis_by_location(read_orders(spark, sf0001)).collect():
        assert 0 <= r["fulfillment_rate_pct"] <= 100 and 0 <= r["cancellation_rate_pct"] <= 100
        assert r["delivered_orders"] + r["cancelled_orders"] + r["failed_orders"] <= r["total_orders"]
