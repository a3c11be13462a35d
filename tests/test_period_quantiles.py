"""Percentiles from merged daily sketches against the sorted values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderpulse.functions.times import processing_minutes
from orderpulse.operators import sketches
from orderpulse.plans import layout_jobs
from orderpulse.sources.tables import read_orders


@pytest.mark.parametrize("start,end", [("2024-03-01", "2024-04-01"), ("2024-03-05", "2024-03-06"), ("2023-01-01", "2025-01-01")])
def test_rank_error_of_any_period(spark, sf001, start, end):
    timed = read_orders(spark, sf001).where("order_status = 'Delivered' AND delivery_time IS NOT NULL")
    day = F.to_date("order_time")
    timed = timed.where((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date")))
    values = defaultdict(list)
    for location, minutes in timed.select("location", processing_minutes()).collect():
        values[location].append(minutes)
    rows = layout_jobs.processing_quantiles_for_period(spark, sf001, start, end).collect()
    assert {r.location: r.timed_orders for r in rows} == {k: len(v) for k, v in values.items()}
    for row in rows:
        found = sorted(values[row.location])
        for share, value in ((0.5, row.p50_mins), (0.9, row.p90_mins), (0.99, row.p99_mins)):
            first, last = bisect_left(found, value), bisect_right(found, value)
            assert first < last, "a percentile must be one of the values"
            assert first - 0.01 * len(found) <= share * len(found) <= last + 0.01 * len(found)


def test_sketches_stay_small(spark):
    orders = spark.range(300_000).select(
        F.lit("a").alias("location"),
        F.lit("Delivered").alias("order_status"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("order_time"),
        F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).alias("delivery_time"),
    )
    daily = sketches.daily_processing_sketches(orders)
    assert daily.select(F.octet_length("sketch")).first()[0] < 40_000
    row = sketches.processing_quantiles_for_period(daily, "2024-01-01", "2024-01-02").first()
    assert abs(row.p50_mins - 150_000) <= 3_000 and abs(row.p99_mins - 297_000) <= 3_000
