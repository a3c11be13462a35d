"""Forecasts against the mean of the last days, and on made-up weeks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderpulse.operators.forecast import forecast_location_orders
from orderpulse.sources.tables import read_orders


def squared_error(orders, forecast, start: date) -> tuple[float, float]:
    """Sums over all forecast rows: of the forecast, and of each location's mean over the 28 days before."""
    day = F.to_date("order_time")
    actual = orders.groupBy("location", day.alias("order_date")).agg(F.count("*").alias("n"))
    recent = orders.where((day < F.lit(start)) & (day >= F.lit(start - timedelta(days=28))))
    means = recent.groupBy("location").agg((F.count("*") / 28).alias("mean"))
    rows = forecast.join(actual, ["location", "order_date"], "left").join(means, "location", "left").fillna(0, ["n", "mean"])
    return tuple(rows.agg(*[F.sum((F.col(c) - F.col("n")) ** 2) for c in ("expected_orders", "mean")]).first())


@pytest.mark.parametrize("start", ["2024-12-01", "2024-06-10", "2023-03-01"])
def test_beats_the_recent_mean(spark, sf001, start):
    orders, first = read_orders(spark, sf001), date.fromisoformat(start)
    forecast = forecast_location_orders(orders, start).cache()
    model, baseline = squared_error(orders, forecast, first)
    assert model <= baseline
    places = orders.where(F.to_date("order_time") < F.lit(first)).select("location").distinct().count()
    assert forecast.count() == forecast.select("location", "order_date").distinct().count() == 28 * places
    assert forecast.where("expected_orders < 0 OR expected_orders IS NULL").isEmpty()


def test_later_orders_do_not_matter(spark, sf0001):
    orders = read_orders(spark, sf0001)
    past = orders.where("order_time < '2024-12-01 00:00:00'")
    assert sorted(forecast_location_orders(orders).collect()) == sorted(forecast_location_orders(past).collect())


def made_up(spark, days: int):
    """Ten orders on each working day and none at weekends, up to 2024-09-01."""
    end = date(2024, 9, 1)
    open_days = [end - timedelta(days=i) for i in range(1, days + 1) if (end - timedelta(days=i)).weekday() < 5]
    rows = [("a", datetime(d.year, d.month, d.day, 9)) for d in open_days for _ in range(10)]
    return spark.createDataFrame(rows, "location string, order_time timestamp_ntz")


def test_weekdays_have_their_own_level(spark):
    rows = forecast_location_orders(made_up(spark, 200), "2024-09-01", 7).collect()
    assert [round(r.expected_orders) for r in sorted(rows, key=lambda r: r.order_date)] == [0, 10, 10, 10, 10, 10, 0]


def test_short_or_no_history(spark):
    assert [r.expected_orders for r in forecast_location_orders(made_up(spark, 2), "2024-09-01", 1).collect()] != []
    assert forecast_location_orders(made_up(spark, 2), "2020-01-01").collect() == []
