"""Calendar time series of the fulfillment KPIs.

Orders are first reduced to one row per day or month with a keyed
aggregation; the windows then run over that calendar, whose length is set
by the time span covered, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions import percent, status_is
from orderpulse.operators.kpis import order_date, order_month
from orderpulse.schema import CANCELLED, DELIVERED


def daily_counts(df: DataFrame) -> DataFrame:
    """Orders and delivered orders per order date (dates with orders only)."""
    return df.groupBy(order_date().alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(status_is(DELIVERED)).cast("bigint").alias("delivered"),
    )


def _day_number(c) -> F.Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def rolling_7day_kpis(df: DataFrame, days: int = 7) -> DataFrame:
    """Fulfillment over a trailing window of ``days`` calendar days, for every date.

    Every calendar date from the first to the last order date appears, days
    without orders included; a window with no orders has a NULL rate.
    """
    daily = daily_counts(df)
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = calendar.join(daily, "order_date", "left").withColumn("_day", _day_number(F.col("order_date")))
    w = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    windowed = filled.select(
        "order_date",
        F.coalesce(F.sum("orders").over(w), F.lit(0)).cast("bigint").alias("window_orders"),
        F.coalesce(F.sum("delivered").over(w), F.lit(0)).cast("bigint").alias("window_delivered"),
    )
    return windowed.withColumn("fulfillment_rate_pct", percent("window_delivered", "window_orders"))


def kpi_anomaly_days(df: DataFrame, lookback_days: int = 28, min_baseline_days: int = 7, z: float = 3.0) -> DataFrame:
    """Days whose fulfillment ratio departs from the previous ``lookback_days``.

    The baseline of date d is the daily ratios of dates with orders among
    d - lookback_days .. d - 1. Days with at least ``min_baseline_days``
    baseline dates are reported; a day is an anomaly when its ratio is more
    than ``z`` population standard deviations from the baseline mean. Where all
    baseline ratios are equal, that ratio is the mean and the deviation is 0.
    """
    daily = daily_counts(df).withColumn("ratio", F.col("delivered") / F.col("orders")).withColumn(
        "_day", _day_number(F.col("order_date"))
    )
    w = Window.orderBy("_day").rangeBetween(-lookback_days, -1)
    lowest = F.min("ratio").over(w)
    flat = lowest == F.max("ratio").over(w)
    with_base = daily.select(
        "order_date",
        "ratio",
        F.count("ratio").over(w).alias("_n"),
        F.when(flat, lowest).otherwise(F.avg("ratio").over(w)).alias("baseline_mean"),
        F.when(flat, 0.0).otherwise(F.stddev_pop("ratio").over(w)).alias("baseline_sd"),
    ).where(F.col("_n") >= F.lit(min_baseline_days))
    return with_base.select(
        "order_date",
        "ratio",
        "baseline_mean",
        "baseline_sd",
        (F.abs(F.col("ratio") - F.col("baseline_mean")) > F.lit(z) * F.col("baseline_sd")).alias("is_anomaly"),
    )


def month_over_month_kpis(df: DataFrame) -> DataFrame:
    """Monthly rates with the change from the previous calendar month.

    The change is NULL when the month before has no orders; it compares the
    rounded rates, as a dashboard reader would.
    """
    monthly = df.groupBy(order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(status_is(DELIVERED)).cast("bigint").alias("delivered"),
        F.sum(status_is(CANCELLED)).cast("bigint").alias("cancelled"),
    )
    rates = monthly.select(
        "order_month",
        percent("delivered", "total").alias("fulfillment_rate_pct"),
        percent("cancelled", "total").alias("cancellation_rate_pct"),
    )
    prev = rates.select(
        F.add_months("order_month", 1).alias("order_month"),
        F.col("fulfillment_rate_pct").alias("_prev_f"),
        F.col("cancellation_rate_pct").alias("_prev_c"),
    )
    return rates.join(prev, "order_month", "left").select(
        "order_month",
        "fulfillment_rate_pct",
        "cancellation_rate_pct",
        (F.col("fulfillment_rate_pct") - F.col("_prev_f")).cast("decimal(6,2)").alias("fulfillment_change"),
        (F.col("cancellation_rate_pct") - F.col("_prev_c")).cast("decimal(6,2)").alias("cancellation_change"),
    )
