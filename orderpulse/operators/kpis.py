"""Fulfillment KPIs: processing time, fulfillment rate, cancellation rate.

Definitions shared by every KPI in the package:

- An order is *delivered* / *cancelled* / *failed* when ``order_status``
  equals that name exactly, case included.
- *Processing minutes* are the whole minutes from ``order_time`` to
  ``delivery_time``, truncated toward zero; NULL without a delivery time.
- The average processing time is taken over delivered orders that have a
  delivery time ("timed" orders). A delivered order without one still counts
  as fulfilled; a cancelled order with one stays out of the average.
- Every stored row counts: rows breaking a check rule and rows identical
  apart from the id are neither dropped nor deduplicated.
- Rates and means are exact quotients rounded half away from zero to two
  decimals (see ``orderpulse.functions.ratios``).

All aggregates are single-pass ``groupBy``/``agg`` plans: Spark computes
partial aggregates per task and shuffles only one partial row per group and
task, so a hot group (one location holding a large share of the rows) costs
no more than any other.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions import exact_ratio, percent, processing_minutes, status_is
from orderpulse.schema import CANCELLED, DELIVERED, FAILED

KPI_COLUMNS = [
    "total_orders",
    "delivered_orders",
    "cancelled_orders",
    "failed_orders",
    "fulfillment_rate_pct",
    "cancellation_rate_pct",
    "avg_processing_time_mins",
]


def with_processing_minutes(df: DataFrame) -> DataFrame:
    """Add ``processing_minutes`` (bigint, NULL without a delivery time)."""
    return df.withColumn("processing_minutes", processing_minutes())


def processing_minutes_table(df: DataFrame) -> DataFrame:
    """order_id, order_status and processing minutes of every stored order.

    Status plays no part: a cancelled order with a delivery time gets a value.
    """
    return df.select("order_id", "order_status", processing_minutes().alias("processing_minutes"))


def with_status_flags(df: DataFrame) -> DataFrame:
    """Add ``is_delivered`` and ``is_cancelled`` as 1/0 integers, never NULL."""
    return df.withColumn("is_delivered", status_is(DELIVERED)).withColumn("is_cancelled", status_is(CANCELLED))


def status_flags_table(df: DataFrame) -> DataFrame:
    """order_id with its two outcome indicators."""
    return df.select(
        "order_id",
        status_is(DELIVERED).alias("is_delivered"),
        status_is(CANCELLED).alias("is_cancelled"),
    )


def filter_by_status(df: DataFrame, status: str = "Failed") -> DataFrame:
    """Orders whose status equals ``status`` exactly.

    A plain equality on the stored column, so Parquet scans push it down and
    a status-partitioned copy prunes the other statuses' folders.
    """
    return df.where(F.col("order_status") == F.lit(status))


def timed_condition() -> Column:
    """Delivered orders that have a delivery time: the ones the average uses."""
    return (F.col("order_status") == F.lit(DELIVERED)) & F.col("delivery_time").isNotNull()


def kpi_aggregates() -> list[Column]:
    """Counts and sums from which every KPI is derived."""
    timed = timed_condition()
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(status_is(DELIVERED)).cast("bigint").alias("delivered_orders"),
        F.sum(status_is(CANCELLED)).cast("bigint").alias("cancelled_orders"),
        F.sum(status_is(FAILED)).cast("bigint").alias("failed_orders"),
        F.count(F.when(timed, F.lit(1))).alias("timed_orders"),
        F.sum(F.when(timed, processing_minutes())).cast("bigint").alias("timed_minutes"),
    ]


def kpi_values() -> list[Column]:
    """The three KPIs computed from the columns of ``kpi_aggregates``."""
    return [
        percent("delivered_orders", "total_orders").alias("fulfillment_rate_pct"),
        percent("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        exact_ratio("timed_minutes", "timed_orders", out="decimal(18,2)").alias("avg_processing_time_mins"),
    ]


def kpis_by(df: DataFrame, keys: Iterable[Column | str]) -> DataFrame:
    """The three KPIs and the status counts per group of ``keys``."""
    keys = list(keys)
    grouped = df.groupBy(*keys).agg(*kpi_aggregates())
    names = [k if isinstance(k, str) else grouped.columns[i] for i, k in enumerate(keys)]
    return grouped.select(*names, *KPI_COLUMNS[:4], *kpi_values())


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of stored rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows_inserted"))


def status_counts(df: DataFrame) -> DataFrame:
    """One row: all orders, delivered orders and cancelled orders.

    On an empty table the two conditional counts are NULL, as a SUM over no
    rows is.
    """
    return df.agg(*kpi_aggregates()).select("total_orders", "delivered_orders", "cancelled_orders")


def avg_processing_time(df: DataFrame) -> DataFrame:
    """KPI 1: mean processing minutes over delivered orders with a delivery time."""
    return df.agg(*kpi_aggregates()).select(
        exact_ratio("timed_minutes", "timed_orders", out="decimal(18,2)").alias("avg_processing_time_mins")
    )


def fulfillment_rate(df: DataFrame) -> DataFrame:
    """KPI 2: delivered orders as a percentage of all orders."""
    return df.agg(*kpi_aggregates()).select(
        "total_orders",
        "delivered_orders",
        percent("delivered_orders", "total_orders").alias("fulfillment_rate_pct"),
    )


def cancellation_rate(df: DataFrame) -> DataFrame:
    """KPI 3: cancelled orders as a percentage of all orders."""
    return df.agg(*kpi_aggregates()).select(
        "total_orders",
        "cancelled_orders",
        percent("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
    )


def kpi_report(df: DataFrame) -> DataFrame:
    """The dashboard row: counts and all three KPIs in one pass over the table."""
    return df.agg(*kpi_aggregates()).select(
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        percent("delivered_orders", "total_orders").alias("fulfillment_rate_pct"),
        percent("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        exact_ratio("timed_minutes", "timed_orders", out="decimal(18,2)").alias("avg_processing_time_mins"),
    )


def in_time_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Orders placed at or after ``start`` and before ``end`` (wall-clock times)."""
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    return df.where((F.col("order_time") >= s) & (F.col("order_time") < e))


def order_date() -> Column:
    """Calendar date of the order time (times carry no zone)."""
    return F.to_date(F.col("order_time"))


def week_start() -> Column:
    """The Monday on or before the order date."""
    d = order_date()
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def order_month() -> Column:
    """First day of the month of the order time."""
    return F.trunc(order_date(), "MM")


def kpis_by_location(df: DataFrame) -> DataFrame:
    """KPIs per exact location text (case, accents and spaces distinguish)."""
    return kpis_by(df, ["location"])


def kpis_by_courier(df: DataFrame) -> DataFrame:
    """KPIs per exact courier code."""
    return kpis_by(df, ["courier_id"])


def kpis_by_day(df: DataFrame) -> DataFrame:
    """KPIs per calendar day of ordering; a late-entered order counts on its order date."""
    return kpis_by(df, [order_date().alias("order_date")])


def kpis_by_week(df: DataFrame) -> DataFrame:
    """KPIs per Monday-to-Sunday week of ordering."""
    return kpis_by(df, [week_start().alias("week_start")])


def kpis_by_month(df: DataFrame) -> DataFrame:
    """KPIs per month of ordering."""
    return kpis_by(df, [order_month().alias("order_month")])
