"""KPI breakdowns: rollups, bands, hours, distributions and rankings.

Each breakdown is a keyed aggregation with partial (map-side) aggregation,
so the shuffle carries one partial row per key and task whatever the skew.
Windows only run over already-aggregated rows whose count is bounded by the
number of keys (couriers per location, distinct minutes per location).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions import exact_ratio, floor_div, percent, processing_minutes, status_is
from orderpulse.operators.kpis import kpi_aggregates, timed_condition
from orderpulse.schema import CANCELLED, DELIVERED

DEFAULT_VALUE_EDGES = (100, 250, 500, 1000, 5000)


def timed_minutes(df: DataFrame) -> DataFrame:
    """Delivered orders with a delivery time, with their processing minutes."""
    return df.where(timed_condition()).withColumn("processing_minutes", processing_minutes())


def kpis_rollup_location_courier(df: DataFrame) -> DataFrame:
    """KPIs per (location, courier), per location, and for everything.

    ``level`` is 0 for pairs, 1 for location subtotals (courier NULL) and 2
    for the grand total. One ``rollup`` pass: Spark expands each row into
    its three grouping sets before the partial aggregation.
    """
    agg = df.rollup("location", "courier_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(status_is(DELIVERED)).cast("bigint").alias("delivered_orders"),
        F.sum(status_is(CANCELLED)).cast("bigint").alias("cancelled_orders"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(
        level.alias("level"),
        "location",
        "courier_id",
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        percent("delivered_orders", "total_orders").alias("fulfillment_rate_pct"),
    )


def kpis_by_value_band(df: DataFrame, edges: Sequence[float] = DEFAULT_VALUE_EDGES) -> DataFrame:
    """Fulfillment and cancellation rates per order-value band.

    ``band`` is the number of edges at or below the order value, so values
    under the first edge (zero and negative ones included) fall in band 0.
    """
    edges = sorted(edges)
    band = sum((F.when(F.col("order_value") >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0)).cast("int")
    low = F.lit(None).cast("decimal(10,2)")
    for i, e in enumerate(edges, start=1):
        low = F.when(F.col("band") == i, F.lit(e).cast("decimal(10,2)")).otherwise(low)
    agg = df.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(status_is(DELIVERED)).cast("bigint").alias("delivered_orders"),
        F.sum(status_is(CANCELLED)).cast("bigint").alias("cancelled_orders"),
    )
    return agg.select(
        "band",
        low.alias("band_low"),
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        percent("delivered_orders", "total_orders").alias("fulfillment_rate_pct"),
        percent("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
    )


def processing_time_by_hour(df: DataFrame) -> DataFrame:
    """Volume and average processing time by hour of day of ordering."""
    agg = df.groupBy(F.hour("order_time").alias("hour_of_day")).agg(*kpi_aggregates())
    return agg.select(
        "hour_of_day",
        "total_orders",
        "timed_orders",
        exact_ratio("timed_minutes", "timed_orders", out="decimal(18,2)").alias("avg_processing_time_mins"),
    )


def hourly_order_profile(df: DataFrame) -> DataFrame:
    """Orders by hour of day (as stored, no zone conversion) and status."""
    return df.groupBy(F.hour("order_time").alias("hour_of_day"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def location_hourly_load(df: DataFrame) -> DataFrame:
    """Per location and hour of day: orders, distinct couriers, orders per courier.

    Shows where couriers are short at peak hours. The distinct count is exact;
    Spark computes it in two aggregation steps (per location, hour and courier
    first), so a hot location is pre-aggregated before its shuffle.
    """
    agg = df.groupBy("location", F.hour("order_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("courier_id").alias("couriers")
    )
    return agg.select(
        "location",
        "hour_of_day",
        "orders",
        "couriers",
        exact_ratio("orders", "couriers", out="decimal(18,2)").alias("orders_per_courier"),
    )


def order_value_by_status(df: DataFrame) -> DataFrame:
    """Count, exact total and mean order value per stored status."""
    agg = df.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_value").cast("decimal(20,2)").alias("total_value"),
    )
    return agg.select(
        "order_status",
        "orders",
        "total_value",
        exact_ratio("total_value", "orders", num_scale=2, out="decimal(16,2)").alias("avg_value"),
    )


def sla_breach_rate(df: DataFrame, limit_mins: int = 60) -> DataFrame:
    """Share of timed deliveries per location that took more than ``limit_mins``."""
    agg = timed_minutes(df).groupBy("location").agg(
        F.count(F.lit(1)).alias("timed_orders"),
        F.count(F.when(F.col("processing_minutes") > F.lit(limit_mins), F.lit(1))).alias("breached"),
    )
    return agg.select("location", "timed_orders", "breached", percent("breached", "timed_orders").alias("breach_rate_pct"))


def courier_sla_breach_rate(df: DataFrame, limit_mins: int = 60) -> DataFrame:
    """Per courier: timed deliveries, those over ``limit_mins``, the share, and a rank.

    ``rank`` orders couriers by breach rate, worst first (ties share a rank),
    over one row per courier.
    """
    agg = timed_minutes(df).groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("timed_orders"),
        F.count(F.when(F.col("processing_minutes") > F.lit(limit_mins), F.lit(1))).alias("breached"),
    )
    exact = (F.col("breached").cast("decimal(38,0)") * F.lit(10**18).cast("decimal(38,0)")) / F.col(
        "timed_orders"
    ).cast("decimal(20,0)")
    w = Window.orderBy(F.col("_exact").desc())
    return agg.withColumn("_exact", exact).select(
        "courier_id",
        "timed_orders",
        "breached",
        percent("breached", "timed_orders").alias("breach_rate_pct"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def processing_time_histogram(df: DataFrame, bucket_mins: int = 10) -> DataFrame:
    """Timed deliveries per bucket of processing minutes (rounded down)."""
    return (
        timed_minutes(df)
        .groupBy(floor_div("processing_minutes", bucket_mins).alias("bucket_start_mins"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def _minute_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per (key, processing minute) over timed deliveries.

    Distinct minute values per key are bounded by the range of durations,
    not by the row count, so windows over this table stay small.
    """
    return timed_minutes(df).groupBy(key, "processing_minutes").agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(df: DataFrame, key: str, quantiles: Sequence[int], prefix: str = "p") -> DataFrame:
    """Exact lower percentiles of processing minutes per ``key``.

    pQ is the smallest value v such that at least Q% of the key's values are
    at most v (100 * count(<= v) >= Q * n, in integers). Computed from the
    per-minute counts with a running sum, so no group's raw values are ever
    collected into one task.
    """
    counts = _minute_counts(df, key)
    w = Window.partitionBy(key).orderBy("processing_minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy(key)))
    aggs = [F.first("total").alias("timed_orders")]
    for q in quantiles:
        hit = F.col("cum") * F.lit(100) >= F.col("total") * F.lit(q)
        aggs.append(F.min(F.when(hit, F.col("processing_minutes"))).cast("bigint").alias(f"{prefix}{q}_mins"))
    return cum.groupBy(key).agg(*aggs)


def processing_time_percentiles(df: DataFrame) -> DataFrame:
    """Exact median, 90th and 95th percentile of processing minutes per location."""
    return exact_percentiles(df, "location", [50, 90, 95])


def courier_fulfillment_rank(df: DataFrame, min_orders: int = 50) -> DataFrame:
    """Couriers with at least ``min_orders`` orders ranked by fulfillment rate.

    Ranks compare exact ratios (a decimal quotient precise to 1e-24, far
    below the gap between two different ratios of realistic counts); ties
    share a rank and the next rank is skipped.
    """
    agg = (
        df.groupBy("courier_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum(status_is(DELIVERED)).cast("bigint").alias("delivered_orders"))
        .where(F.col("total_orders") >= F.lit(min_orders))
    )
    exact = (F.col("delivered_orders").cast("decimal(38,0)") * F.lit(10**18).cast("decimal(38,0)")) / F.col(
        "total_orders"
    ).cast("decimal(20,0)")
    # The window runs over one row per qualifying courier: bounded by the courier count.
    w = Window.orderBy(F.col("_exact").desc())
    return agg.withColumn("_exact", exact).select(
        "courier_id",
        "total_orders",
        "delivered_orders",
        percent("delivered_orders", "total_orders").alias("fulfillment_rate_pct"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def top_couriers_per_location(df: DataFrame, k: int = 3) -> DataFrame:
    """Per location, the couriers with the most delivered orders there.

    rank = 1 + the number of couriers at the location with strictly more;
    ties at the boundary are all kept.
    """
    pairs = (
        df.where(F.col("order_status") == F.lit(DELIVERED))
        .groupBy("location", "courier_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"))
    )
    w = Window.partitionBy("location").orderBy(F.col("delivered_orders").desc())
    return pairs.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= F.lit(k))


def delivered_without_time(df: DataFrame) -> DataFrame:
    """Delivered orders with no delivery time: fulfilled, but outside the average."""
    return df.where((F.col("order_status") == F.lit(DELIVERED)) & F.col("delivery_time").isNull()).select(
        "order_id", "order_time", "location", "courier_id"
    )
