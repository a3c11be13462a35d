"""Approximate answers in one pass, with stated error bounds.

Each operator uses a mergeable sketch aggregate: tasks build a sketch of
their rows, the shuffle carries only sketches, and the final merge is as
cheap for a hot key as for any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.breakdowns import timed_minutes
from orderpulse.schema import CANCELLED, DELIVERED


def approx_distinct_couriers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per location: exact orders and a HyperLogLog++ estimate of its couriers.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 puts a
    5% error five deviations away.
    """
    return df.groupBy("location").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("courier_id", rsd=rsd).cast("double").alias("couriers_est"),
    )


def approx_processing_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile minutes per location.

    ``percentile_approx`` returns values from the data whose rank is within
    ``n / accuracy`` of the requested rank (1e-4 relative by default).
    """
    agg = timed_minutes(df).groupBy("location").agg(
        F.count(F.lit(1)).alias("timed_orders"),
        F.percentile_approx("processing_minutes", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "location",
        "timed_orders",
        F.col("_q")[0].cast("bigint").alias("p50_mins"),
        F.col("_q")[1].cast("bigint").alias("p90_mins"),
        F.col("_q")[2].cast("bigint").alias("p99_mins"),
    )


def approx_top_couriers(df: DataFrame, k: int = 20, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` couriers with the most orders, from a frequent-items sketch.

    One pass; the count error is at most about N / (0.75 * max_items_tracked)
    for N rows, well inside 0.1% of N with the default.
    """
    top = df.select(F.expr(f"approx_top_k(courier_id, {int(k)}, {int(max_items_tracked)})").alias("_top"))
    return top.select(F.inline("_top")).select(
        F.col("item").alias("courier_id"), F.col("count").cast("bigint").alias("orders_est")
    )


def sampled_kpis(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Order count and both rates estimated from a Bernoulli sample of rows."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.count(F.when(F.col("order_status") == F.lit(DELIVERED), F.lit(1))).alias("_d"),
        F.count(F.when(F.col("order_status") == F.lit(CANCELLED), F.lit(1))).alias("_c"),
    )
    return agg.select(
        "sampled_rows",
        (F.col("sampled_rows") / F.lit(fraction)).cast("double").alias("total_orders_est"),
        F.try_divide(F.lit(100.0) * F.col("_d"), F.col("sampled_rows")).alias("fulfillment_rate_pct_est"),
        F.try_divide(F.lit(100.0) * F.col("_c"), F.col("sampled_rows")).alias("cancellation_rate_pct_est"),
    )


#: Size of a stored sketch. It keeps all values up to about so many, and is off by well under 1% of the ranks beyond.
KLL_SIZE = 1000


def daily_processing_sketches(df: DataFrame) -> DataFrame:
    """Per order date and location: timed_orders and a KLL sketch of their processing minutes.

    A sketch has a bounded size however many orders it covers, and sketches of
    any days merge into one for all of them.
    """
    timed = timed_minutes(df).groupBy(F.to_date("order_time").alias("order_date"), "location")
    return timed.agg(
        F.count(F.lit(1)).alias("timed_orders"), F.kll_sketch_agg_bigint("processing_minutes", KLL_SIZE).alias("sketch")
    )


def processing_quantiles_for_period(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Median, 90th and 99th percentile minutes per location for the dates from start to before end.

    ``daily`` comes from ``daily_processing_sketches``; the orders are not read.
    """
    day = F.col("order_date")
    merged = (
        daily.where((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date")))
        .groupBy("location")
        .agg(F.sum("timed_orders").alias("timed_orders"), F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"))
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q / 100)).alias(f"p{q}_mins") for q in (50, 90, 99)]
    return merged.select("location", "timed_orders", *quantiles)
