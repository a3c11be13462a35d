"""Courier-level views: workload, coverage and runs of missed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.times import elapsed
from orderpulse.functions import status_is
from orderpulse.operators.kpis import order_date
from orderpulse.operators.ordered import SEGMENT, range_segments
from orderpulse.schema import DELIVERED


def courier_daily_workload(df: DataFrame) -> DataFrame:
    """Orders handled and delivered per courier and order date.

    ``busiest_hour_orders`` is the most orders the courier had that day
    within one clock hour. Two keyed aggregations, both partially
    aggregated before their shuffle.
    """
    hourly = df.groupBy("courier_id", order_date().alias("order_date"), F.hour("order_time").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(status_is(DELIVERED)).alias("_d")
    )
    return hourly.groupBy("courier_id", "order_date").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.sum("_d").cast("bigint").alias("delivered_orders"),
        F.max("_n").cast("bigint").alias("busiest_hour_orders"),
    )


def courier_location_coverage(df: DataFrame) -> DataFrame:
    """Per courier: orders, distinct locations, and the location it serves most.

    Ties for the main location go to the smallest text (code-point order).
    The per-pair table is reduced with ``min_by`` on (-count, location), so
    no window or sort over a courier's orders is needed.
    """
    pairs = df.groupBy("courier_id", "location").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("courier_id").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.count("location").cast("bigint").alias("locations"),
        F.min_by("location", F.struct((-F.col("_n")).alias("k"), F.col("location").alias("l"))).alias("main_location"),
        F.max("_n").cast("bigint").alias("main_location_orders"),
    )


def courier_longest_miss_streak(df: DataFrame, num_segments: int | None = None) -> DataFrame:
    """Per courier, the longest run of consecutive orders not delivered.

    Orders of a courier are taken in (order_time, order_id) order; a miss is
    any status other than exactly Delivered. ``streak_start_order_id`` opens
    the earliest longest run (NULL when there is no miss).

    The rows are range-partitioned on (courier, time, id) into balanced
    segments, so a courier holding a large share of all orders is spread
    over many tasks; runs are found inside each (courier, segment) piece
    with windows. A run cut by a segment border continues in the next piece:
    such border runs get a chain key (the count of pieces with a delivery up
    to theirs) and are summed per chain. Everything stays in keyed
    aggregations; the only per-courier window runs over its pieces, at most
    one per segment.
    """
    base = df.select(
        "courier_id", "order_time", "order_id", F.coalesce(F.col("order_status") != F.lit(DELIVERED), F.lit(True)).alias("_miss")
    )
    seg = range_segments(base, ["courier_id", "order_time", "order_id"], num_segments)
    piece = Window.partitionBy("courier_id", SEGMENT).orderBy("order_time", "order_id")
    upto = piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = seg.select(
        "courier_id",
        SEGMENT,
        "order_id",
        "_miss",
        F.row_number().over(piece).alias("_pos"),
        F.sum(F.when(F.col("_miss"), 0).otherwise(1)).over(upto).alias("_hits_before"),
    )
    sizes = rows.groupBy("courier_id", SEGMENT).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("_miss"), 0).otherwise(1)).alias("hits")
    )
    # Chain number of each piece: pieces with a delivery up to and including it.
    chain_w = Window.partitionBy("courier_id").orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.withColumn("_grp", F.sum(F.when(F.col("hits") > 0, 1).otherwise(0)).over(chain_w))
    runs = (
        rows.where("_miss")
        .groupBy("courier_id", SEGMENT, "_hits_before")
        .agg(
            F.count(F.lit(1)).alias("len"),
            F.min("_pos").alias("start_pos"),
            F.max("_pos").alias("end_pos"),
            F.min_by("order_id", "_pos").alias("start_id"),
        )
        .join(sizes, ["courier_id", SEGMENT])
    )
    all_miss = F.col("hits") == 0
    is_prefix = F.col("start_pos") == 1
    is_suffix = F.col("end_pos") == F.col("n")
    chain = (
        F.when(all_miss, F.col("_grp"))
        .when(is_prefix, F.col("_grp") - 1)
        .when(is_suffix, F.col("_grp"))
    )
    runs = runs.withColumn("_chain", chain).withColumn("_at", F.struct(F.col(SEGMENT).alias("s"), F.col("start_pos").alias("p")))
    inner = runs.where(F.col("_chain").isNull()).select("courier_id", "len", "_at", "start_id")
    chained = (
        runs.where(F.col("_chain").isNotNull())
        .groupBy("courier_id", "_chain")
        .agg(F.sum("len").alias("len"), F.min("_at").alias("_at"), F.min_by("start_id", "_at").alias("start_id"))
        .select("courier_id", "len", "_at", "start_id")
    )
    candidates = inner.unionByName(chained)
    # Longest run; on a tie the earliest start (smallest segment, then position).
    rank_key = F.struct(
        F.col("len").alias("len"), (-F.col("_at.s")).alias("s"), (-F.col("_at.p")).alias("p"), F.col("start_id").alias("id")
    )
    best = candidates.groupBy("courier_id").agg(F.max(rank_key).alias("_best"))
    totals = sizes.groupBy("courier_id").agg(F.sum("n").cast("bigint").alias("orders"))
    return totals.join(best, "courier_id", "left").select(
        "courier_id",
        "orders",
        F.coalesce(F.col("_best.len"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("_best.id").cast("bigint").alias("streak_start_order_id"),
    )


def courier_shift_gaps(df: DataFrame, num_segments: int | None = None) -> DataFrame:
    """Per courier and order date: orders, first and last order time, longest idle gap.

    ``longest_gap_minutes`` is the most whole minutes between two consecutive
    orders of the courier on that day, in (order_time, order_id) order; NULL
    with a single order. Rows are range-partitioned on (courier, time, id)
    so a busy courier spreads over several segments; the gap that crosses a
    segment border is recovered from one summary row per (courier, segment).
    """
    base = df.select("courier_id", "order_time", "order_id")
    seg = range_segments(base, ["courier_id", "order_time", "order_id"], num_segments)
    piece = Window.partitionBy("courier_id", SEGMENT).orderBy("order_time", "order_id")
    rows = seg.withColumn("_prev", F.lag("order_time").over(piece))
    # Last order time of the courier's previous piece, for each piece's first row.
    ends = seg.groupBy("courier_id", SEGMENT).agg(F.max_by("order_time", F.struct("order_time", "order_id")).alias("_last"))
    before = Window.partitionBy("courier_id").orderBy(SEGMENT)
    carried = ends.select("courier_id", SEGMENT, F.lag("_last").over(before).alias("_carry"))
    rows = rows.join(carried, ["courier_id", SEGMENT]).withColumn("_prev", F.coalesce("_prev", "_carry"))
    day = F.to_date("order_time")
    same_day = F.to_date("_prev") == day
    gap = F.when(same_day, elapsed("_prev", "order_time"))
    return rows.groupBy("courier_id", day.alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
        F.max(gap).alias("longest_gap_minutes"),
    )
