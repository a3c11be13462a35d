"""Scans along a global order without funnelling the data through one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` (a global
``row_number`` or running maximum) runs in a single task. Here the rows are
instead range-partitioned on the ordering columns into balanced, contiguous
segments; each segment is scanned in parallel and a small per-segment
summary (one row per segment) carries the state across segment borders.

Range bounds come from sampling, so two evaluations of the same plan may cut
different segments. The segmented rows are therefore checkpointed to the
shared checkpoint folder before any per-segment numbering: the segment of a
row is then fixed, and a lost executor re-reads the checkpoint instead of
re-sampling.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.times import elapsed
from orderpulse.sources.scratch import ensure_checkpoint_dir

SEGMENT = "_segment"


def _default_segments(df: DataFrame) -> int:
    """The session's shuffle width, or the cluster's parallelism if larger."""
    spark = df.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        parallelism = spark.sparkContext.defaultParallelism
    except Exception:
        parallelism = 1  # no local SparkContext (Spark Connect): the shuffle width decides
    return max(1, width, parallelism)


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Number of tasks for a keyed step over ``df``: the session's shuffle width, or more for big inputs.

    The memory of a task that sorts or groups its rows then stays the same however many rows there are.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, width, math.ceil(df.count() / rows_per_task))


def range_segments(df: DataFrame, order_cols: Sequence[str | Column], num_segments: int | None = None) -> DataFrame:
    """``df`` plus ``_segment``: contiguous, balanced ranges of ``order_cols``.

    Segment i holds only keys at or below those of segment i + 1. The result
    is reliably checkpointed, so the assignment never changes afterwards.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = num_segments or _default_segments(df)
    ranged = df.repartitionByRange(n, *order_cols).withColumn(SEGMENT, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _segment_offsets(segmented: DataFrame, value: Column, how: str) -> DataFrame:
    """Per segment, an aggregate of ``value`` over all earlier segments.

    One row per segment, so the result is bounded by the segment count and
    safe to broadcast.
    """
    per_seg = segmented.groupBy(SEGMENT).agg(
        (F.count(F.lit(1)) if how == "count" else F.max(value)).alias("_v")
    )
    earlier = Window.orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    agg = F.sum("_v") if how == "count" else F.max("_v")
    return per_seg.select(SEGMENT, agg.over(earlier).alias("_before"))


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str = "row_number",
    start: int | Column = 1,
    num_segments: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` with no gap, in ``order_cols`` order.

    ``order_cols`` must order the rows totally (no two rows equal on all of
    them), which makes the numbering independent of how the input is split.
    The rows are shuffled once, into sorted ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(num_segments or _default_segments(df), *order_cols).sortWithinPartitions(*order_cols)
    # The generated id holds the partition in its upper bits and the row's
    # position there, from 0, in the lower 33; sorted ranges need no window.
    placed = ranged.withColumn("_place", F.monotonically_increasing_id())
    seg = (
        placed.select("*", F.shiftright("_place", 33).cast("int").alias(SEGMENT))
        .withColumn("_place", F.col("_place").bitwiseAND((1 << 33) - 1))
        .checkpoint(eager=True)
    )
    offsets = _segment_offsets(seg, F.lit(1), "count")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        seg.join(F.broadcast(offsets), SEGMENT)
        .withColumn(name, (F.col("_place") + F.coalesce(F.col("_before"), F.lit(0)) + start_col).cast("bigint"))
        .drop(SEGMENT, "_before", "_place")
    )


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, name: str, num_segments: int | None = None
) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among rows earlier in ``order_col`` order.

    NULL for the first row. ``order_col`` must be unique.
    """
    seg = range_segments(df, [order_col], num_segments)
    offsets = _segment_offsets(seg, F.col(value_col), "max")
    w = Window.partitionBy(SEGMENT).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        seg.join(F.broadcast(offsets), SEGMENT)
        .withColumn(name, F.greatest(F.max(value_col).over(w), F.col("_before")))
        .drop(SEGMENT, "_before")
    )


def late_entered_orders(df: DataFrame, num_segments: int | None = None) -> DataFrame:
    """Orders keyed in after an order placed later.

    A row is late-entered when some row with a smaller ``order_id`` has a
    strictly later ``order_time``. ``lateness_minutes`` are the whole minutes
    from its order time to the latest order time among the smaller ids.
    """
    base = df.select("order_id", "order_time")
    scanned = running_max_before(base, "order_id", "order_time", "_latest_before", num_segments)
    return scanned.where(F.col("_latest_before") > F.col("order_time")).select(
        "order_id",
        "order_time",
        elapsed("order_time", "_latest_before").alias("lateness_minutes"),
    )
