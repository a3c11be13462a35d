"""Data layouts that make selective reads cheap.

A B-tree index on a column gives a database a cheap selective read; the
Parquet equivalent is a copy of the table organised so that a filter on
that column skips data:

- status and month: ``partitionBy`` folders, pruned from the plan
  (``PartitionFilters``) before any file is opened;
- location and courier: range-clustered files sorted on the column, whose
  row-group min/max statistics let the reader skip everything else
  (``PushedFilters``);
- location and time together: files along a Z-order curve, so that each covers
  a few locations and a short time, and a filter on either skips most files.
  Order ids and courier codes lie scattered there; Bloom filters tell which row
  groups cannot hold one.

Range clustering on (column, order_id) splits a hot value over several
files instead of one oversized file, and ``maxRecordsPerFile`` bounds every
file. Each layout returns the copy read back, seven columns in declared
order (plus ``order_month`` for the month layout).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.operators.kpis import order_month
from orderpulse.operators.ordered import task_count
from orderpulse.schema import ORDER_COLUMNS

DEFAULT_MAX_RECORDS_PER_FILE = 2_000_000


def _write(
    df: DataFrame, path: str, max_records_per_file: int, partition_by: str | None = None, options: dict[str, str] | None = None
) -> None:
    w = df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def read_layout(spark: SparkSession, path: str, with_month: bool = False) -> DataFrame:
    """Read a layout copy back with the declared column order."""
    cols = ORDER_COLUMNS + (["order_month"] if with_month else [])
    return spark.read.parquet(path).select(*cols)


def layout_by_status(df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Copy partitioned into one folder per status.

    No shuffle by status: every task writes its own share of each status
    folder, so the dominant status does not land in one task.
    """
    _write(df.select(*ORDER_COLUMNS), path, max_records_per_file, partition_by="order_status")
    return read_layout(df.sparkSession, path)


def _clustered(df: DataFrame, column: str, path: str, max_records_per_file: int) -> DataFrame:
    n = task_count(df, max_records_per_file)
    clustered = (
        df.select(*ORDER_COLUMNS).repartitionByRange(n, column, "order_id").sortWithinPartitions(column, "order_id")
    )
    _write(clustered, path, max_records_per_file)
    return read_layout(df.sparkSession, path)


def layout_by_location(df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Copy clustered by exact location text (a hot location spans several files)."""
    return _clustered(df, "location", path, max_records_per_file)


def layout_by_courier(df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Copy clustered by exact courier code."""
    return _clustered(df, "courier_id", path, max_records_per_file)


def layout_by_order_time(df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Copy partitioned by month of order time, files sorted by order time.

    Range partitioning on order_time keeps each month's rows in a few
    contiguous files, so a range read prunes other months' folders and the
    row groups of its border months outside the range.
    """
    n = task_count(df, max_records_per_file)
    staged = (
        df.select(*ORDER_COLUMNS)
        .withColumn("order_month", order_month())
        .repartitionByRange(n, "order_time", "order_id")
        .sortWithinPartitions("order_time", "order_id")
    )
    _write(staged, path, max_records_per_file, partition_by="order_month")
    return read_layout(df.sparkSession, path, with_month=True)


def read_status_slice(spark: SparkSession, path: str, status: str = "Failed") -> DataFrame:
    """Orders with one status from the status layout: only its folder is read."""
    return read_layout(spark, path).where(F.col("order_status") == F.lit(status))


def read_location_slice(spark: SparkSession, path: str, location: str = "Quellmarsh Central") -> DataFrame:
    """Orders of one exact location text from the location layout."""
    return read_layout(spark, path).where(F.col("location") == F.lit(location))


def read_courier_slice(spark: SparkSession, path: str, courier_id: str = "CR-00004") -> DataFrame:
    """Orders of one exact courier code from the courier layout."""
    return read_layout(spark, path).where(F.col("courier_id") == F.lit(courier_id))


def month_bounds(start: str, end: str):
    """Months overlapped by [start, end) as (first month, last month) date columns."""
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    last_instant = F.timestamp_add("MICROSECOND", F.lit(-1), e)
    return F.trunc(F.to_date(s), "MM"), F.trunc(F.to_date(last_instant), "MM")


def read_time_range(
    spark: SparkSession, path: str, start: str = "2024-03-01 00:00:00", end: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """Orders placed in [start, end) from the month layout.

    The filter on ``order_month`` prunes the other months' folders; the one
    on ``order_time`` selects the exact range within the border months.
    """
    lo, hi = month_bounds(start, end)
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    months = spark.read.parquet(path)
    return months.where(
        (F.col("order_month") >= lo) & (F.col("order_month") <= hi) & (F.col("order_time") >= s) & (F.col("order_time") < e)
    ).select(*ORDER_COLUMNS)


#: Bits of each side of the Z-order curve: 64 groups of locations by 64 spans of time.
CURVE_BITS = 6
#: Files of a copy along the curve at least, so that also a small one can be skipped in parts.
CURVE_FILES = 64


def _groups(df: DataFrame, column: str, name: str) -> DataFrame:
    """Each value's group, in sorted order and with about equal numbers of rows.

    One row per location or day, a set that does not grow with the orders.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("n").over(earlier), F.lit(0)) / F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(column).alias(f"{name}_value"), F.floor(share * (1 << CURVE_BITS)).alias(name))


def _along_curve(df: DataFrame, files: int) -> DataFrame:
    """The orders with their ``order_day``, in ``files`` ranges along the curve.

    The groups of locations and days go to every task, so the orders move and
    are sorted only once, and a busy location never meets in one task.
    """
    rows = df.select(*ORDER_COLUMNS).withColumn("order_day", F.to_date("order_time"))
    bits = [
        F.shiftleft(F.shiftright(F.coalesce(side, F.lit(0)), i).bitwiseAND(1), 2 * i + offset)
        for i in range(CURVE_BITS)
        for offset, side in enumerate(("day_group", "location_group"))
    ]
    places, days = _groups(rows, "location", "location_group"), _groups(rows, "order_day", "day_group")
    return (
        rows.join(F.broadcast(places), F.col("location").eqNullSafe(F.col("location_group_value")), "left")
        .join(F.broadcast(days), F.col("order_day").eqNullSafe(F.col("day_group_value")), "left")
        .select(*rows.columns, reduce(Column.bitwiseOR, bits).alias("_curve"))
        .repartitionByRange(files, "_curve", "location", "order_id")
        .sortWithinPartitions("_curve", "location", "order_id")
        .drop("_curve")
    )


def layout_by_location_and_time(df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Copy clustered by location and order day together, with Bloom filters on order ids and couriers.

    ``order_day`` is kept as a column of its own, because the reader skips row
    groups by dates but not by times without a zone.
    """
    placed = _along_curve(df, max(task_count(df, max_records_per_file), CURVE_FILES))
    blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("order_id", "courier_id")}
    _write(placed, path, max_records_per_file, options=blooms | {"parquet.bloom.filter.adaptive.enabled": "true"})
    return read_layout(df.sparkSession, path)


def read_location_time_range(
    spark: SparkSession, path: str, location: str | None = None, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Orders of one location, of a time range [start, end), or of both, from the location and time copy."""
    rows = spark.read.parquet(path)
    if location is not None:
        rows = rows.where(F.col("location") == F.lit(location))
    for limit, after in ((start, True), (end, False)):
        if limit is not None:
            at = F.lit(limit).cast("timestamp_ntz")
            day, time = F.lit(date.fromisoformat(limit[:10])), F.col("order_time")
            rows = rows.where((F.col("order_day") >= day) & (time >= at) if after else (F.col("order_day") <= day) & (time < at))
    return rows.select(*ORDER_COLUMNS)


def read_orders_by_id(spark: SparkSession, path: str, order_ids: Sequence[int]) -> DataFrame:
    """The orders with one of the given ids; row groups whose Bloom filter lacks them all are skipped."""
    wanted = F.col("order_id").isin(sorted(set(order_ids))) if order_ids else F.lit(False)
    return read_layout(spark, path).where(wanted)
