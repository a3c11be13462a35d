"""Layout jobs: write a copy of the orders organised for one kind of read.

Each layout job writes its copy under a fresh folder inside the session's
shared checkpoint folder and returns the copy read back. The slice and
time-range jobs read from a materialized layout of the stored orders, built
on first use and reused while the source is unchanged, so the plan shows
the pruning (``PartitionFilters`` or ``PushedFilters`` on the scan).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import kpis, layout, places, sketches
from orderpulse.plans.dashboard import KPI_REPORT_SQL
from orderpulse.sources.scratch import new_work_dir, shared_dir
from orderpulse.sources.tables import ORDERS_TABLE, read_orders, table_path

DEFAULT_START = "2024-03-01 00:00:00"
DEFAULT_END = "2024-04-01 00:00:00"


def _copy_path(spark: SparkSession, kind: str) -> str:
    return f"{new_work_dir(spark, 'layout')}/{kind}"


def _layout_key(spark: SparkSession, base_dir: str) -> str:
    """A name for the stored orders as they are now: each file's path, size and time of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base_dir, ORDERS_TABLE))
    state = [F.xxhash64(F.lit(part), "path", "length", "modificationTime").cast("decimal(38,0)") for part in (1, 2)]
    sums = files.agg(F.count(F.lit(1)), *[F.sum(s) for s in state]).first()
    return hashlib.sha256(repr(tuple(sums)).encode()).hexdigest()[:20]


def materialized_layout(spark: SparkSession, base_dir: str, kind: str, build) -> str:
    """Path of a reusable layout copy of the stored orders, built on first use.

    Copies live under the shared checkpoint folder, named after the source's
    files' paths, sizes and times of change, so a rewritten source gets a new
    copy. A marker written last names the complete copy; what a stopped job left
    behind has none and is not used. Reads that follow touch only the pruned files.
    """
    root = f"{shared_dir(spark)}/orderpulse/layouts/{_layout_key(spark, base_dir)}/{kind}"
    try:
        return spark.read.schema("path string").parquet(f"{root}/complete").agg(F.min("path")).first()[0]
    except AnalysisException:
        pass
    path = f"{root}/copy-{uuid.uuid4().hex[:8]}"
    build(read_orders(spark, base_dir), path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{root}/complete")
    return path


def layout_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy partitioned by status."""
    return layout.layout_by_status(read_orders(spark, base_dir), _copy_path(spark, "by_status"))


def layout_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy range-clustered by location."""
    return layout.layout_by_location(read_orders(spark, base_dir), _copy_path(spark, "by_location"))


def layout_by_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy range-clustered by courier."""
    return layout.layout_by_courier(read_orders(spark, base_dir), _copy_path(spark, "by_courier"))


def layout_by_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy partitioned by month of order time."""
    return layout.layout_by_order_time(read_orders(spark, base_dir), _copy_path(spark, "by_month"))


def read_status_slice(spark: SparkSession, base_dir: str, status: str = "Failed") -> DataFrame:
    """Orders of one status, read from the status layout."""
    path = materialized_layout(spark, base_dir, "by_status", layout.layout_by_status)
    return layout.read_status_slice(spark, path, status)


def read_location_slice(spark: SparkSession, base_dir: str, location: str = "Quellmarsh Central") -> DataFrame:
    """Orders of one location, read from the location layout."""
    path = materialized_layout(spark, base_dir, "by_location", layout.layout_by_location)
    return layout.read_location_slice(spark, path, location)


def read_courier_slice(spark: SparkSession, base_dir: str, courier_id: str = "CR-00004") -> DataFrame:
    """Orders of one courier, read from the courier layout."""
    path = materialized_layout(spark, base_dir, "by_courier", layout.layout_by_courier)
    return layout.read_courier_slice(spark, path, courier_id)


def read_time_range(spark: SparkSession, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Orders placed in [start, end), read from the month layout."""
    path = materialized_layout(spark, base_dir, "by_month", layout.layout_by_order_time)
    return layout.read_time_range(spark, path, start, end)


def kpi_report_time_range(spark: SparkSession, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The three KPIs over orders placed in [start, end), reading only the months it overlaps."""
    return kpis.kpi_report(read_time_range(spark, base_dir, start, end))


def read_location_time_range(
    spark: SparkSession, base_dir: str, location: str = "Quellmarsh Central", start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Orders of one location placed in [start, end), read from the location and time layout."""
    path = materialized_layout(spark, base_dir, "by_location_and_time", layout.layout_by_location_and_time)
    return layout.read_location_time_range(spark, path, location, start, end)


def read_orders_by_id(spark: SparkSession, base_dir: str, order_ids: Sequence[int] = (1, 1500, 3000, 4500)) -> DataFrame:
    """Single orders by their number, read from the location and time layout."""
    path = materialized_layout(spark, base_dir, "by_location_and_time", layout.layout_by_location_and_time)
    return layout.read_orders_by_id(spark, path, order_ids)


def processing_quantiles_for_period(
    spark: SparkSession, base_dir: str, start: str = "2024-03-01", end: str = "2024-04-01"
) -> DataFrame:
    """Processing-time percentiles per location for any period, from stored daily sketches alone."""

    def build(orders: DataFrame, path: str) -> None:
        daily = sketches.daily_processing_sketches(orders)
        daily.repartitionByRange("order_date").sortWithinPartitions("order_date").write.parquet(path)

    path = materialized_layout(spark, base_dir, "processing_sketches", build)
    return sketches.processing_quantiles_for_period(spark.read.parquet(path), start, end)


_ORDER_COLUMNS_SQL = "order_id, order_time, delivery_time, order_value, location, courier_id, order_status"

LAYOUT_BY_STATUS_SQL = f"SELECT {_ORDER_COLUMNS_SQL} FROM delivery_orders"
LAYOUT_BY_LOCATION_SQL = LAYOUT_BY_STATUS_SQL
LAYOUT_BY_COURIER_SQL = LAYOUT_BY_STATUS_SQL
LAYOUT_BY_ORDER_TIME_SQL = (
    f"SELECT {_ORDER_COLUMNS_SQL}, CAST(date_trunc('month', order_time) AS DATE) AS order_month FROM delivery_orders"
)
READ_STATUS_SLICE_SQL = f"SELECT {_ORDER_COLUMNS_SQL} FROM delivery_orders WHERE order_status = 'Failed'"
READ_LOCATION_SLICE_SQL = f"SELECT {_ORDER_COLUMNS_SQL} FROM delivery_orders WHERE location = 'Quellmarsh Central'"
READ_COURIER_SLICE_SQL = f"SELECT {_ORDER_COLUMNS_SQL} FROM delivery_orders WHERE courier_id = 'CR-00004'"
READ_TIME_RANGE_SQL = (
    f"SELECT {_ORDER_COLUMNS_SQL} FROM delivery_orders "
    "WHERE order_time >= TIMESTAMP '2024-03-01 00:00:00' AND order_time < TIMESTAMP '2024-04-01 00:00:00'"
)
KPI_REPORT_TIME_RANGE_SQL = KPI_REPORT_SQL.replace(
    "FROM delivery_orders",
    "FROM delivery_orders WHERE order_time >= TIMESTAMP '2024-03-01 00:00:00' AND order_time < TIMESTAMP '2024-04-01 00:00:00'",
)
READ_LOCATION_TIME_RANGE_SQL = f"{READ_TIME_RANGE_SQL} AND location = 'Quellmarsh Central'"
READ_ORDERS_BY_ID_SQL = f"SELECT {_ORDER_COLUMNS_SQL} FROM delivery_orders WHERE order_id IN (1, 1500, 3000, 4500)"


def standardise_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy of the orders with one location name per place, beside a table of all spellings."""
    return places.standardise_locations(read_orders(spark, base_dir), new_work_dir(spark, "places"))
