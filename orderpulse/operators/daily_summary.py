"""A stored KPI summary per day and location, kept up to date from new orders alone.

The summary has versions, each named after the last load of the orders table that it
covers. A refresh adds up the loads that came since and writes the next version; its
marker is written last, as one file, so a version counts only when it is complete. A
refresh that stopped anywhere is simply run again: loads that a version covers are
never read twice, and those it lacks are never skipped.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import elapsed
from orderpulse.schema import CANCELLED, DELIVERED, FAILED
from orderpulse.sources.orders_table import OrdersTable

KEYS = ["order_date", "location"]
COUNTS = ["total_orders", "delivered_orders", "cancelled_orders", "failed_orders", "timed_orders", "processing_minutes_total"]


def summarise(orders: DataFrame) -> DataFrame:
    """Counts per order date and exact location; they add up over any set of days and locations."""
    minutes = F.when(F.col("order_status") == DELIVERED, elapsed("order_time", "delivery_time"))
    by_status = [F.count(F.when(F.col("order_status") == s, 1)) for s in (DELIVERED, CANCELLED, FAILED)]
    values = [F.count(F.lit(1)), *by_status, F.count(minutes), F.coalesce(F.sum(minutes), F.lit(0)).cast("bigint")]
    return orders.groupBy(F.to_date("order_time").alias("order_date"), "location").agg(*[v.alias(c) for v, c in zip(values, COUNTS)])


class DailySummary:
    """The summary of one orders table, stored under ``root``."""

    def __init__(self, table: OrdersTable, root: str):
        self.table, self.spark, self.root = table, table.spark, root.rstrip("/")

    def _markers(self) -> str:
        return f"{self.root}/versions/gen={self.table.generation()}"

    def _latest(self) -> tuple[int, str] | None:
        """(last load covered, folder) of the newest complete version; a table made anew starts without one."""
        try:
            found = self.spark.read.schema("last_load int, folder string").parquet(self._markers())
        except AnalysisException:
            return None
        row = found.orderBy(F.desc("last_load"), "folder").first()
        return (row.last_load, row.folder) if row else None

    def read(self) -> DataFrame:
        """The stored summary."""
        latest = self._latest()
        if latest is None:
            raise ValueError(f"no summary of the current orders table at {self.root}; refresh it first")
        return self.spark.read.parquet(latest[1]).select(*KEYS, *COUNTS)

    def refresh(self) -> DataFrame:
        """Cover all committed loads and return the summary. Only the first run reads the whole table."""
        self.table.refresh()
        last = self.table.ledger().agg(F.max("load")).first()[0] or 0
        latest = self._latest()
        if latest is None:
            summary = summarise(self.table.scan())
        elif latest[0] < last:
            summary = self.read()
            for load in range(latest[0] + 1, last + 1):
                summary = summary.unionByName(summarise(self.table.read_load(load)))
            summary = summary.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])
        else:
            return self.read()
        folder = f"{self.root}/data/{uuid.uuid4().hex[:12]}"
        summary.write.parquet(folder)
        marker = self.spark.createDataFrame([(last, folder)], "last_load int, folder string")
        marker.coalesce(1).write.mode("append").parquet(self._markers())
        return self.read()
