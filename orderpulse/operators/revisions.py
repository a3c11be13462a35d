"""How a day's KPIs change while its late order lines come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.kpis import kpi_aggregates, kpi_values, order_date


def kpi_revisions(lines: DataFrame) -> DataFrame:
    """The KPIs of each order date as known at the end of each day that brought lines for it.

    ``lines`` are accepted feed lines with ``received_at``. They are first
    added up per order date and arrival date, so the running totals go over a
    few rows per order date, however many orders it has.
    """
    arrived = lines.groupBy(order_date().alias("order_date"), F.to_date("received_at").alias("known_on")).agg(*kpi_aggregates())
    so_far = Window.partitionBy("order_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ["total_orders", "delivered_orders", "cancelled_orders"]
    known = arrived.select(
        "order_date",
        "known_on",
        F.col("total_orders").alias("new_orders"),
        *[F.sum(c).over(so_far).alias(c) for c in [*counts, "timed_orders", "timed_minutes"]],
    )
    return known.select("order_date", "known_on", "new_orders", *counts, *kpi_values())
