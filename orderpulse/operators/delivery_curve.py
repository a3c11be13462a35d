"""The share of placed orders delivered within any number of minutes.

The mean processing time looks at delivered orders alone. Here cancelled and failed
orders count as well: they were waiting for as long as is known, and were not delivered
by then (the Kaplan-Meier estimate of a waiting time that may be cut short).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.times import elapsed
from orderpulse.schema import DELIVERED


def delivery_time_curve(orders: DataFrame) -> DataFrame:
    """Per location and minutes with a delivery: orders still open, delivered then, and the share delivered so far.

    Orders that end without a delivery time stay open for ever. Rows delivered at or
    before their order time, or delivered at no known time, are left out. Orders are
    counted per minute first, so a location's window holds its distinct minutes.
    """
    delivered = F.col("order_status") == DELIVERED
    sound = F.col("delivery_time").isNull() & ~delivered | (F.col("delivery_time") > F.col("order_time"))
    minutes = elapsed("order_time", "delivery_time").alias("minutes")
    counts = orders.where(sound).select("location", minutes, delivered.alias("delivered"))
    counts = counts.groupBy("location", "minutes").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders")
    )
    later = Window.partitionBy("location").orderBy(F.desc_nulls_first("minutes"))  # open for ever comes first
    counts = counts.withColumn("open_orders", F.sum("orders").over(later)).where(F.col("delivered_orders") > 0)
    so_far = Window.partitionBy("location").orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = F.product(1 - F.col("delivered_orders") / F.col("open_orders")).over(so_far)
    return counts.select("location", "minutes", "open_orders", "delivered_orders", (1 - waiting).alias("delivered_share"))
