"""Where fulfillment problems come from: couriers, addresses, order mix and peaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions import percent, status_is
from orderpulse.operators.kpis import order_month
from orderpulse.operators.ordered import task_count
from orderpulse.schema import DELIVERED, FAILED


def courier_repeat_failures(df: DataFrame, min_failures: int = 2) -> DataFrame:
    """Couriers with repeated failed orders at one location, and three failure rates.

    The rate elsewhere shows whether the courier fails in general, the rate of
    others at the location whether the address does. A rate without orders
    behind it is NULL.
    """
    failed = F.count(F.when(F.col("order_status") == FAILED, 1))
    pairs = df.groupBy("courier_id", "location").agg(F.count(F.lit(1)).alias("orders"), failed.alias("failed_orders"))
    totals = [F.sum("orders").alias("_all"), F.sum("failed_orders").alias("_failed")]
    couriers = pairs.groupBy("courier_id").agg(*[t.alias(n) for t, n in zip(totals, ("_c_all", "_c_failed"))])
    locations = pairs.groupBy("location").agg(*[t.alias(n) for t, n in zip(totals, ("_l_all", "_l_failed"))])
    repeated = pairs.where(F.col("failed_orders") >= min_failures)
    return (
        repeated.join(couriers, "courier_id")
        .join(locations, "location")
        .select(
            "courier_id",
            "location",
            "orders",
            "failed_orders",
            percent("failed_orders", "orders").alias("failed_pct"),
            percent(F.col("_c_failed") - F.col("failed_orders"), F.col("_c_all") - F.col("orders")).alias(
                "courier_elsewhere_failed_pct"
            ),
            percent(F.col("_l_failed") - F.col("failed_orders"), F.col("_l_all") - F.col("orders")).alias(
                "others_here_failed_pct"
            ),
        )
    )


def fulfillment_change_drivers(df: DataFrame) -> DataFrame:
    """Each month's change in fulfillment rate, split by location into two effects.

    rate_effect is what better or worse delivery at the location adds, in
    percentage points; mix_effect what its larger or smaller share of all
    orders adds. Over a month's locations both sum to the change from the
    calendar month before. Months without a month before are left out.
    """
    delivered = F.count(F.when(F.col("order_status") == DELIVERED, 1))
    counts = df.groupBy(order_month().alias("order_month"), "location").agg(
        F.count(F.lit(1)).alias("orders"), delivered.alias("delivered")
    )
    months = counts.groupBy("order_month").agg(F.sum("orders").alias("all"), F.sum("delivered").alias("all_delivered"))
    before = months.select(
        F.add_months("order_month", 1).alias("order_month"), F.col("all").alias("all0"), F.col("all_delivered").alias("all_delivered0")
    )
    compared = F.broadcast(months.join(before, "order_month"))  # one row per calendar month
    earlier = counts.select(
        F.add_months("order_month", 1).alias("order_month"),
        "location",
        F.col("orders").alias("orders0"),
        F.col("delivered").alias("delivered0"),
    )
    both = counts.join(earlier, ["order_month", "location"], "full_outer").join(compared, "order_month").fillna(0)
    share, share0 = F.col("orders") / F.col("all"), F.col("orders0") / F.col("all0")
    overall0 = F.col("all_delivered0") / F.col("all0")
    rate0 = F.when(F.col("orders0") > 0, F.col("delivered0") / F.col("orders0")).otherwise(overall0)
    rate = F.when(F.col("orders") > 0, F.col("delivered") / F.col("orders")).otherwise(rate0)
    return both.select(
        "order_month",
        "location",
        "orders",
        F.col("orders0").alias("previous_orders"),
        (100 * share * (rate - rate0)).alias("rate_effect"),
        (100 * (share - share0) * (rate0 - overall0)).alias("mix_effect"),
    )


def _daily_peaks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Per location and day: orders placed, net change of open orders, and the day's peak above its start."""
    counted = df.where((F.col("order_status") == DELIVERED) & (F.col("delivery_time") > F.col("order_time")))
    moves = F.array(
        F.struct(F.col("order_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("placed")),
        F.struct(F.col("delivery_time").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("placed")),
    )
    net = (
        counted.select("location", F.inline(moves))
        .withColumn("day", F.to_date("at"))
        .repartition(task_count(df, rows_per_task), "location", "day")
        .groupBy("location", "day", "at")
        .agg(F.sum("change").alias("change"), F.sum("placed").alias("placed"))
    )
    so_far = Window.partitionBy("location", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # The largest level, and of the moments that reach it the first.
    return (
        net.withColumn("above", F.sum("change").over(so_far))
        .groupBy("location", "day")
        .agg(
            F.sum("placed").alias("placed"),
            F.sum("change").alias("change"),
            F.max("above").alias("above"),
            F.min_by("at", F.struct(-F.col("above"), "at")).alias("at"),
        )
    )


def location_peak_open_orders(df: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """The most orders under way at once at each location, and when that was first so.

    A delivered order is open from its order time up to, but not including, its
    delivery time. Each day of a location is scanned on its own, so a busy
    location is spread over many tasks; only one row per day then carries the
    orders still open into the next day.
    """
    earlier = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = _daily_peaks(df, rows_per_task).withColumn(
        "open", F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("above")
    )
    return days.groupBy("location").agg(
        F.sum("placed").alias("counted_orders"),
        F.max("open").alias("peak_open_orders"),
        F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_start"),
    )


def courier_adjusted_fulfillment(df: DataFrame) -> DataFrame:
    """Each courier's deliveries against what others achieve at the same locations and hours of day.

    An order is compared when another courier has orders at its location and
    hour; it is then expected to be delivered as often as theirs are. The score
    is delivered over expected deliveries of compared orders, NULL when none is
    expected. Orders are first counted per location, hour and courier, so the
    join carries those counts only.
    """
    own = df.groupBy("location", F.hour("order_time").alias("hour"), "courier_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(status_is(DELIVERED)).alias("delivered")
    )
    everyone = own.groupBy(F.col("location").alias("place"), F.col("hour").alias("at")).agg(
        F.sum("orders").alias("all_orders"), F.sum("delivered").alias("all_delivered")
    )
    alike = own.join(everyone, F.col("location").eqNullSafe(F.col("place")) & F.col("hour").eqNullSafe(F.col("at")))
    others = F.col("all_orders") - F.col("orders")
    expected = F.col("orders") * (F.col("all_delivered") - F.col("delivered")) / others

    def compared(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(others > 0, value)), F.lit(0))

    return (
        alike.groupBy("courier_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            compared(F.col("orders")).alias("compared_orders"),
            compared(F.col("delivered")).alias("delivered_orders"),
            compared(expected).cast("double").alias("expected_deliveries"),
        )
        .withColumn("score", F.when(F.col("expected_deliveries") > 0, F.col("delivered_orders") / F.col("expected_deliveries")))
    )
