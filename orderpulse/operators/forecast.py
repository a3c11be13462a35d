"""How many orders each location will get on each coming day.

A location's expected orders are its level (orders per day, evened out over weekdays)
times the weekday's factor. Small locations have too few orders for weekday habits of
their own, so theirs lean towards those of all locations together. How far back the
level should look depends on how steady the business is; each candidate forecasts the
last days of the history from what came before them, and the best one is used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days that a level can look back.
SPANS = (28, 56, 112, 364)
#: Orders that a location needs for its own weekday habits to count as much as the common ones.
COMMON_WEIGHT = 500
#: Days from which weekday habits are learned, and days of history held back to choose the span.
HABIT_DAYS, TRIAL_DAYS = 364, 28


def daily_counts(orders: DataFrame, before: date) -> DataFrame:
    """Orders per location and day placed before a date: all that the forecast is made from."""
    past = orders.where(F.col("order_time") < F.lit(before.isoformat()).cast("timestamp_ntz"))
    return past.groupBy("location", F.to_date("order_time").alias("day")).agg(F.count(F.lit(1)).alias("orders"))


def _expected(counts: DataFrame, start: date, days: int, spans: tuple[int, ...]) -> DataFrame:
    """location, order_date, span and expected_orders for ``days`` from ``start``, from the counts before it."""
    past = counts.where(F.col("day") < F.lit(start))
    first = past.agg(F.min("day")).first()[0] or start
    back = F.datediff(F.lit(start), "day")
    seen = [start - timedelta(days=i) for i in range(1, min((start - first).days, HABIT_DAYS) + 1)]
    habits = past.where(back <= HABIT_DAYS)
    totals = dict(habits.groupBy(F.weekday("day")).agg(F.sum("orders")).collect())  # one row per weekday
    rates = [totals.get(w, 0) / max(sum(d.weekday() == w for d in seen), 1) for w in range(7)]
    steady = len(seen) < 14  # too short a history to tell weekdays apart
    factors = [1.0 if steady else 7 * r / sum(rates) for r in rates]

    def on(weekday: int) -> Column:
        return F.count_if(F.lit(False)) if steady else F.sum(F.when((back <= HABIT_DAYS) & (F.weekday("day") == weekday), F.col("orders")).otherwise(0))

    places = past.groupBy("location").agg(
        F.array(*[on(w) for w in range(7)]).alias("own"),
        # The level counts a day by what its weekday usually brings.
        F.array(
            *[
                F.struct(
                    F.lit(span).alias("span"),
                    (F.sum(F.when(back <= span, F.col("orders")).otherwise(0)) / (sum(factors[d.weekday()] for d in seen[:span]) or 1.0)).alias("level"),
                )
                for span in spans
            ]
        ).alias("levels"),
    )
    known = F.aggregate("own", F.lit(0).cast("bigint"), lambda total, n: total + n)
    ahead = []
    for day in (start + timedelta(days=i) for i in range(days)):
        w = day.weekday()
        usual = totals.get(w, 0) / (sum(totals.values()) or 1)
        leaning = F.lit(1.0) if steady or not usual else (F.col("own")[w] + COMMON_WEIGHT * usual) / (known + COMMON_WEIGHT) / usual
        ahead.append(F.struct(F.lit(day).alias("order_date"), (factors[w] * leaning).alias("times")))
    rows = places.select("location", "levels", F.explode(F.array(*ahead)).alias("ahead")).select("*", F.explode("levels").alias("f"))
    return rows.select("location", "ahead.order_date", "f.span", (F.col("f.level") * F.col("ahead.times")).alias("expected_orders"))


def forecast_location_orders(orders: DataFrame, start: str = "2024-12-01", days: int = 28) -> DataFrame:
    """Expected orders for each location with orders before ``start`` and each of the ``days`` from then on.

    Orders placed from ``start`` on have no influence. Without history the result is empty.
    """
    if days < 1:
        raise ValueError("give the number of days to forecast, 1 or more")
    first = date.fromisoformat(start)
    counts = daily_counts(orders, first).persist()
    try:
        trial = _expected(counts, first - timedelta(days=TRIAL_DAYS), TRIAL_DAYS, SPANS)
        actual = counts.select("location", F.col("day").alias("order_date"), "orders")
        error = F.coalesce("orders", F.lit(0)) - F.col("expected_orders")
        errors = trial.join(actual, ["location", "order_date"], "left").groupBy("span").agg(F.sum(error * error).alias("error"))
        best = errors.orderBy("error", F.desc("span")).first()
        found = _expected(counts, first, days, (best.span if best else SPANS[0],))
    finally:
        counts.unpersist()
    return found.select("location", "order_date", "expected_orders")
