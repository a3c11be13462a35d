"""Raw feed lines: conforming text to typed order values and line checks.

A *line* is one distinct (batch_id, seq) pair of the feed: a file that
landed twice repeats every column of its lines, so copies collapse to one
line. Deduplication is a shuffle on (batch_id, seq), which spreads even a
batch holding a large share of all lines evenly over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import elapsed
from orderpulse.functions import canonical_status, names_where, parse_feed_time, trim_space
from orderpulse.functions.text import parse_amount
from orderpulse.schema import COURIER_MAX_CHARS, FEED_REQUIRED_COLUMNS, LOCATION_MAX_CHARS, RULES

def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, seq): copies of a re-landed file collapse.

    Rows equal in (batch_id, seq) are exact copies (the feed's contract), so
    a ``distinct`` over all columns keeps one row per pair. It runs as a
    hash aggregation keyed on the row itself, much faster than keeping the
    first row per key, which needs a sort-based aggregation for text.
    """
    return feed.distinct()


TEXT_COLUMNS = ["order_time", "delivery_time", "order_value", "location", "courier_id", "order_status"]


def _typed(lines: DataFrame) -> DataFrame:
    """Raw lines plus ``_order_time``, ``_delivery_time``, ``_order_value``, ``_status``.

    Parsing runs as two projections: trim, then parse. Each text is trimmed
    once; the optimizer keeps the projections apart because collapsing them
    would repeat the trimming expression for every use.
    """
    trimmed = lines.select(
        "*", *[trim_space(F.col(c)).alias(f"_t_{c}") for c in ["order_time", "delivery_time", "order_value", "order_status"]]
    )
    return trimmed.select(
        *lines.columns,
        parse_feed_time(F.col("_t_order_time"), trimmed=True).alias("_order_time"),
        parse_feed_time(F.col("_t_delivery_time"), trimmed=True).alias("_delivery_time"),
        parse_amount(F.col("_t_order_value"), trimmed=True).alias("_order_value"),
        canonical_status(F.col("_t_order_status"), trimmed=True).alias("_status"),
    )


def _cast_errors() -> Column:
    return names_where(
        [
            (c, F.col(c).isNotNull() & F.col(f"_{c}").isNull())
            for c in ["order_time", "delivery_time", "order_value"]
        ]
    )


def conform(lines: DataFrame) -> DataFrame:
    """Typed order values of (already distinct) feed lines, plus ``cast_errors``.

    - Times: trimmed ``yyyy-MM-dd HH:mm:ss`` (space or ``T``), optional
      fraction of up to six digits rounded to the second, real dates only.
    - order_value: optional minus, digits, optional decimals; rounded half
      away from zero to two decimals; at most eight integer digits.
    - order_status: the declared spelling when the trimmed text matches one
      ignoring case, else the text unchanged.
    - location and courier_id are kept exactly as received.

    Non-NULL time or amount text that fails to convert becomes NULL and its
    column name is listed in ``cast_errors``; NULL text stays NULL silently.
    """
    return _typed(lines).select(
        "batch_id",
        "seq",
        "received_at",
        F.col("_order_time").alias("order_time"),
        F.col("_delivery_time").alias("delivery_time"),
        F.col("_order_value").alias("order_value"),
        "location",
        "courier_id",
        F.coalesce(F.col("_status"), F.col("order_status")).alias("order_status"),
        _cast_errors().alias("cast_errors"),
    )


def conform_order_feed(feed: DataFrame) -> DataFrame:
    """Typed order rows from raw feed lines, one per distinct (batch_id, seq)."""
    return conform(distinct_lines(feed))


def _null_columns() -> Column:
    return names_where([(c, F.col(c).isNull()) for c in FEED_REQUIRED_COLUMNS])


def line_rule_flags(lines: DataFrame) -> DataFrame:
    """Distinct raw lines with their conformed values and one flag per rule.

    Keeps the text as received in ``raw_*`` columns next to the conformed
    columns of ``conform`` and adds one boolean column per rule (named as in
    ``orderpulse.schema.RULES``). A NULL or unconvertible value passes every
    rule except not_null and cast_error.
    """
    typed = _typed(lines)
    loc_long = F.coalesce(F.char_length("location") > LOCATION_MAX_CHARS, F.lit(False))
    courier_long = F.coalesce(F.char_length("courier_id") > COURIER_MAX_CHARS, F.lit(False))
    null_any = F.lit(False)
    for c in FEED_REQUIRED_COLUMNS:
        null_any = null_any | F.col(c).isNull()
    cast_error = F.lit(False)
    for c in ["order_time", "delivery_time", "order_value"]:
        cast_error = cast_error | (F.col(c).isNotNull() & F.col(f"_{c}").isNull())
    return typed.select(
        "batch_id",
        "seq",
        "received_at",
        *[F.col(c).alias(f"raw_{c}") for c in TEXT_COLUMNS],
        F.col("_order_time").alias("order_time"),
        F.col("_delivery_time").alias("delivery_time"),
        F.col("_order_value").alias("order_value"),
        "location",
        "courier_id",
        F.coalesce(F.col("_status"), F.col("order_status")).alias("order_status"),
        cast_error.alias("cast_error"),
        null_any.alias("not_null"),
        (F.col("order_status").isNotNull() & F.col("_status").isNull()).alias("status_domain"),
        (loc_long | courier_long).alias("text_length"),
        F.coalesce(F.col("_delivery_time") <= F.col("_order_time"), F.lit(False)).alias("delivery_after_order"),
        F.coalesce(F.col("_order_value") <= 0, F.lit(False)).alias("positive_value"),
    )


def broken_rules() -> Column:
    """Names of the rules a flagged line breaks, in rule order."""
    return names_where([(r, F.col(r)) for r in RULES])


def check_not_null(feed: DataFrame) -> DataFrame:
    """Lines missing a required field, listing the missing columns in order.

    An empty string is not NULL; delivery_time may be NULL.
    """
    lines = distinct_lines(feed)
    nulls = _null_columns()
    return lines.select("batch_id", "seq", nulls.alias("null_columns")).where(F.size("null_columns") > 0)


def check_status_domain(feed: DataFrame) -> DataFrame:
    """Lines whose status text is none of the three outcomes, as received."""
    lines = distinct_lines(feed)
    return lines.where(F.col("order_status").isNotNull() & canonical_status(F.col("order_status")).isNull()).select(
        "batch_id", "seq", "order_status"
    )


def check_text_lengths(feed: DataFrame) -> DataFrame:
    """Lines whose location exceeds 100 or courier code 20 Unicode characters."""
    lines = distinct_lines(feed).select(
        "batch_id",
        "seq",
        F.char_length("location").cast("int").alias("location_chars"),
        F.char_length("courier_id").cast("int").alias("courier_id_chars"),
    )
    return lines.where(
        (F.col("location_chars") > LOCATION_MAX_CHARS) | (F.col("courier_id_chars") > COURIER_MAX_CHARS)
    )


def check_delivery_after_order(feed: DataFrame) -> DataFrame:
    """Lines delivered at or before the moment they were ordered (conformed times)."""
    c = conform_order_feed(feed)
    return c.where(F.col("delivery_time") <= F.col("order_time")).select("batch_id", "seq", "order_time", "delivery_time")


def check_positive_order_value(feed: DataFrame) -> DataFrame:
    """Lines whose conformed amount is zero or negative (0.004 conforms to 0.00)."""
    c = conform_order_feed(feed)
    return c.where(F.col("order_value") <= 0).select("batch_id", "seq", "order_value")


def feed_status_spellings(feed: DataFrame) -> DataFrame:
    """Every status spelling in the feed, its line count and what it maps to."""
    lines = distinct_lines(feed)
    return lines.groupBy("order_status").agg(F.count(F.lit(1)).alias("lines")).select(
        "order_status", "lines", canonical_status(F.col("order_status")).alias("canonical")
    )


def feed_arrival_lag(feed: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per batch, how long after ordering its lines arrived.

    ``max_lag_minutes`` runs from the earliest conformed order time to the
    batch's arrival; ``late_lines`` were ordered more than ``late_hours``
    before it.
    """
    c = conform_order_feed(feed)
    late = F.col("order_time") < F.timestamp_add("HOUR", F.lit(-late_hours), F.col("received_at"))
    agg = c.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.count("order_time").alias("timed_lines"),
        F.min("order_time").alias("_first"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
    )
    return agg.select(
        "batch_id",
        "received_at",
        "timed_lines",
        elapsed("_first", "received_at").alias("max_lag_minutes"),
        "late_lines",
    )

