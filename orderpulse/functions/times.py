"""Time expressions: processing minutes and parsing of feed timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.functions.text import trim_space

# Feed timestamps: yyyy-MM-dd, one space or 'T', HH:mm:ss, optional dot and
# one to six fraction digits. Surrounding white space is trimmed first.
FEED_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.(\d{1,6}))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed(start, end, step: str = "interval '1' minute") -> Column:
    """Whole steps of an interval from ``start`` to ``end``, truncated toward zero.

    The difference of two wall-clock times is taken as it is. Functions that
    go through a zoned timestamp shift times inside a daylight-saving gap.
    """
    return F.call_function("div", _col(end) - _col(start), F.expr(step))


def processing_minutes(order_time="order_time", delivery_time="delivery_time") -> Column:
    """Whole minutes from order to delivery, truncated toward zero.

    80 seconds give 1 and minus 90 seconds give -1; NULL without a delivery
    time. Each row is truncated on its own, before any averaging.
    """
    return elapsed(order_time, delivery_time)


def parse_feed_time(text, trimmed: bool = False) -> Column:
    """Parse feed time text into TIMESTAMP_NTZ; NULL when it does not conform.

    The text, trimmed, must be ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) with an
    optional fraction of one to six digits, on a real calendar date. The
    fraction rounds to the nearest second, halves up. Zone suffixes, other
    layouts and impossible dates give NULL. No session time zone is involved.

    The pattern gates the layout; Spark's own cast to TIMESTAMP_NTZ then
    parses the whole seconds and rejects impossible dates (``try_cast``), and
    a fraction of one half or more adds a second. Pass ``trimmed=True`` when
    the text was trimmed in an earlier projection.
    """
    t = _col(text) if trimmed else trim_space(_col(text))
    dot = F.locate(".", t)
    whole = F.when(dot > 0, t.substr(F.lit(1), dot - 1)).otherwise(t)
    round_up = F.coalesce((dot > 0) & (t.substr(dot + 1, F.lit(1)) >= F.lit("5")), F.lit(False))
    return F.when(t.rlike(FEED_TIME_PATTERN), F.timestamp_add("SECOND", round_up.cast("int"), whole.try_cast("timestamp_ntz")))


def floor_div(value, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``value`` (so -1 -> -10 for 10)."""
    v = _col(value)
    return (F.floor(v / F.lit(step)) * F.lit(step)).cast("bigint")
