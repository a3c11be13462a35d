"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from orderpulse.functions.ratios import exact_ratio, percent
from orderpulse.functions.times import (
    processing_minutes,
    parse_feed_time,
    floor_div,
)
from orderpulse.functions.text import (
    canonical_status,
    is_declared_status,
    trim_space,
    status_is,
    names_where,
)

__all__ = [
    "exact_ratio",
    "percent",
    "processing_minutes",
    "parse_feed_time",
    "floor_div",
    "canonical_status",
    "is_declared_status",
    "trim_space",
    "status_is",
    "names_where",
]
