"""Exact ratios rounded half away from zero.

KPI values are quotients of integer (or two-decimal) totals, rounded to two
decimals. Dividing doubles, or dividing decimals (which Spark rounds to six
places first), can round a near-tie the wrong way. The quotient here is
computed with SQL's integral ``div`` on DECIMAL(38, 0) operands, which is
exact, so each value is rounded exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num, den, *, scale: int = 2, factor: int = 1, num_scale: int = 0, out: str = "decimal(18,2)") -> Column:
    """``round(factor * num / den, scale)`` with ties away from zero, exactly.

    ``num`` is an integer column, or a decimal column with ``num_scale``
    decimals; ``den`` is a positive integer count. The result is NULL when
    ``den`` is NULL or 0, or when ``num`` is NULL.
    """
    num = _col(num)
    den = _col(den)
    num_int = (num * F.lit(10**num_scale)).cast(_WIDE) if num_scale else num.cast(_WIDE)
    den_w = den.cast(_WIDE)
    # q = floor((2 * f * 10^s * |n| + d * 10^k) / (2 * d * 10^k)), with k = num_scale
    top = F.abs(num_int) * F.lit(2 * factor * 10**scale).cast(_WIDE) + den_w * F.lit(10**num_scale).cast(_WIDE)
    bottom = den_w * F.lit(2 * 10**num_scale).cast(_WIDE)
    quotient = F.call_function("div", top.cast(_WIDE), bottom.cast(_WIDE))
    signed = F.when(num_int < 0, -quotient).otherwise(quotient)
    value = (signed.cast(_WIDE) / F.lit(10**scale)).cast(out)
    return F.when((den > 0) & num.isNotNull(), value)


def percent(count, total, out: str = "decimal(5,2)") -> Column:
    """100 * count / total, rounded half away from zero to two decimals."""
    return exact_ratio(count, total, factor=100, out=out)
