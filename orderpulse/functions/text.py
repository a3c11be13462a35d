"""Text expressions: white-space trimming, status spellings and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.schema import STATUSES, ORDER_VALUE_TYPE

# Amount text: optional minus, digits, optional dot followed by digits.
AMOUNT_PATTERN = r"^-?\d+(\.\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks).

    ``F.trim`` removes only the space character, so a regular expression is
    used instead.
    """
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def canonical_status(c, trimmed: bool = False) -> Column:
    """Declared spelling of a status text, or NULL when it is none of them.

    The text matches a status when, trimmed of surrounding white space, it
    equals the status name ignoring case.
    """
    folded = F.lower(_col(c) if trimmed else trim_space(_col(c)))
    expr = None
    for name in STATUSES:
        cond = folded == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_declared_status(c) -> Column:
    """True when the text is one of the declared statuses (see canonical_status)."""
    return canonical_status(c).isNotNull()


def status_is(name: str, c="order_status") -> Column:
    """1 when the stored status equals ``name`` exactly (case included), else 0."""
    return F.when(_col(c) == F.lit(name), F.lit(1)).otherwise(F.lit(0))


def parse_amount(text, trimmed: bool = False) -> Column:
    """Parse amount text into DECIMAL(10, 2); NULL when it does not conform.

    The trimmed text must be an optional minus, digits, and an optional dot
    with digits. It is rounded half away from zero to two decimals (the cast
    parses the text exactly, then rounds); values that do not fit eight
    integer digits give NULL.
    """
    t = _col(text) if trimmed else trim_space(_col(text))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(ORDER_VALUE_TYPE))


def names_where(pairs) -> Column:
    """Array of the names whose condition holds, in the given order.

    ``pairs`` is a sequence of (name, boolean column); a NULL condition
    counts as false. Built with ``concat`` of literal arrays, which code
    generation handles, rather than a filter lambda.
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(name))).otherwise(empty) for name, cond in pairs]
    return F.concat(*parts) if parts else empty
