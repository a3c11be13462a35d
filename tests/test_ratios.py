"""Exact half-away-from-zero ratios agree with Decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.functions import exact_ratio, percent


def _expected(num: int, den: int, factor: int) -> Decimal | None:
    if den <= 0:
        return None
    return (Decimal(num) * factor / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(0, 10**9)),
        min_size=1,
        max_size=40,
    )
)
def test_exact_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", exact_ratio("n", "d").alias("r"), percent(F.abs("n"), "d", out="decimal(38,2)").alias("p")).collect()
    for r in rows:
        assert r["r"] == (_expected(r["n"], r["d"], 1) if r["d"] else None)
        assert r["p"] == (_expected(abs(r["n"]), r["d"], 100) if r["d"] else None)


def test_ties_and_near_ties(spark):
    df = spark.createDataFrame([(202, 201), (201, 200), (1, 32), (31, 32), (-201, 200), (-3, 2), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d")).collect()]
    assert got == [Decimal("1.00"), Decimal("1.01"), Decimal("0.03"), Decimal("0.97"), Decimal("-1.01"), Decimal("-1.50"), None]
