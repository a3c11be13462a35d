"""Segmented scans agree with a plain Python walk, however the rows are cut."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from orderpulse.operators import couriers, ordered
from orderpulse.schema import ORDERS_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _random_orders(spark, n, couriers_n, seed):
    """Made-up orders: one hot courier, repeated times, long miss runs."""
    rng = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        courier = "HOT" if rng.random() < 0.4 else f"C{rng.randrange(couriers_n):02d}"
        t = T0 + dt.timedelta(minutes=rng.randrange(n // 2))  # repeats on purpose
        status = rng.choice(["Delivered", "Cancelled", "Failed", "Failed"])
        rows.append((i, t, None, Decimal("1.00"), "L", courier, status))
    return rows, spark.createDataFrame(rows, ORDERS_SCHEMA)


def _streaks_by_hand(rows):
    out = {}
    by_courier = {}
    for r in rows:
        by_courier.setdefault(r[5], []).append(r)
    for c, rs in by_courier.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        best, best_start, cur, cur_start = 0, None, 0, None
        for r in rs:
            if r[6] != "Delivered":
                if cur == 0:
                    cur_start = r[0]
                cur += 1
                if cur > best:
                    best, best_start = cur, cur_start
            else:
                cur = 0
        out[c] = (len(rs), best, best_start)
    return out


@pytest.mark.parametrize("segments", [1, 3, 17])
def test_miss_streak_matches_walk(spark, segments):
    rows, df = _random_orders(spark, 400, 5, seed=segments)
    got = {
        r["courier_id"]: (r["orders"], r["longest_streak"], r["streak_start_order_id"])
        for r in couriers.courier_longest_miss_streak(df, num_segments=segments).collect()
    }
    assert got == _streaks_by_hand(rows)


def test_all_misses_across_segments(spark):
    rows = [(i, T0 + dt.timedelta(minutes=i), None, Decimal("1.00"), "L", "ONE", "Failed") for i in range(1, 50)]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    r = couriers.courier_longest_miss_streak(df, num_segments=7).first()
    assert (r["orders"], r["longest_streak"], r["streak_start_order_id"]) == (49, 49, 1)


@pytest.mark.parametrize("segments", [1, 5, 13])
def test_global_row_number_is_dense(spark, segments):
    rng = random.Random(segments)
    keys = rng.sample(range(10_000), 300)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, g long")
    got = ordered.global_row_number(df, ["g", "k"], name="n", start=10, num_segments=segments).collect()
    expected = {key: i + 10 for i, key in enumerate(sorted(keys, key=lambda k: (k % 7, k)))}
    assert {r["k"]: r["n"] for r in got} == expected


@pytest.mark.parametrize("segments", [1, 4, 11])
def test_late_entered_matches_walk(spark, segments):
    rows, df = _random_orders(spark, 300, 3, seed=100 + segments)
    expected = {}
    latest = None
    for r in sorted(rows, key=lambda r: r[0]):
        if latest is not None and latest > r[1]:
            expected[r[0]] = int((latest - r[1]).total_seconds() // 60)
        latest = r[1] if latest is None else max(latest, r[1])
    got = {r["order_id"]: r["lateness_minutes"] for r in ordered.late_entered_orders(df, num_segments=segments).collect()}
    assert got == expected


@pytest.mark.parametrize("segments", [1, 6])
def test_shift_gaps_match_walk(spark, segments):
    rows, df = _random_orders(spark, 300, 3, seed=200 + segments)
    expected = {}
    by_courier = {}
    for r in rows:
        by_courier.setdefault(r[5], []).append(r)
    for c, rs in by_courier.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        prev = None
        for r in rs:
            key = (c, r[1].date())
            n, gap = expected.get(key, (0, None))
            if prev is not None and prev.date() == r[1].date():
                g = int((r[1] - prev).total_seconds() // 60)
                gap = g if gap is None else max(gap, g)
            expected[key] = (n + 1, gap)
            prev = r[1]
    got = {
        (r["courier_id"], r["order_date"]): (r["orders"], r["longest_gap_minutes"])
        for r in couriers.courier_shift_gaps(df, num_segments=segments).collect()
    }
    assert got == expected
