"""Reconciliation states, re-landed copies and arrival lag, on made-up feed rows."""

from __future__ import annotations

import datetime as dt

from orderpulse.operators import batches, feed
from orderpulse.schema import BATCHES_SCHEMA, FEED_SCHEMA

RECEIVED = dt.datetime(2024, 6, 1, 12, 0, 0)


def _line(batch_id, seq, order_time="2024-06-01 10:00:00"):
    """A made-up feed line."""
    return (batch_id, seq, RECEIVED, order_time, None, "10.00", "Here", "C-1", "Delivered")


def test_reconciliation_states(spark):
    lines = [_line(2, 1), _line(2, 2), _line(3, 1), _line(4, 1), _line(4, 1), _line(5, 1), _line(5, 2)]
    manifest = [
        (1, "inbound/a/orders_1.csv", RECEIVED, 3, "s1"),  # announced, never arrived
        (3, "inbound/a/orders_3.csv", RECEIVED, None, "s1"),  # no declared count
        (4, "inbound/a/orders_4.csv", RECEIVED, 2, "s2"),  # declares 2, one distinct line
        (5, "inbound/a/orders_5.csv", RECEIVED, 2, "s2"),  # matches
    ]
    got = {
        r["batch_id"]: (r["declared_rows"], r["received_lines"], r["distinct_lines"], r["state"])
        for r in batches.batch_reconciliation(
            spark.createDataFrame(lines, FEED_SCHEMA), spark.createDataFrame(manifest, BATCHES_SCHEMA)
        ).collect()
    }
    assert got == {
        1: (3, 0, 0, "missing"),
        2: (None, 2, 2, "unannounced"),
        3: (None, 1, 1, "undeclared"),
        4: (2, 2, 1, "mismatch"),
        5: (2, 2, 2, "ok"),
    }


def test_resent_batches_count_copies(spark):
    lines = [_line(7, 1)] * 3 + [_line(7, 2)] * 2 + [_line(8, 1)]
    got = [tuple(r) for r in batches.resent_batches(spark.createDataFrame(lines, FEED_SCHEMA)).collect()]
    assert got == [(7, 5, 2, 3)]


def test_arrival_lag_with_and_without_timed_lines(spark):
    lines = [
        _line(1, 1, "2024-05-30 11:59:00"),  # 48 h 1 min before arrival: late
        _line(1, 2, "2024-06-01 11:00:00"),
        _line(2, 1, "not a time"),
        _line(2, 2, None),
    ]
    got = {
        r["batch_id"]: (r["timed_lines"], r["max_lag_minutes"], r["late_lines"])
        for r in feed.feed_arrival_lag(spark.createDataFrame(lines, FEED_SCHEMA)).collect()
    }
    assert got == {1: (2, 2881, 1), 2: (0, None, 0)}


def test_lines_meet_the_verdict_of_their_batch_without_another_shuffle(spark, capsys):
    flagged = batches.flagged_lines(spark.createDataFrame([_line(1, 1), _line(2, 1)], FEED_SCHEMA))
    verdicts = batches.batch_verdicts(flagged)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batches.accepted_lines(flagged, verdicts).explain()
        batches.rejected_lines(flagged, verdicts).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plans
