"""Conforming feed text and judging batches, on small made-up feed lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderpulse.operators import batches, feed
from orderpulse.schema import FEED_SCHEMA

RECEIVED = dt.datetime(2024, 6, 1, 12, 0, 0)
GOOD = ("2024-05-01 10:00:00", "2024-05-01 10:45:00", "450.00", "Somewhere", "C-01", "Delivered")


def _lines(spark, variants):
    """One batch per variant: (field index, replacement text). Made-up lines for the test."""
    rows = []
    for b, (idx, text) in enumerate(variants, start=1):
        fields = list(GOOD)
        if idx is not None:
            fields[idx] = text
        rows.append((b, 1, RECEIVED, *fields))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _conformed(spark, idx, text):
    return feed.conform_order_feed(_lines(spark, [(idx, text)])).first()


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-02-29 10:00:00", dt.datetime(2024, 2, 29, 10, 0, 0)),
        ("2024-02-29 10:00:00.7", dt.datetime(2024, 2, 29, 10, 0, 1)),
        ("2024-02-29 10:00:00.5", dt.datetime(2024, 2, 29, 10, 0, 1)),
        ("2024-02-29 10:00:00.4999", dt.datetime(2024, 2, 29, 10, 0, 0)),
        (" 2024-02-29T10:00:00", dt.datetime(2024, 2, 29, 10, 0, 0)),
        ("2024-02-30 10:00:00", None),
        ("2023-02-29 10:00:00", None),
        ("2024-02-29 10:00:00+02:00", None),
        ("2024-02-29 10:00:00Z", None),
        ("2024-02-29 10:00:00 UTC", None),
        ("31/05/2024 09:40", None),
        ("2024-02-29  10:00:00", None),
        ("yesterday", None),
        ("2024-02-29 24:00:00", None),
    ],
)
def test_order_time_conforms(spark, text, expected):
    row = _conformed(spark, 0, text)
    assert row["order_time"] == expected
    assert ("order_time" in row["cast_errors"]) == (expected is None)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("0.01", Decimal("0.01")),
        ("99999999.99", Decimal("99999999.99")),
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("450", Decimal("450.00")),
        ("0.004", Decimal("0.00")),
        ("-12.50", Decimal("-12.50")),
        ("100000000.00", None),
        ("99999999.995", None),
        ("n/a", None),
        ("1,250.00", None),
        ("4.5e2", None),
        ("", None),
        (".5", None),
    ],
)
def test_order_value_conforms(spark, text, expected):
    row = _conformed(spark, 2, text)
    assert row["order_value"] == expected
    assert ("order_value" in row["cast_errors"]) == (expected is None)


@pytest.mark.parametrize(
    "text,expected",
    [("delivered", "Delivered"), (" FAILED ", "Failed"), ("Cancelled", "Cancelled"), ("Canceled", "Canceled"), ("", "")],
)
def test_status_spelling(spark, text, expected):
    assert _conformed(spark, 5, text)["order_status"] == expected


def test_null_text_is_not_a_cast_error(spark):
    row = _conformed(spark, 1, None)
    assert row["delivery_time"] is None and row["cast_errors"] == []


VERDICTS = [
    (None, None, True, None),
    (1, None, True, None),  # no delivery time is fine
    (1, "", False, "cast_error_lines"),
    (1, "2024-05-01 10:00:00", False, "delivery_order_lines"),
    (1, "2024-05-01 09:00:00", False, "delivery_order_lines"),
    (2, "0", False, "value_lines"),
    (2, "-1", False, "value_lines"),
    (2, "0.004", False, "value_lines"),
    (2, None, False, "null_lines"),
    (3, "", True, None),  # an empty location is allowed
    (3, "x" * 101, False, "length_lines"),
    (3, "é" * 100, True, None),  # 100 multi-byte characters fit
    (4, "x" * 21, False, "length_lines"),
    (4, "x" * 20, True, None),
    (5, "Pending", False, "status_lines"),
    (5, "Delivered.", False, "status_lines"),
    (5, "", False, "status_lines"),
    (5, " delivered ", True, None),
    (5, None, False, "null_lines"),
]


@pytest.mark.parametrize("idx,text,accepted,counter", VERDICTS)
def test_batch_verdict(spark, idx, text, accepted, counter):
    v = batches.validate_feed_batches(_lines(spark, [(idx, text)])).first().asDict()
    assert v["accepted"] is accepted
    if counter:
        assert v[counter] == 1


def test_one_bad_line_rejects_the_whole_batch(spark):
    rows = [(7, s, RECEIVED, *GOOD) for s in range(1, 5)]
    bad = list(GOOD)
    bad[5] = "Returned"
    rows.append((7, 5, RECEIVED, *bad))
    rows.append((7, 5, RECEIVED, *bad))  # the same line twice: one line
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    v = batches.validate_feed_batches(df).first()
    assert (v["lines"], v["status_lines"], v["accepted"]) == (5, 1, False)
    q = batches.quarantine_rejected_rows(df).orderBy("seq").collect()
    assert [r["seq"] for r in q] == [1, 2, 3, 4, 5]
    assert [r["reasons"] for r in q] == [[], [], [], [], ["status_domain"]]


def test_assign_order_ids_is_dense_and_ordered(spark):
    rows = []
    for b, received in [(3, RECEIVED), (1, RECEIVED + dt.timedelta(hours=1)), (2, RECEIVED)]:
        for s in range(1, 4):
            rows.append((b, s, received, *GOOD))
    rows.append(rows[0])  # a copy
    ids = batches.assign_order_ids(spark.createDataFrame(rows, FEED_SCHEMA), start=5, num_segments=4).collect()
    got = sorted((r["order_id"], r["batch_id"], r["seq"]) for r in ids)
    expected_order = [(2, s) for s in range(1, 4)] + [(3, s) for s in range(1, 4)] + [(1, s) for s in range(1, 4)]
    assert got == [(5 + i, b, s) for i, (b, s) in enumerate(expected_order)]


def _found(spark, check, idx, texts):
    """Rows that a check returns for made-up lines, one batch per text; every line lands twice."""
    lines = _lines(spark, [(idx, text) for text in texts])
    return sorted(tuple(r) for r in check(lines.union(lines)).collect())


def test_missing_fields_are_listed_in_column_order(spark):
    lines = [
        (1, 1, RECEIVED, None, None, None, None, None, None),
        (1, 2, RECEIVED, GOOD[0], None, "", "", "", ""),
        (2, 1, RECEIVED, GOOD[0], GOOD[1], "1", None, "C-01", None),
    ]
    found = feed.check_not_null(spark.createDataFrame(lines + lines[:1], FEED_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, ["order_time", "order_value", "location", "courier_id", "order_status"]),
        (2, 1, ["location", "order_status"]),
    ]


def test_unknown_statuses_are_returned_as_received(spark):
    texts = ["delivered", " FAILED ", "\tCancelled\n", None, "Canceled", " Returned ", "Delivered.", ""]
    found = _found(spark, feed.check_status_domain, 5, texts)
    assert found == [(5, 1, "Canceled"), (6, 1, " Returned "), (7, 1, "Delivered."), (8, 1, "")]


def test_lengths_count_characters_with_white_space(spark):
    found = _found(spark, feed.check_text_lengths, 3, ["\u00e9" * 100, "\U0001f6f5" * 101, "x" * 100 + " ", None])
    assert found == [(2, 1, 101, 4), (3, 1, 101, 4)]
    assert _found(spark, feed.check_text_lengths, 4, ["c" * 20, "c" * 21]) == [(2, 1, 9, 21)]


def test_deliveries_must_follow_their_order(spark):
    ordered = dt.datetime(2024, 5, 1, 10)
    texts = ["2024-05-01 10:00:00", "2024-05-01 10:00:00.4", "2024-05-01 10:00:00.5", "2024-05-01 09:59:59", None, "soon"]
    assert _found(spark, feed.check_delivery_after_order, 1, texts) == [
        (1, 1, ordered, ordered),
        (2, 1, ordered, ordered),
        (4, 1, ordered, ordered - dt.timedelta(seconds=1)),
    ]


def test_amounts_are_judged_as_they_would_be_stored(spark):
    found = _found(spark, feed.check_positive_order_value, 2, ["0.004", "0.005", "-3", "0", None, "free"])
    assert found == [(1, 1, Decimal("0.00")), (3, 1, Decimal("-3.00")), (4, 1, Decimal("0.00"))]
