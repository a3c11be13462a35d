"""Taking loaded feed batches back out of the orders table. All orders and batches are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from orderpulse.operators import load
from orderpulse.operators.daily_summary import DailySummary, summarise
from orderpulse.schema import FEED_SCHEMA, ORDERS_SCHEMA
from orderpulse.sources.orders_table import OrdersTable

SENT = dt.datetime(2024, 6, 1)
SINCE = "2024-06-01 00:00:00"


def feed(spark, *batches):
    """Lines that are equal in all but batch and number; the lines of different batches arrive in turns."""
    rows = [
        (b, n, SENT + dt.timedelta(minutes=n), "2024-05-01 10:00:00", None, "12.5", "Here", "C-1", status)
        for b, *statuses in batches
        for n, status in enumerate(statuses, 1)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture
def manifest(spark):
    early = SENT - dt.timedelta(seconds=1)
    rows = [(1, "a", "x", SENT), (2, "b", "y", SENT), (3, "c", "x", SENT), (4, "d", "x", SENT)]
    rows += [(5, "e", "x", early), (6, "f", "X", SENT), (7, "g", None, SENT)]
    return spark.createDataFrame(rows, "batch_id long, file_name string, sender string, sent_at timestamp_ntz")


@pytest.fixture
def table(spark, tmp_path):
    old = (10, SENT, None, Decimal("12.50"), "Here", "C-1", "Failed")
    spark.createDataFrame([old], ORDERS_SCHEMA).write.parquet(str(tmp_path / "old"))
    return OrdersTable.create(spark, str(tmp_path / "t"), base_path=str(tmp_path / "old"))


def ids(table):
    return sorted(r.order_id for r in table.scan().collect())


# Batch 3 has not arrived and batch 4 is rejected. Batches 1, 2 and 5 take turns from order 11 on.
ARRIVED = [(1, "failed", "failed"), (2, "failed", "failed"), (4, "nonsense"), (5, "failed")]
WITHDRAWN = [(1, "a", 2, 11, 14), (3, "c", 0, None, None), (4, "d", 0, None, None)]


def test_only_the_orders_of_withdrawn_batches_go(spark, table, manifest):
    lines = feed(spark, *ARRIVED)
    load.load_feed_append(table, lines.union(lines))
    before = {r.order_id: r for r in table.scan().collect()}
    for _ in range(2):
        assert sorted(map(tuple, load.withdraw_batches(table, manifest, "x", SINCE).collect())) == WITHDRAWN
        assert {r.order_id: r for r in table.scan().collect()} == {i: before[i] for i in (10, 12, 13, 15)}


def test_withdrawn_batches_stay_out_and_their_ids_are_not_reused(spark, table, manifest):
    load.load_feed_append(table, feed(spark, (2, "failed"), (1, "failed", "failed")))
    load.withdraw_batches(table, manifest, "x", SINCE)
    late = feed(spark, (1, "failed", "failed"), (3, "failed"), (4, "failed"), (6, "failed"))
    assert [r.order_id for r in load.load_feed_append(table, late).collect()] == [14]
    assert ids(table) == [10, 12, 14]


def test_files_can_be_refused_before_any_load(spark, table, manifest):
    expected = [(1, "a", 0, None, None), *WITHDRAWN[1:]]
    for _ in range(2):
        assert sorted(map(tuple, load.withdraw_batches(table, manifest, "x", SINCE).collect())) == expected
    load.load_feed_append(table, feed(spark, *ARRIVED))
    assert ids(table) == [10, 11, 12, 13]
    assert load.withdraw_batches(table, manifest, "nobody", SINCE).collect() == []


def test_summary_follows_a_withdrawal(spark, table, manifest, tmp_path):
    summary = DailySummary(table, str(tmp_path / "s"))
    load.load_feed_append(table, feed(spark, *ARRIVED))
    summary.refresh()
    load.withdraw_batches(table, manifest, "x", SINCE)
    assert sorted(summary.refresh().collect()) == sorted(summarise(table.scan()).collect())


def test_orders_of_unknown_origin_are_not_passed_over(spark, table, manifest):
    load.load_feed_append(table, feed(spark, *ARRIVED))
    table.replace(table.appended(), table.ledger().drop("load"), keep_base=True)
    with pytest.raises(ValueError, match="without the batch"):
        load.withdraw_batches(table, manifest, "x", SINCE)


class Stopped(Exception):
    """Stands for a job that ends in the middle."""


@pytest.mark.parametrize("writes", range(1, 6))
def test_a_stop_between_any_two_writes_leaves_whole_contents(spark, table, manifest, monkeypatch, writes):
    def run():
        load.load_feed_append(table, feed(spark, *ARRIVED))
        return sorted(map(tuple, load.withdraw_batches(table, manifest, "x", SINCE).collect()))

    left, write = [writes], DataFrameWriter.parquet

    def stop_before(self, *args, **kwargs):
        left[0] -= 1
        if left[0] == 0:
            raise Stopped
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_before)
    with pytest.raises(Stopped):
        run()
    monkeypatch.undo()
    table.refresh()
    assert ids(table) in ([10], [10, 11, 12, 13, 14, 15])
    assert run() == WITHDRAWN
    assert ids(table) == [10, 12, 13, 15]
