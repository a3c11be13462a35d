"""Load behaviour of the versioned orders table, on made-up feed batches."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from orderpulse.operators import load
from orderpulse.schema import FEED_SCHEMA
from orderpulse.sources.orders_table import OrdersTable
from orderpulse.sources.tables import read_orders, table_path

RECEIVED = dt.datetime(2024, 6, 1, 12, 0, 0)


def _feed(spark, batches):
    """batches: {batch_id: (received offset hours, n lines, bad?)}. Made-up lines for the test."""
    rows = []
    for b, (hours, n, bad) in batches.items():
        for s in range(1, n + 1):
            status = "Returned" if bad and s == n else "delivered"
            rows.append(
                (b, s, RECEIVED + dt.timedelta(hours=hours), "2024-05-01 10:00:00", None, "12.5", "Here", "C-1", status)
            )
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture()
def table(spark):
    return OrdersTable.create(spark, tempfile.mkdtemp(prefix="orders-") + "/t")


def test_append_continues_ids_and_skips_loaded_batches(spark, table, tmp_path):
    feed1 = _feed(spark, {1: (0, 3, False), 2: (1, 2, True), 3: (2, 2, False)})
    first = load.load_feed_append(table, feed1, quarantine_path=str(tmp_path / "q"))
    assert sorted(r["order_id"] for r in first.collect()) == [1, 2, 3, 4, 5]
    assert {r["order_status"] for r in first.collect()} == {"Delivered"}
    assert spark.read.parquet(str(tmp_path / "q")).count() == 2  # both lines of the rejected batch
    # A rerun of the same feed appends nothing.
    assert load.load_feed_append(table, feed1).count() == 0
    feed2 = _feed(spark, {3: (2, 2, False), 4: (5, 1, False)})
    second = load.load_feed_append(table, feed2)
    assert [r["order_id"] for r in second.collect()] == [6]
    assert table.scan().count() == 6


def test_truncate_restarts_ids(spark, table):
    load.load_feed_append(table, _feed(spark, {1: (0, 4, False)}))
    result = load.truncate_orders(table).first()
    assert (result["rows_before"], result["rows_after"]) == (4, 0)
    assert table.scan().columns == ["order_id", "order_time", "delivery_time", "order_value", "location", "courier_id", "order_status"]
    again = load.load_feed_append(table, _feed(spark, {1: (0, 2, False)}))
    assert sorted(r["order_id"] for r in again.collect()) == [1, 2]


def test_reload_is_repeatable_and_failure_keeps_old_rows(spark, table):
    feed = _feed(spark, {1: (0, 2, False), 2: (1, 3, False)})
    first = sorted(tuple(r) for r in load.reload_orders_from_feed(table, feed).collect())
    second = sorted(tuple(r) for r in load.reload_orders_from_feed(table, feed).collect())
    assert first == second and [r[0] for r in first] == [1, 2, 3, 4, 5]

    def refuse(staged):
        raise load.BatchRejected("refused for the test")

    with pytest.raises(load.BatchRejected):
        table.replace(table.scan().limit(1), table.ledger().drop("load"), validate=refuse)
    assert sorted(tuple(r) for r in table.scan().collect()) == first
    # A table created after the failed attempt still numbers from where it was.
    assert table.next_order_id() == 6


def test_table_over_stored_orders_reads_in_place(spark, sf0001):
    base = table_path(sf0001, "delivery_orders")
    t = OrdersTable.create(spark, tempfile.mkdtemp(prefix="orders-") + "/t", base_path=base)
    assert t.scan().count() == read_orders(spark, sf0001).count()
    top = read_orders(spark, sf0001).agg({"order_id": "max"}).first()[0]
    assert t.next_order_id() == top + 1


def test_registered_view_answers_sql(spark, table):
    load.load_feed_append(table, _feed(spark, {1: (0, 3, False)}))
    table.register("orders_under_test")
    n = spark.sql("SELECT count(*) AS n FROM orders_under_test WHERE order_status = 'Delivered'").first()["n"]
    assert n == 3
