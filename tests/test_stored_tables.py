"""The catalog table, its rules, and the summary that follows its loads."""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import load
from orderpulse.operators.daily_summary import DailySummary, summarise
from orderpulse.schema import ORDERS_SCHEMA
from orderpulse.sources import catalog_table
from orderpulse.sources.orders_table import OrdersTable
from orderpulse.sources.tables import ORDERS_TABLE, read_feed, table_path

T0 = datetime(2024, 1, 1, 10)


@pytest.fixture
def database():
    return f"orders_{uuid.uuid4().hex[:8]}"


def order(order_id, status="Failed", value=1, location="a", delivered=None):
    return (order_id, T0, delivered, Decimal(value), location, "c", status)


def test_create_replaces_any_table_with_an_empty_typed_one(spark, tmp_path, database):
    first = load.create_orders(spark, database, str(tmp_path)).collect()
    assert spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.orders")
    catalog_table.append_rows(spark, f"{database}.orders", spark.createDataFrame([order(1)], ORDERS_SCHEMA))
    assert spark.table(f"{database}.orders").count() == 1
    assert load.create_orders(spark, database, str(tmp_path)).collect() == first
    assert tuple(first[3]) == (4, "order_value", "decimal(10,2)", True, 0)
    assert [r.column_name for r in first if not r.required] == ["delivery_time"]


def test_writes_that_break_a_rule_are_refused_whole(spark, tmp_path, database):
    table = catalog_table.create_table(spark, database, str(tmp_path))
    catalog_table.append_rows(spark, table, spark.createDataFrame([order(1), order(2)], ORDERS_SCHEMA))
    breaking = {
        "primary_key": [order(2)],
        "status_domain": [order(3, status="Lost")],
        "text_length": [order(3, location="x" * 101)],
        "delivery_after_order": [order(3, delivered=T0)],
        "positive_value": [order(3, value=0)],
    }
    for rule, rows in breaking.items():
        rows = spark.createDataFrame([order(9), *rows], ORDERS_SCHEMA)
        with pytest.raises(catalog_table.RuleBroken, match=rule):
            catalog_table.append_rows(spark, table, rows)
    again = spark.createDataFrame([order(5), order(5)], ORDERS_SCHEMA)
    for write in (catalog_table.append_rows, catalog_table.replace_contents):
        with pytest.raises(catalog_table.RuleBroken, match="primary_key"):
            write(spark, table, again)
    assert sorted(r.order_id for r in spark.table(table).collect()) == [1, 2]


def test_rules_are_enforced_on_a_table_written_without_them(spark, tmp_path, database):
    rows = [order(1), order(2), order(2, value=3), order(4, status="Lost", value=0), order(None), order(None), order(7, location=None)]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    schema = "order_id long, order_time timestamp_ntz, delivery_time timestamp_ntz, order_value decimal(10,2), location string, courier_id string, order_status string"
    spark.createDataFrame(rows, schema).write.option("path", f"{tmp_path}/old").saveAsTable(f"{database}.orders")
    for _ in range(2):
        moved = load.enforce_order_rules(spark, f"{database}.orders", f"{tmp_path}/rejects").collect()
        assert sorted((str(r.order_id), r.broken_rules) for r in moved) == [
            ("2", ["primary_key"]),
            ("2", ["primary_key"]),
            ("4", ["status_domain", "positive_value"]),
            ("7", ["not_null"]),
            ("None", ["not_null"]),
            ("None", ["not_null"]),
        ]
        assert [r.order_id for r in spark.table(f"{database}.orders").collect()] == [1]
    with pytest.raises(catalog_table.RuleBroken):
        catalog_table.append_rows(spark, f"{database}.orders", spark.createDataFrame([order(8, value=-1)], ORDERS_SCHEMA))


class Stopped(Exception):
    """Stands for a job that ends in the middle."""


@pytest.mark.parametrize("writes", range(1, 6))
def test_summary_survives_a_stop_between_any_two_writes(spark, sf0001, tmp_path, monkeypatch, writes):
    from pyspark.sql import DataFrameWriter

    table = OrdersTable.create(spark, str(tmp_path / "t"), base_path=table_path(sf0001, ORDERS_TABLE))
    summary, feed = DailySummary(table, str(tmp_path / "s")), read_feed(spark, sf0001)
    summary.refresh()

    def run():
        load.load_feed_append(table, feed, str(tmp_path / "rejects"))
        return summary.refresh()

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
    for _ in range(2):
        found = sorted(map(tuple, run().collect()), key=str)
        assert found == sorted(map(tuple, summarise(table.scan()).collect()), key=str)
    assert table.appended().count() > 0


def test_later_refreshes_read_new_loads_only(spark, sf0001, tmp_path, monkeypatch):
    table = OrdersTable.create(spark, str(tmp_path / "t"), base_path=table_path(sf0001, ORDERS_TABLE))
    summary = DailySummary(table, str(tmp_path / "s"))
    before = summary.refresh().agg(F.sum("total_orders")).first()[0]
    rows = load.load_feed_append(table, read_feed(spark, sf0001), str(tmp_path / "rejects")).count()
    monkeypatch.setattr(OrdersTable, "scan", lambda self: pytest.fail("old orders were read again"))
    assert summary.refresh().agg(F.sum("total_orders")).first()[0] == before + rows
