"""Layouts keep every row and let one-value reads skip the rest."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import kpis, layout
from orderpulse.sources.tables import read_orders


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files_with(df_path_reader, predicate):
    """Distinct data files that hold at least one row matching ``predicate``."""
    return df_path_reader.where(predicate).select(F.input_file_name()).distinct().count()


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return read_orders(spark, sf001)


def test_status_layout_prunes_folders(spark, orders):
    path = tempfile.mkdtemp(prefix="layout-") + "/s"
    copy = layout.layout_by_status(orders, path)
    assert _rows(copy) == _rows(orders)
    part = layout.read_status_slice(spark, path, "Failed")
    assert _rows(part) == _rows(kpis.filter_by_status(orders, "Failed"))
    files = set(r[0] for r in part.select(F.input_file_name()).distinct().collect())
    assert files and all("order_status=Failed" in f for f in files)


@pytest.mark.parametrize("column,value", [("location", "Quellmarsh Central"), ("courier_id", "CR-00004")])
def test_clustered_layouts_skip_files(spark, orders, column, value):
    path = tempfile.mkdtemp(prefix="layout-") + "/c"
    write = layout.layout_by_location if column == "location" else layout.layout_by_courier
    copy = write(orders, path)
    assert _rows(copy) == _rows(orders)
    all_files = spark.read.parquet(path).select(F.input_file_name()).distinct().count()
    holding = _files_with(spark.read.parquet(path), F.col(column) == value)
    assert all_files > 1 and holding < all_files
    # Each file is sorted on the column, so its min/max range is narrow: the
    # ranges of the files overlap only at their edges.
    stats = (
        spark.read.parquet(path)
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
        .orderBy("lo")
        .collect()
    )
    for a, b in zip(stats, stats[1:]):
        assert a["hi"] <= b["lo"]
    got = layout.read_location_slice(spark, path, value) if column == "location" else layout.read_courier_slice(spark, path, value)
    assert _rows(got) == _rows(orders.where(F.col(column) == value))


def test_month_layout_reads_only_its_months(spark, orders):
    path = tempfile.mkdtemp(prefix="layout-") + "/m"
    copy = layout.layout_by_order_time(orders, path)
    assert copy.columns[-1] == "order_month"
    assert _rows(copy.drop("order_month")) == _rows(orders)
    got = layout.read_time_range(spark, path, "2024-03-15 00:00:00", "2024-05-01 00:00:00")
    expected = kpis.in_time_range(orders, "2024-03-15 00:00:00", "2024-05-01 00:00:00")
    assert _rows(got) == _rows(expected)
    files = {r[0] for r in got.select(F.input_file_name()).distinct().collect()}
    assert all(("order_month=2024-03-01" in f) or ("order_month=2024-04-01" in f) for f in files)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "order_month" in plan


def _rows_read(df) -> int:
    """Rows that the scan of ``df`` could not skip."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def curve_copy(spark, orders, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("layout") / "curve")
    assert _rows(layout.layout_by_location_and_time(orders, path)) == _rows(orders)
    return path


def test_one_copy_serves_location_and_time(spark, orders, curve_copy):
    location, start, end = "Quellmarsh Central", "2024-03-15 12:00:00", "2024-04-01 00:00:00"
    there, then = F.col("location") == location, (F.col("order_time") >= start) & (F.col("order_time") < end)
    total = orders.count()
    for options, condition, most in (
        ({"location": location}, there, 0.35),
        ({"start": start, "end": end}, then, 0.35),
        ({"location": location, "start": start, "end": end}, there & then, 0.1),
    ):
        found = layout.read_location_time_range(spark, curve_copy, **options)
        assert _rows(found) == _rows(orders.where(condition)) != []
        assert _rows_read(found) < most * total


def test_orders_move_once_into_the_location_and_time_copy(spark, orders, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        layout._along_curve(orders, 8).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "rangepartitioning" in plan and "SortMergeJoin" not in plan


def test_bloom_filters_skip_what_ranges_of_ids_cannot(spark, orders, curve_copy):
    order_id = orders.agg(F.percentile_approx("order_id", 0.5)).first()[0]
    found = layout.read_orders_by_id(spark, curve_copy, [order_id, order_id, -5])
    assert [r.order_id for r in found.collect()] == [order_id]
    files = spark.read.parquet(curve_copy).groupBy(F.input_file_name()).agg(
        F.min("order_id").alias("lo"), F.max("order_id").alias("hi"), F.count("*").alias("n")
    )
    in_range = files.where((F.col("lo") <= order_id) & (F.col("hi") >= order_id)).agg(F.sum("n")).first()[0]
    assert _rows_read(found) < in_range / 4
    assert layout.read_orders_by_id(spark, curve_copy, []).count() == 0
