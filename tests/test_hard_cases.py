"""Cases worked out by hand: restarts, changed sources, clock changes, ties and rule breaches.

All orders and feed lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpulse.functions.times import processing_minutes
from orderpulse.operators import diagnosis, load, models, quality, timeseries
from orderpulse.plans import layout_jobs
from orderpulse.schema import FEED_SCHEMA, ORDERS_SCHEMA
from orderpulse.sources.orders_table import OrdersTable
from orderpulse.streaming.intake import AcceptedLinesSink

T0 = dt.datetime(2024, 3, 10, 1, 30)


def orders(spark, rows):
    """rows: (minutes after T0, minutes to delivery or None, location, courier, status)."""
    out = [
        (i, T0 + dt.timedelta(minutes=at), None if took is None else T0 + dt.timedelta(minutes=at + took), Decimal("9.50"), loc, who, status)
        for i, (at, took, loc, who, status) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(out, ORDERS_SCHEMA)


def feed(spark, batches):
    """batches: {batch id: statuses of its lines}."""
    received = dt.datetime(2024, 6, 1)
    rows = [
        (b, n, received, "2024-05-01 10:00:00", None, "12.5", "Here", "C-1", status)
        for b, statuses in batches.items()
        for n, status in enumerate(statuses, 1)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_minutes_ignore_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = orders(spark, [(0, 60, "a", "c", "Delivered"), (40, 55, "a", "c", "Delivered")])
        assert [r[0] for r in rows.select(processing_minutes()).collect()] == [60, 55]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rewritten_source_gives_fresh_slices(spark, tmp_path):
    path = tmp_path / "delivery_orders.parquet"
    rows = orders(spark, [(0, None, "a", "c", "Failed"), (1, 5, "a", "c", "Delivered")]).toPandas()
    rows["order_value"] = rows["order_value"].astype(object)
    for statuses, failed in ((["Failed", "Delivered"], 1), (["Delivered", "Delivered"], 0)):
        rows["order_status"] = statuses
        rows.astype({"order_time": "datetime64[us]", "delivery_time": "datetime64[us]"}).to_parquet(path)
        spark.catalog.refreshByPath(str(path))
        assert layout_jobs.read_status_slice(spark, str(tmp_path), "Failed").count() == failed


def test_half_written_epoch_is_written_again(spark, tmp_path):
    sink = AcceptedLinesSink(str(tmp_path / "s"))
    (tmp_path / "s" / "lines" / "e000000000000" / "_temporary").mkdir(parents=True)
    (tmp_path / "s" / "batches" / "e000000000000" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        sink(feed(spark, {1: ["delivered"] * 3}), 0)
        assert spark.read.parquet(f"{tmp_path}/s/lines/e000000000000").count() == 3
    sink(feed(spark, {1: ["delivered"] * 3}), 1)
    assert spark.read.parquet(f"{tmp_path}/s/lines/e000000000001").count() == 0


def test_ledger_is_one_file_and_rejects_are_stored_once(spark, tmp_path):
    table = OrdersTable.create(spark, str(tmp_path / "t"))
    lines = feed(spark, {b: ["delivered", "failed"] for b in range(40)} | {99: ["nonsense"]}).repartition(7)
    for _ in range(2):
        load.load_feed_append(table, lines, str(tmp_path / "rejects"))
    assert len(list((tmp_path / "t" / "_ledger" / "gen=0" / "load=1").glob("*.parquet"))) == 1
    assert table.scan().count() == 80
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


def test_rebuild_reports_the_new_table(spark, tmp_path):
    lines = feed(spark, {1: ["delivered", "cancelled", "failed"], 2: ["nonsense", "delivered"]})
    row = load.rebuild_dashboard(spark, "rebuilt_orders", str(tmp_path / "t"), lines.union(lines)).first()
    assert tuple(row) == (1, 1, 3, 1, 1, Decimal("33.33"), Decimal("33.33"), None)


def test_every_audit_rule_can_fire(spark):
    text, time = "x" * 101, T0
    rows = [
        (1, time, None, Decimal(1), "a", "c", "Failed"),
        (1, time, None, Decimal(1), "a", "c", "Failed"),
        (2, None, None, Decimal(1), "a", "c", "Failed"),
        (3, time, None, Decimal(1), "a", "c", "Lost"),
        (4, time, None, Decimal(1), text, "c", "Failed"),
        (5, time, time, Decimal(1), "a", "c", "Delivered"),
        (6, time, None, Decimal(0), "a", "c", "Failed"),
    ]
    nullable = ORDERS_SCHEMA.fromJson(ORDERS_SCHEMA.jsonValue())
    for field in nullable.fields:
        field.nullable = True
    found = quality.audit_stored_orders(spark.createDataFrame(rows, nullable)).collect()
    assert sorted(map(tuple, found)) == [
        (1, "primary_key"), (2, "not_null"), (3, "status_domain"), (4, "text_length"), (5, "delivery_after_order"), (6, "positive_value"),
    ]


def test_flat_ratios_have_no_anomaly(spark):
    day = 24 * 60
    rows = [(d * day + i, 5, "a", "c", "Delivered" if i else "Failed") for d in range(20) for i in range(10)]
    days = timeseries.kpi_anomaly_days(orders(spark, rows)).collect()
    assert len(days) == 13 and not any(r.is_anomaly for r in days)
    assert {(r.baseline_mean, r.baseline_sd) for r in days} == {(0.9, 0.0)}


def test_equal_couriers_fill_all_clusters_and_models_work_without_history(spark):
    rows = orders(spark, [(i, 5, "a", f"c{i % 6}", "Delivered") for i in range(12)])
    clusters = models.courier_profile_clusters(rows, k=3, min_orders=2).collect()
    assert len(clusters) == 6 and {r.cluster for r in clusters} == {0, 1, 2}
    assert {r.p_not_delivered for r in models.predict_order_outcome(rows, cutoff="2024-01-01").collect()} == {0.5}


def test_repeat_failures_compare_courier_and_address(spark):
    rows = [(0, None, "x", "a", "Failed")] * 2 + [(0, 5, "x", "a", "Delivered"), (0, 5, "y", "a", "Delivered")]
    rows += [(0, None, "x", "b", "Failed"), (0, 5, "x", "b", "Delivered"), (0, None, "z", "d", "Failed"), (0, None, "z", "d", "Failed")]
    found = sorted(map(tuple, diagnosis.courier_repeat_failures(orders(spark, rows)).collect()))
    assert found == [
        ("a", "x", 3, 2, Decimal("66.67"), Decimal("0.00"), Decimal("50.00")),
        ("d", "z", 2, 2, Decimal("100.00"), None, None),
    ]


def test_change_drivers_sum_to_the_change(spark):
    month = 31 * 24 * 60
    rows = [(0, 5, "x", "a", "Delivered"), (0, None, "x", "a", "Failed"), (0, 5, "y", "a", "Delivered"), (0, 5, "y", "a", "Delivered")]
    rows += [(month, 5, "x", "a", "Delivered"), (month, None, "z", "a", "Failed")]
    found = {r.location: r for r in diagnosis.fulfillment_change_drivers(orders(spark, rows)).collect()}
    assert {k: (r.orders, r.previous_orders) for k, r in found.items()} == {"x": (1, 2), "y": (0, 2), "z": (1, 0)}
    assert found["x"].rate_effect == pytest.approx(25) and found["x"].mix_effect == pytest.approx(0)
    assert found["y"].rate_effect == 0 and found["y"].mix_effect == pytest.approx(-12.5)
    assert found["z"].rate_effect == pytest.approx(-37.5)
    assert sum(r.rate_effect + r.mix_effect for r in found.values()) == pytest.approx(50 - 75)


def test_peak_counts_orders_open_at_the_same_moment(spark):
    rows = [(0, 10, "x", "a", "Delivered"), (5, 10, "x", "a", "Delivered"), (10, 3, "x", "a", "Delivered"), (6, 1, "x", "a", "Failed")]
    assert [tuple(r) for r in diagnosis.location_peak_open_orders(orders(spark, rows)).collect()] == [
        ("x", 3, 2, T0 + dt.timedelta(minutes=5))
    ]


def test_peak_counts_orders_left_open_from_earlier_days(spark):
    day = 24 * 60
    rows = [(0, 3 * day, "x", "a", "Delivered"), (5, 1, "x", "a", "Delivered"), (2 * day, 9, "x", "a", "Delivered"), (2 * day + 1, 9, "x", "a", "Delivered")]
    assert [tuple(r) for r in diagnosis.location_peak_open_orders(orders(spark, rows)).collect()] == [
        ("x", 4, 3, T0 + dt.timedelta(days=2, minutes=1))
    ]


def test_busy_location_is_spread_over_tasks(spark):
    rows = [(d * 24 * 60, 5, "x", "a", "Delivered") for d in range(60)]
    days = diagnosis._daily_peaks(orders(spark, rows), rows_per_task=5)
    assert days.count() == 60
    assert days.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 20


def test_identical_orders_are_grouped_in_more_tasks_the_more_rows(spark):
    rows = orders(spark, [(i // 2, 5, "x", "a", "Delivered") for i in range(100)])
    found = quality.identical_order_rows(rows, rows_per_task=5)
    assert found.count() == 50
    assert found.rdd.getNumPartitions() == 20


def test_location_variants_differ_only_in_case_space_or_accents(spark):
    names = ["Café Nord", "CAFE NORD ", "Cafe Sud", "Other"]
    found = quality.location_name_variants(orders(spark, [(0, 5, n, "a", "Delivered") for n in names])).collect()
    assert any("Café Nord" in str(r) for r in found) and not any("Other" in str(r) or "Sud" in str(r) for r in found)
