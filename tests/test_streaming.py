"""Streaming intake and aggregations on made-up landing files, with a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from orderpulse.operators.load import write_quarantine
from orderpulse.schema import FEED_SCHEMA
from orderpulse.sources.orders_table import OrdersTable
from orderpulse.streaming import aggregates as agg
from orderpulse.streaming import intake
from orderpulse.streaming.intake import AcceptedLinesSink, OrdersTableSink, read_feed_stream, start_intake

T = dt.datetime(2024, 5, 10, 12, 0, 0)


def _batch(batch_id, received, order_time, n, status="Delivered"):
    """Made-up feed lines of one batch."""
    text = order_time.strftime("%Y-%m-%d %H:%M:%S")
    return [(batch_id, s, received, text, None, "10.00", "Here", "C-1", status) for s in range(1, n + 1)]


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def _run_waves(spark, waves):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    lines = AcceptedLinesSink(f"{work}/accepted")
    outs = {"hourly": f"{work}/hourly", "late": f"{work}/late", "kpis": f"{work}/kpis"}
    for i, files in enumerate(waves):
        for name, rows in files.items():
            _land(spark, landing, f"w{i}-{name}", rows)
        start_intake(read_feed_stream(spark, f"{landing}/*"), lines, f"{work}/ckpt_in").awaitTermination()
        builds = {
            "hourly": (agg.hourly_outcomes, "update"),
            "late": (lambda s: agg.hourly_outcomes(s, late_drop_hours=24), "update"),
            "kpis": (agg.running_kpis, "complete"),
        }
        for key, (build, mode) in builds.items():
            stream = agg.accepted_lines_stream(spark, lines.lines_glob())
            sink = agg.EpochSnapshotSink(outs[key])
            agg.start_aggregation(build(stream), sink, f"{work}/ckpt_{key}", mode).awaitTermination()
    return {
        "hourly": {r["window_start"]: r["total_orders"] for r in agg.latest_rows(spark, outs["hourly"], ["window_start"]).collect()},
        "late": {r["window_start"]: r["total_orders"] for r in agg.latest_rows(spark, outs["late"], ["window_start"]).collect()},
        "kpis": agg.latest_rows(spark, outs["kpis"], []).first(),
    }


def test_relanded_batch_counts_once_and_late_lines_follow_the_watermark(spark):
    a = _batch(1, T, T, 3)
    waves = [
        {"a": a},
        {
            "b": _batch(2, T + dt.timedelta(days=3), T + dt.timedelta(days=3), 2, "Cancelled"),
            "c": _batch(3, T + dt.timedelta(days=3), T - dt.timedelta(days=30), 4),
            "a-again": a,  # the same file landing a second time
            "bad": _batch(4, T + dt.timedelta(days=3), T, 2, "Returned"),
        },
    ]
    got = _run_waves(spark, waves)
    late_hour = (T - dt.timedelta(days=30)).replace(minute=0)
    assert got["hourly"] == {T: 3, T + dt.timedelta(days=3): 2, late_hour: 4}
    assert got["late"] == {T: 3, T + dt.timedelta(days=3): 2}
    k = got["kpis"]
    assert (k["total_orders"], k["delivered_orders"], k["cancelled_orders"]) == (9, 7, 2)


def test_table_sink_appends_each_batch_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-load-")
    landing = f"{work}/landing"
    table = OrdersTable.create(spark, f"{work}/orders")
    sink = OrdersTableSink(table, f"{work}/rejects")
    first = _batch(1, T, T, 3) + _batch(3, T, T, 2, "Returned")
    for i, rows in enumerate([first, first + _batch(2, T + dt.timedelta(hours=1), T, 2)]):
        _land(spark, landing, f"w{i}", rows)
        start_intake(read_feed_stream(spark, f"{landing}/*"), sink, f"{work}/ckpt").awaitTermination()
    ids = sorted((r["order_id"]) for r in table.scan().collect())
    assert ids == [1, 2, 3, 4, 5]
    assert spark.read.parquet(f"{work}/rejects").count() == 2


def test_rejected_file_that_lands_again_is_set_aside_once(spark, tmp_path):
    sink = AcceptedLinesSink(str(tmp_path / "accepted"), quarantine_path=str(tmp_path / "rejects"))
    bad = spark.createDataFrame(_batch(1, T, T, 2, "Returned"), FEED_SCHEMA)
    for epoch in range(2):
        sink(bad, epoch)
    assert spark.read.parquet(str(tmp_path / "rejects" / "*")).count() == 2


def test_only_rejected_lines_are_shuffled_to_set_them_aside_once(spark, tmp_path, monkeypatch, capsys):
    def write_and_explain(rejected, path, mode):
        rejected.explain()
        write_quarantine(rejected, path, mode)

    monkeypatch.setattr(intake, "write_quarantine", write_and_explain)
    sink = AcceptedLinesSink(str(tmp_path / "accepted"), quarantine_path=str(tmp_path / "rejects"))
    bad, good = _batch(1, T, T, 2, "Returned"), _batch(2, T, T, 3)
    sink(spark.createDataFrame(bad * 2 + good * 2, FEED_SCHEMA), 0)
    assert spark.read.parquet(str(tmp_path / "rejects" / "*")).count() == 2
    assert spark.read.parquet(sink.lines_glob()).count() == 3
    plan = capsys.readouterr().out
    assert plan.index("HashAggregate") < plan.index("Exchange") < plan.index("BroadcastHashJoin")
