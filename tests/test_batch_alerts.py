"""Alerts for announced batches that do not arrive, over made-up files and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from orderpulse.schema import BATCHES_SCHEMA, FEED_SCHEMA
from orderpulse.streaming.alerts import missing_batches, start_alerts

NOON = dt.datetime(2024, 5, 10, 12, 0, 0)


def _at(minutes: int) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_each_late_batch_gets_one_alert_once_its_time_has_passed(spark):
    work = tempfile.mkdtemp(prefix="alerts-")
    # Per run: announced (batch, minute sent) and received (batch, minute, lines).
    runs = [
        ([(1, 0), (2, 1), (3, 2), (4, 3)], [(1, 5, 3), (9, 6, 2), (5, 7, 1)]),
        ([(5, 8)], [(2, 16, 4), (3, 18, 2)]),
        ([(6, 30)], [(4, 31, 1), (1, 32, 3)]),
        ([(7, 45)], []),
        ([(8, 46)], [(4, 47, 1)]),
    ]
    seen = []
    for i, (sent, received) in enumerate(runs):
        manifest = [{"batch_id": b, "file_name": f"f{b}", "sent_at": _at(m), "declared_rows": None, "sender": "s"} for b, m in sent]
        lines = [(b, s, _at(m), *[None] * 6) for b, m, n in received for s in range(1, n + 1)]
        spark.createDataFrame([tuple(r[f] for f in BATCHES_SCHEMA.names) for r in manifest], BATCHES_SCHEMA).write.parquet(f"{work}/m/{i}")
        spark.createDataFrame(lines, FEED_SCHEMA).write.parquet(f"{work}/f/{i}")
        streams = [spark.readStream.schema(s).parquet(f"{work}/{d}/*") for s, d in ((BATCHES_SCHEMA, "m"), (FEED_SCHEMA, "f"))]
        start_alerts(missing_batches(*streams), f"{work}/alerts", f"{work}/ckpt").awaitTermination()
        seen.append(sorted(r.batch_id for r in spark.read.parquet(f"{work}/alerts").collect()))
    # Batch 2 arrives at its due time; 3 a minute late; 4 long after; 5 before it was sent; 6 is due at minute 45, not yet passed then.
    assert seen == [[], [3], [3, 4], [3, 4], [3, 4, 6]]
    alert = spark.read.parquet(f"{work}/alerts").where("batch_id = 3").first()
    assert tuple(alert) == (3, "f3", "s", _at(2), _at(17))
