"""Alerts for announced feed files that do not arrive in time.

The manifest and the feed are read as streams and meet per batch in keyed
state. Time is the latest send or arrival time seen in either stream; each
awaited batch has a timer that fires once time has passed its due time. State,
timers and written alerts follow the query's checkpoint folder, so a restart
neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderpulse.streaming.aggregates import instant_wall_clock, wall_clock_instant

# Times in state and alerts are microseconds of wall-clock time.
_ALERT = "batch_id long, file_name string, sender string, sent long, due long"
_AWAITED = "file_name string, sender string, sent long, arrived long, raised boolean"


def _micros(c: str) -> Column:
    return F.unix_micros(wall_clock_instant(c))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows of each chunk, so that a large file shuffles few rows."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def missing_batches(manifest: DataFrame, feed: DataFrame, max_wait_mins: int = 15, disorder: str = "0 seconds") -> DataFrame:
    """Stream of announced batches without a line by ``max_wait_mins`` after they were sent.

    Both streams must come in time order, up to ``disorder``; what is older is
    dropped, and alerts wait that much longer. A batch gets one alert, also if
    it arrives later. Files that arrive before they are sent count as arrived;
    unannounced ones raise nothing. State holds one small row for each batch that
    is awaited, was late, or arrived without an open announcement.
    """
    wait = max_wait_mins * 60_000_000

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        name, sender, sent, arrived, raised = state.get if state.exists else (None, None, None, None, False)
        for rows in () if state.hasTimedOut else frames:
            announced = rows[rows["sent"].notna()]
            if len(announced):
                name, sender, sent = announced["file_name"].iloc[0], announced["sender"].iloc[0], int(announced["sent"].iloc[0])
            if rows["arrived"].notna().any():
                first = int(rows["arrived"].min())
                arrived = first if arrived is None else min(arrived, first)

        if sent is not None and not raised:
            due, now = sent + wait, state.getCurrentWatermarkMs()
            if arrived is not None and arrived <= due:
                state.remove()
                return
            if state.hasTimedOut or arrived is not None or due < now * 1000:
                raised = True
                yield pd.DataFrame({"batch_id": [key[0]], "file_name": [name], "sender": [sender], "sent": [sent], "due": [due]})
            else:
                state.setTimeoutTimestamp(max(due // 1000, now))
        state.update((name, sender, sent, arrived, raised))

    announced = manifest.select("batch_id", "file_name", "sender", _micros("sent_at").alias("sent"))
    received = feed.select("batch_id", _micros("received_at").alias("arrived")).mapInArrow(_distinct, "batch_id long, arrived long")
    events = announced.unionByName(received, allowMissingColumns=True)
    alerts = (
        events.withColumn("at", F.timestamp_micros(F.coalesce("sent", "arrived")))
        .withWatermark("at", disorder)
        .groupBy("batch_id")
        .applyInPandasWithState(watch, _ALERT, _AWAITED, "append", GroupStateTimeout.EventTimeTimeout)
    )
    sent_at, due_at = (instant_wall_clock(F.timestamp_micros(c)).alias(f"{c}_at") for c in ("sent", "due"))
    return alerts.select("batch_id", "file_name", "sender", sent_at, due_at)


def start_alerts(alerts: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start writing alerts to the Parquet folder ``path``, each exactly once."""
    writer = alerts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)
