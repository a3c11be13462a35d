"""Running KPIs over the stream of accepted feed lines.

The accepted lines written by ``AcceptedLinesSink`` are read as a file
stream and aggregated with Spark's stateful streaming aggregation, whose
state lives in the query's checkpoint folder and survives restarts:

- ``running_kpis``: one global row, emitted in complete mode;
- ``hourly_outcomes``: per clock hour of order time, update mode; with
  ``late_drop_hours`` a watermark on order time drops lines that arrive
  more than that far behind the latest order time seen (and evicts old
  hours from the state);
- ``courier_daily_counts``: per courier and order date, update mode.

Results go through ``EpochSnapshotSink``: each epoch's emitted rows are
written to their own folder (overwritten if the epoch is replayed), and
``latest_rows`` reads the newest value of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.times import elapsed
from orderpulse.functions import exact_ratio, percent, processing_minutes
from orderpulse.operators.kpis import timed_condition
from orderpulse.schema import CANCELLED, DELIVERED
from orderpulse.streaming.intake import ACCEPTED_LINES_SCHEMA, status_count

EPOCH = "_epoch"


def accepted_lines_stream(spark: SparkSession, lines_glob: str) -> DataFrame:
    """File stream of accepted lines, with their explicit schema."""
    return spark.readStream.schema(ACCEPTED_LINES_SCHEMA).parquet(lines_glob)


def running_kpis(lines: DataFrame) -> DataFrame:
    """The dashboard row over every accepted line so far (complete mode)."""
    timed = timed_condition()
    agg = lines.agg(
        F.count(F.lit(1)).alias("total_orders"),
        status_count(DELIVERED).alias("delivered_orders"),
        status_count(CANCELLED).alias("cancelled_orders"),
        F.count(F.when(timed, F.lit(1))).alias("_timed"),
        F.sum(F.when(timed, processing_minutes())).alias("_minutes"),
    )
    return agg.select(
        "total_orders",
        F.when(F.col("total_orders") > 0, F.col("delivered_orders")).alias("delivered_orders"),
        F.when(F.col("total_orders") > 0, F.col("cancelled_orders")).alias("cancelled_orders"),
        percent("delivered_orders", "total_orders").alias("fulfillment_rate_pct"),
        percent("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        exact_ratio("_minutes", "_timed", out="decimal(18,2)").alias("avg_processing_time_mins"),
    )


def _epoch_ntz() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(c: str) -> F.Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP of the same reading in UTC.

    Watermarks need an instant type. Going through microseconds since the
    epoch keeps the mapping independent of the session time zone (no
    daylight-saving gaps or overlaps).
    """
    return F.timestamp_micros(elapsed(_epoch_ntz(), c, "interval '0.000001' second"))


def instant_wall_clock(c: F.Column) -> F.Column:
    """Inverse of ``wall_clock_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())


def hourly_outcomes(lines: DataFrame, late_drop_hours: int | None = None) -> DataFrame:
    """Orders and outcomes per clock hour of order time (update mode).

    With ``late_drop_hours`` the event time carries a watermark that far
    behind the latest order time seen: lines older than it are dropped and
    finished hours leave the state.
    """
    if late_drop_hours is None:
        window = F.window("order_time", "1 hour")
        start = F.col("w.start")
    else:
        lines = lines.withColumn("_event", wall_clock_instant("order_time")).withWatermark(
            "_event", f"{late_drop_hours} hours"
        )
        window = F.window("_event", "1 hour")
        start = instant_wall_clock(F.col("w.start"))
    agg = lines.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        status_count(DELIVERED).alias("delivered_orders"),
        status_count(CANCELLED).alias("cancelled_orders"),
    )
    return agg.select(start.alias("window_start"), "total_orders", "delivered_orders", "cancelled_orders")


def courier_daily_counts(lines: DataFrame) -> DataFrame:
    """Orders and deliveries per courier and order date (update mode)."""
    return lines.groupBy("courier_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), status_count(DELIVERED).alias("delivered_orders")
    )


class EpochSnapshotSink:
    """foreachBatch sink writing each epoch's emitted rows to its own folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, rows: DataFrame, epoch_id: int) -> None:
        rows.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.root}/e{epoch_id:012d}"
        )


def start_aggregation(result: DataFrame, sink: EpochSnapshotSink, checkpoint: str, mode: str, available_now: bool = True):
    """Start a stateful aggregation query writing through ``sink``."""
    writer = result.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Newest emitted value of every key (every row of the last epoch without keys)."""
    emitted = spark.read.parquet(f"{root.rstrip('/')}/*")
    values = [c for c in emitted.columns if c != EPOCH and c not in keys]
    if not keys:
        last = emitted.agg(F.max(EPOCH).alias(EPOCH))
        return emitted.join(last, EPOCH).select(*values)
    newest = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
    return emitted.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").select(*keys, *values)
