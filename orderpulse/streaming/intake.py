"""Streaming intake of feed files: validate whole batches, exactly once.

Feed files land in a folder; ``read_feed_stream`` reads them as they arrive
with the feed's explicit all-text schema. Each micro-batch is handled in
``foreachBatch`` as a static DataFrame, with the same batch-load code as the
batch jobs (conform, check every batch as a whole, quarantine rejects):

- ``AcceptedLinesSink`` appends the conformed lines of accepted batches to a
  lines folder (one sub-folder per epoch) and records the ids of all judged
  batches in a ledger; a batch whose file lands again is skipped, whether it
  was accepted or rejected. Running aggregations
  stream from that folder (``orderpulse.streaming.aggregates``).
- ``OrdersTableSink`` appends accepted batches to an ``OrdersTable``,
  continuing its ids; the table's own ledger skips batches loaded before,
  and the quarantine table takes each rejected batch once.

Replays are harmless: Spark re-runs an epoch only if its commit was not
recorded, and each sink detects output already committed for that epoch
(or for its batches) and does not write it twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.operators.batches import accepted_lines, batch_verdicts, flagged_lines, rejected_lines
from orderpulse.operators.feed import line_rule_flags
from orderpulse.operators.load import load_feed_append, write_quarantine
from orderpulse.schema import FEED_SCHEMA, ORDER_VALUE_TYPE
from orderpulse.sources.orders_table import OrdersTable

# Conformed lines of accepted batches, as written by AcceptedLinesSink.
ACCEPTED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("order_time", T.TimestampNTZType(), True),
        T.StructField("delivery_time", T.TimestampNTZType(), True),
        T.StructField("order_value", ORDER_VALUE_TYPE, True),
        T.StructField("location", T.StringType(), True),
        T.StructField("courier_id", T.StringType(), True),
        T.StructField("order_status", T.StringType(), True),
    ]
)


def read_feed_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed lines from Parquet files landing under ``landing_glob``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_glob)


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True when a committed Parquet output is readable at ``path``."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished file, not just a folder."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _epoch_dir(root: str, epoch: int) -> str:
    return f"{root}/e{epoch:012d}"


_LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), True)])


class AcceptedLinesSink:
    """foreachBatch sink: accepted, first-arrival, conformed lines per epoch."""

    def __init__(self, root: str, quarantine_path: str | None = None):
        self.root = root.rstrip("/")
        self.lines_dir = f"{self.root}/lines"
        self.ledger_dir = f"{self.root}/batches"
        self.quarantine_path = quarantine_path

    def lines_glob(self) -> str:
        """Glob a downstream file stream reads the accepted lines from."""
        return f"{self.lines_dir}/*"

    def seen_batches(self, spark: SparkSession) -> DataFrame:
        """batch_id of every batch judged so far, once for each epoch in which its file landed."""
        if not _exists(spark, f"{self.ledger_dir}/*", _LEDGER_SCHEMA):
            return spark.createDataFrame([], _LEDGER_SCHEMA)
        return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.ledger_dir}/*")

    def __call__(self, micro_batch: DataFrame, epoch_id: int) -> None:
        spark = micro_batch.sparkSession
        out = _epoch_dir(self.lines_dir, epoch_id)
        ledger = _epoch_dir(self.ledger_dir, epoch_id)
        # The ledger's single file marks the epoch as written. Without it, what
        # a stopped run has left of the lines is written over.
        if not _committed(spark, ledger):
            # Copies of a line break the same rules, so batches are judged with them,
            # and only the rejected lines are shuffled to drop copies among them.
            received = line_rule_flags(micro_batch)
            verdicts = batch_verdicts(received).join(self.seen_batches(spark), "batch_id", "left_anti")
            if self.quarantine_path:
                rejected = rejected_lines(received, verdicts).distinct()
                write_quarantine(rejected, _epoch_dir(self.quarantine_path, epoch_id), "overwrite")
            lines = accepted_lines(flagged_lines(micro_batch), verdicts)
            lines.select(*[f.name for f in ACCEPTED_LINES_SCHEMA.fields]).write.mode("overwrite").parquet(out)
            micro_batch.select("batch_id").distinct().coalesce(1).write.mode("overwrite").parquet(ledger)


class OrdersTableSink:
    """foreachBatch sink: append accepted batches to an orders table."""

    def __init__(self, table: OrdersTable, quarantine_path: str | None = None):
        self.table = table
        self.quarantine_path = quarantine_path

    def __call__(self, micro_batch: DataFrame, epoch_id: int) -> None:
        # The table's ledger and the quarantine table skip batches of earlier (or replayed) epochs.
        load_feed_append(self.table, micro_batch, self.quarantine_path)


def start_intake(
    stream: DataFrame, sink, checkpoint: str, available_now: bool = True, processing_time: str | None = None
):
    """Start a foreachBatch intake query with its own checkpoint folder."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def status_count(name: str) -> F.Column:
    """Count of lines whose conformed status is ``name``."""
    return F.count(F.when(F.col("order_status") == F.lit(name), F.lit(1)))
