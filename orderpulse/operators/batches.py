"""Feed batches: judging whole batches, quarantining rejects, reconciling files.

A batch (one received file) loads all or nothing: it is accepted only when
none of its lines breaks an integrity rule. Judging is a keyed aggregation
on batch_id with partial aggregation, so a very large batch is counted in
parallel; the verdicts (one small row per batch) then go to every task that
holds lines, so the lines are not shuffled again and a very large batch
stays spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import elapsed
from orderpulse.operators.feed import broken_rules, distinct_lines, line_rule_flags
from orderpulse.operators.ordered import global_row_number
from orderpulse.schema import ORDER_COLUMNS, RULES

# Count column reported for each rule, in rule order.
RULE_COUNT_COLUMNS = {
    "cast_error": "cast_error_lines",
    "not_null": "null_lines",
    "status_domain": "status_lines",
    "text_length": "length_lines",
    "delivery_after_order": "delivery_order_lines",
    "positive_value": "value_lines",
}

ARRIVAL_ORDER = ["received_at", "batch_id", "seq"]


def flagged_lines(feed: DataFrame) -> DataFrame:
    """Distinct feed lines with conformed values and rule flags."""
    return line_rule_flags(distinct_lines(feed))


def batch_verdicts(flagged: DataFrame) -> DataFrame:
    """One row per batch: line count, lines breaking each rule, and ``accepted``."""
    counts = [F.count(F.when(F.col(r), F.lit(1))).alias(RULE_COUNT_COLUMNS[r]) for r in RULES]
    agg = flagged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"), *counts)
    ok: Column = F.lit(True)
    for r in RULES:
        ok = ok & (F.col(RULE_COUNT_COLUMNS[r]) == 0)
    return agg.withColumn("accepted", ok)


def validate_feed_batches(feed: DataFrame) -> DataFrame:
    """Check every received batch against the integrity rules."""
    # Verdicts need no text: flag every line first, then drop copies by key and flags.
    return batch_verdicts(line_rule_flags(feed).select("batch_id", "seq", *RULES).distinct())


def _with_verdict(flagged: DataFrame, verdicts: DataFrame) -> DataFrame:
    return flagged.join(F.broadcast(verdicts.select("batch_id", "accepted")), "batch_id")


def rejected_lines(flagged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every line of a rejected batch, raw text as received plus the rules it breaks."""
    joined = _with_verdict(flagged, verdicts).where(~F.col("accepted"))
    return joined.select(
        "batch_id",
        "seq",
        "received_at",
        *[F.col(f"raw_{c}").alias(c) for c in ["order_time", "delivery_time", "order_value", "location", "courier_id", "order_status"]],
        broken_rules().alias("reasons"),
    )


def quarantine_rejected_rows(feed: DataFrame) -> DataFrame:
    """Lines of rejected batches, clean lines included, with their reasons."""
    flagged = flagged_lines(feed)
    return rejected_lines(flagged, batch_verdicts(flagged))


def accepted_lines(flagged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Conformed lines of accepted batches, with batch_id, seq and received_at."""
    joined = _with_verdict(flagged, verdicts).where(F.col("accepted"))
    return joined.select("batch_id", "seq", "received_at", *[c for c in ORDER_COLUMNS if c != "order_id"])


def number_lines(lines: DataFrame, start: int | Column = 1, num_segments: int | None = None) -> DataFrame:
    """Number distinct lines consecutively in arrival order as ``order_id``.

    Arrival order is (received_at, batch_id, seq), a total order over
    distinct lines, so the ids do not depend on how the input is split.
    """
    return global_row_number(lines, ARRIVAL_ORDER, name="order_id", start=start, num_segments=num_segments)


def assign_order_ids(feed: DataFrame, start: int = 1, num_segments: int | None = None) -> DataFrame:
    """New order ids for every distinct feed line, whatever its content."""
    lines = feed.select("batch_id", "seq", "received_at").distinct()
    return number_lines(lines, start, num_segments).select("batch_id", "seq", "order_id")


def batch_reconciliation(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Announced batches against received ones and their declared line counts.

    ``state`` is the first that applies: missing (announced, no lines),
    unannounced (lines, no manifest row), undeclared (no declared count),
    mismatch (declared count differs from distinct lines), ok.
    """
    received = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received_lines"), F.count_distinct("seq").alias("distinct_lines")
    )
    manifest = batches.select("batch_id", "declared_rows", F.lit(True).alias("_announced"))
    joined = manifest.join(received, "batch_id", "full_outer")
    state = (
        F.when(F.col("received_lines").isNull(), "missing")
        .when(F.col("_announced").isNull(), "unannounced")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != F.col("distinct_lines"), "mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "batch_id",
        "declared_rows",
        F.coalesce("received_lines", F.lit(0)).cast("bigint").alias("received_lines"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        state.alias("state"),
    )


def resent_batches(feed: DataFrame) -> DataFrame:
    """Batches with some line received more than once (the file landed again)."""
    per_line = feed.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_line.groupBy("batch_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.max("_copies").cast("bigint").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def sender_arrival_lag(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per sending system: batches received, their send-to-arrival delay, clock skew.

    A batch's delay is the whole minutes from the manifest's ``sent_at`` to
    the file's ``received_at``; ``skewed_batches`` counts batches stamped as
    sent after they arrived. Only batches both announced and received count.
    The feed is reduced to one row per batch before the join, so the join
    carries batches, not lines.
    """
    arrived = feed.groupBy("batch_id").agg(F.max("received_at").alias("received_at"))
    joined = batches.select("batch_id", "sender", "sent_at").join(arrived, "batch_id")
    delay = elapsed("sent_at", "received_at")
    return joined.groupBy("sender").agg(
        F.count(F.lit(1)).alias("batches"),
        F.percentile(delay, 0.5).alias("median_delay_mins"),
        F.max(delay).alias("max_delay_mins"),
        F.count(F.when(F.col("sent_at") > F.col("received_at"), F.lit(1))).alias("skewed_batches"),
    )


def accepted_lines_by_sender(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Accepted, conformed feed lines with the sending system of their batch.

    Batches missing from the manifest get the sender ``unannounced``.
    """
    flagged = flagged_lines(feed)
    lines = accepted_lines(flagged, batch_verdicts(flagged))
    senders = batches.select("batch_id", "sender")
    return lines.join(senders, "batch_id", "left").withColumn(
        "sender", F.coalesce(F.col("sender"), F.lit("unannounced"))
    )
