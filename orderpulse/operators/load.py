"""Loading feed batches into the orders table.

The load path of the order table, step by step:

1. read the feed with its explicit all-text schema (``sources.tables``);
2. collapse copies to distinct (batch_id, seq) lines and conform the text;
3. check each batch: it loads whole only if none of its lines breaks a rule;
4. write rejected batches' lines, with reasons, to a quarantine table;
5. skip batches the table's ledger already holds, so a rerun or a restart
   never loads a batch twice;
6. number the accepted lines in arrival order, continuing after the
   table's largest id, and commit them as one load.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.batches import (
    accepted_lines,
    batch_verdicts,
    flagged_lines,
    number_lines,
    rejected_lines,
    validate_feed_batches,
)
from orderpulse.operators.kpis import kpi_aggregates, kpi_values
from orderpulse.operators.quality import audit_stored_orders
from orderpulse.sources.catalog_table import (
    ORDER_RULES,
    create_table,
    declare_rules,
    describe_table,
    read_property,
    replace_contents,
    set_properties,
    with_broken_rules,
)
from orderpulse.sources.orders_table import OrdersTable


class BatchRejected(RuntimeError):
    """Raised when staged rows break an integrity rule."""


def _ledger_rows(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )


def write_quarantine(rejected: DataFrame, quarantine_path: str | None, mode: str = "append") -> None:
    """Write rejected lines with their reasons to the quarantine table.

    Appending skips batches that the table already holds, so a rerun adds nothing.
    """
    if quarantine_path:
        if mode == "append":
            try:
                held = rejected.sparkSession.read.parquet(quarantine_path).select("batch_id").distinct()
                rejected = rejected.join(held, "batch_id", "left_anti").select(rejected.columns)
            except AnalysisException:
                pass  # the first rejects
        rejected.write.mode(mode).parquet(quarantine_path)


def split_by_verdict(flagged: DataFrame, skip_batches: DataFrame | None = None):
    """Check batches of flagged lines; returns (accepted lines, rejected lines).

    ``skip_batches`` (a one-column batch_id table, e.g. the ledger) removes
    batches that were loaded before.
    """
    verdicts = batch_verdicts(flagged)
    if skip_batches is not None:
        verdicts = verdicts.join(skip_batches.select("batch_id").distinct(), "batch_id", "left_anti")
    return accepted_lines(flagged, verdicts), rejected_lines(flagged, verdicts)


def load_feed_append(table: OrdersTable, feed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Append the accepted feed batches to ``table`` and return the appended rows.

    Ids continue from the largest stored id (1 on an empty table), in
    arrival order (received_at, batch_id, seq). A batch already recorded in
    the table's ledger is skipped, so reruns append nothing new.
    """
    flagged = flagged_lines(feed).persist()
    try:
        accepted, rejected = split_by_verdict(flagged, table.loaded_batches())
        write_quarantine(rejected, quarantine_path)
        numbered = number_lines(accepted, start=table.next_order_id())
    finally:
        flagged.unpersist()
    # The numbering is checkpointed, so both writes see the same ids; the
    # numbered rows are kept for the second write instead of re-running the
    # per-segment windows. A load with no accepted line writes no ledger
    # rows, so it stays invisible and its number is used again.
    numbered = numbered.persist()
    try:
        load = table.append(numbered, _ledger_rows(numbered))
    finally:
        numbered.unpersist()
    return table.read_load(load)


def _validate_staged(staged: DataFrame) -> None:
    breaches = audit_stored_orders(staged).limit(1).collect()
    if breaches:
        raise BatchRejected(f"staged rows break rule {breaches[0]['rule']} (order_id {breaches[0]['order_id']})")


def reload_orders_from_feed(table: OrdersTable, feed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Replace the whole table with the accepted feed batches, ids from 1.

    The new contents are staged and audited before the table switches to
    them; if anything fails, the previous contents stay current. Running
    it twice on the same feed gives the same table.
    """
    flagged = flagged_lines(feed).persist()
    try:
        accepted, rejected = split_by_verdict(flagged)
        write_quarantine(rejected, quarantine_path)
        numbered = number_lines(accepted, start=1)
    finally:
        flagged.unpersist()
    numbered = numbered.persist()
    try:
        table.replace(numbered, _ledger_rows(numbered), validate=_validate_staged)
    finally:
        numbered.unpersist()
    return table.scan()


def withdraw_batches(table: OrdersTable, batches: DataFrame, sender: str, since: str) -> DataFrame:
    """Take the batches that ``sender`` sent at or after ``since`` out of the table again.

    ``batches`` is the manifest of announced batches. Returns one row per withdrawn
    batch with the number of orders it had brought and their smallest and largest id.
    All other orders keep their values and ids, and removed ids are not given out again.

    The table's ledger goes on listing withdrawn batches, also those that were rejected or
    have not arrived, so later loads skip them and a repeated run reports the same rows.
    Only orders that loads have added are rewritten, next to the current ones; the table
    turns to them in one step.
    """
    named = batches.where((F.col("sender") == sender) & (F.col("sent_at") >= F.lit(since).cast("timestamp_ntz")))
    named = named.select("batch_id", "file_name")
    ledger, stored = table.ledger().drop("load"), table.appended_by_batch()
    unloaded = named.join(ledger, "batch_id", "left_anti").select(
        "batch_id", F.lit(0).cast("bigint").alias("lines"), *[F.lit(None).cast("bigint").alias(c) for c in ("first_order_id", "last_order_id")]
    )
    if not stored.where(F.col("batch_id").isNull()).isEmpty():
        raise ValueError(f"{table.root} holds loaded orders without the batch that brought them; reload it from the feed first")
    if not stored.join(named, "batch_id", "left_semi").isEmpty():
        table.replace(stored.join(named, "batch_id", "left_anti"), ledger.unionByName(unloaded), keep_base=True)
    elif not unloaded.isEmpty():
        table.append(stored.limit(0), unloaded)
    return named.join(table.ledger(), "batch_id").select(
        "batch_id", "file_name", F.col("lines").alias("removed_orders"), "first_order_id", "last_order_id"
    )


def create_orders(spark: SparkSession, database: str, folder: str) -> DataFrame:
    """Create the database if it is missing, and its orders table anew: empty, typed, with its rules.

    Returns what the table's definition says of each column: position,
    column_name, data_type and required, with table_rows, the table's row count.
    """
    return describe_table(spark, create_table(spark, database, folder))


def rebuild_dashboard(
    spark: SparkSession, database: str, folder: str, feed: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Create the table afresh, load the feed into it and report its KPIs in one row."""
    table = create_table(spark, database, folder)
    flagged = flagged_lines(feed).persist()
    try:
        accepted, rejected = split_by_verdict(flagged)
        write_quarantine(rejected, quarantine_path)
        replace_contents(spark, table, number_lines(accepted, start=1))
    finally:
        flagged.unpersist()
    verdicts = validate_feed_batches(feed).agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_batches"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected_batches"),
    )
    return verdicts.crossJoin(spark.table(table).agg(*kpi_aggregates())).select(  # one row each
        "accepted_batches",
        "rejected_batches",
        F.col("total_orders").alias("total_rows_inserted"),
        "delivered_orders",
        "cancelled_orders",
        *kpi_values(),
    )


def enforce_order_rules(spark: SparkSession, table: str, rejects_folder: str) -> DataFrame:
    """Move the rows that break a rule out of a stored table and declare the rules on it.

    Returns the moved rows with the rules that each breaks. They are written
    before the table turns to its remaining rows, and the table's definition
    names their folder, so a run that stopped can be repeated and a later run
    finds nothing more to move. From then on writes that break a rule are refused.
    """
    declare_rules(spark, table)
    judged = with_broken_rules(spark.table(table), ORDER_RULES)
    broken = judged.where(F.size("broken_rules") > 0)
    if not broken.isEmpty():
        folder = f"{rejects_folder.rstrip('/')}/rejects-{uuid.uuid4().hex[:12]}"
        broken.write.parquet(folder)
        set_properties(spark, table, {"rejects": folder})
        replace_contents(spark, table, judged.where(F.size("broken_rules") == 0))
    folder = read_property(spark, table, "rejects")
    return spark.read.parquet(folder) if folder else broken


def truncate_orders(table: OrdersTable) -> DataFrame:
    """Empty the table keeping its schema; returns (rows_before, rows_after)."""
    spark = table.spark
    before = table.scan().count()
    table.truncate()
    after = table.scan().count()
    return spark.createDataFrame([(before, after)], "rows_before bigint, rows_after bigint")
