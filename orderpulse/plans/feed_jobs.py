"""Feed intake jobs: conforming, checking, judging and loading feed batches.

Jobs read ``order_feed`` (and ``feed_batches`` / ``delivery_orders`` where
needed) from the folder holding the tables. Jobs that write (quarantine,
loads) write under a fresh folder inside the session's shared checkpoint
folder; the source tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import batches, feed, kpis, load, revisions
from orderpulse.operators.daily_summary import DailySummary
from orderpulse.plans.sql import KPI_AGGREGATES_SQL, KPI_VALUES_SQL
from orderpulse.sources.orders_table import OrdersTable
from orderpulse.sources.scratch import new_work_dir
from orderpulse.sources.tables import ORDERS_TABLE, read_batches, read_feed, table_path


# Distinct feed lines with trimmed texts, conformed values and one flag per rule.
FLAGGED_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT * FROM order_feed),
trimmed AS (
  SELECT *,
         regexp_replace(order_time, '^\s+|\s+$', '', 'g') AS t_ot,
         regexp_replace(delivery_time, '^\s+|\s+$', '', 'g') AS t_dt,
         regexp_replace(order_value, '^\s+|\s+$', '', 'g') AS t_val,
         lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS t_st
  FROM lines),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_ot, '(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.(\d{1,6}))?')
         THEN try_strptime(split_part(replace(t_ot, 'T', ' '), '.', 1), '%Y-%m-%d %H:%M:%S')
              + CASE WHEN substr(split_part(t_ot, '.', 2), 1, 1) >= '5' THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END
    END AS c_ot,
    CASE WHEN regexp_full_match(t_dt, '(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.(\d{1,6}))?')
         THEN try_strptime(split_part(replace(t_dt, 'T', ' '), '.', 1), '%Y-%m-%d %H:%M:%S')
              + CASE WHEN substr(split_part(t_dt, '.', 2), 1, 1) >= '5' THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END
    END AS c_dt,
    CASE WHEN regexp_full_match(t_val, '-?\d+(\.\d+)?') THEN TRY_CAST(t_val AS DECIMAL(10,2)) END AS c_val,
    CASE t_st WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' WHEN 'failed' THEN 'Failed' END AS c_st
  FROM trimmed)
SELECT *,
  (order_time IS NOT NULL AND c_ot IS NULL) OR (delivery_time IS NOT NULL AND c_dt IS NULL)
    OR (order_value IS NOT NULL AND c_val IS NULL) AS r_cast,
  order_time IS NULL OR order_value IS NULL OR location IS NULL OR courier_id IS NULL OR order_status IS NULL AS r_null,
  order_status IS NOT NULL AND c_st IS NULL AS r_status,
  coalesce(length(location) > 100, false) OR coalesce(length(courier_id) > 20, false) AS r_length,
  coalesce(c_dt <= c_ot, false) AS r_delivery,
  coalesce(c_val <= 0, false) AS r_value
FROM typed
"""

# Per batch: lines, lines breaking each rule, verdict.
BATCH_VERDICTS_SQL = f"""
SELECT batch_id, count(*) AS lines,
       count(*) FILTER (WHERE r_cast) AS cast_error_lines,
       count(*) FILTER (WHERE r_null) AS null_lines,
       count(*) FILTER (WHERE r_status) AS status_lines,
       count(*) FILTER (WHERE r_length) AS length_lines,
       count(*) FILTER (WHERE r_delivery) AS delivery_order_lines,
       count(*) FILTER (WHERE r_value) AS value_lines,
       count(*) FILTER (WHERE r_cast OR r_null OR r_status OR r_length OR r_delivery OR r_value) = 0 AS accepted
FROM ({FLAGGED_LINES_SQL}) GROUP BY batch_id
"""

# Conformed lines of accepted batches.
ACCEPTED_LINES_SQL = f"""
SELECT f.batch_id, f.seq, f.received_at, f.c_ot AS order_time, f.c_dt AS delivery_time, f.c_val AS order_value,
       f.location, f.courier_id, coalesce(f.c_st, f.order_status) AS order_status
FROM ({FLAGGED_LINES_SQL}) f JOIN ({BATCH_VERDICTS_SQL}) v USING (batch_id)
WHERE v.accepted
"""


def conform_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order rows from the raw feed, with per-line cast errors."""
    return feed.conform_order_feed(read_feed(spark, base_dir))


CONFORM_ORDER_FEED_SQL = f"""
SELECT batch_id, seq, received_at, c_ot AS order_time, c_dt AS delivery_time, c_val AS order_value,
       location, courier_id, coalesce(c_st, order_status) AS order_status,
       list_filter([CASE WHEN order_time IS NOT NULL AND c_ot IS NULL THEN 'order_time' END,
                    CASE WHEN delivery_time IS NOT NULL AND c_dt IS NULL THEN 'delivery_time' END,
                    CASE WHEN order_value IS NOT NULL AND c_val IS NULL THEN 'order_value' END],
                   lambda x: x IS NOT NULL) AS cast_errors
FROM ({FLAGGED_LINES_SQL})
"""


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines missing a required field."""
    return feed.check_not_null(read_feed(spark, base_dir))


CHECK_NOT_NULL_SQL = """
SELECT batch_id, seq, list_filter([
         CASE WHEN order_time IS NULL THEN 'order_time' END,
         CASE WHEN order_value IS NULL THEN 'order_value' END,
         CASE WHEN location IS NULL THEN 'location' END,
         CASE WHEN courier_id IS NULL THEN 'courier_id' END,
         CASE WHEN order_status IS NULL THEN 'order_status' END], lambda x: x IS NOT NULL) AS null_columns
FROM (SELECT DISTINCT ON (batch_id, seq) * FROM order_feed)
WHERE order_time IS NULL OR order_value IS NULL OR location IS NULL OR courier_id IS NULL OR order_status IS NULL
"""


def check_status_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines whose status is none of the three outcomes."""
    return feed.check_status_domain(read_feed(spark, base_dir))


CHECK_STATUS_DOMAIN_SQL = r"""
SELECT batch_id, seq, order_status FROM (SELECT DISTINCT ON (batch_id, seq) * FROM order_feed)
WHERE order_status IS NOT NULL
  AND lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) NOT IN ('delivered', 'cancelled', 'failed')
"""


def check_text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines whose location or courier code is too long."""
    return feed.check_text_lengths(read_feed(spark, base_dir))


CHECK_TEXT_LENGTHS_SQL = """
SELECT batch_id, seq, CAST(length(location) AS INTEGER) AS location_chars, CAST(length(courier_id) AS INTEGER) AS courier_id_chars
FROM (SELECT DISTINCT ON (batch_id, seq) * FROM order_feed)
WHERE length(location) > 100 OR length(courier_id) > 20
"""


def check_delivery_after_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines delivered at or before their order time."""
    return feed.check_delivery_after_order(read_feed(spark, base_dir))


CHECK_DELIVERY_AFTER_ORDER_SQL = f"""
SELECT batch_id, seq, c_ot AS order_time, c_dt AS delivery_time FROM ({FLAGGED_LINES_SQL}) WHERE c_dt <= c_ot
"""


def check_positive_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines with a zero or negative conformed amount."""
    return feed.check_positive_order_value(read_feed(spark, base_dir))


CHECK_POSITIVE_ORDER_VALUE_SQL = f"""
SELECT batch_id, seq, c_val AS order_value FROM ({FLAGGED_LINES_SQL}) WHERE c_val <= 0
"""


def feed_status_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status spelling in the feed and what it maps to."""
    return feed.feed_status_spellings(read_feed(spark, base_dir))


FEED_STATUS_SPELLINGS_SQL = r"""
SELECT order_status, count(*) AS lines,
       CASE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g'))
            WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' WHEN 'failed' THEN 'Failed' END AS canonical
FROM (SELECT DISTINCT ON (batch_id, seq) * FROM order_feed)
GROUP BY order_status
"""


def feed_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, how long after ordering its lines arrived."""
    return feed.feed_arrival_lag(read_feed(spark, base_dir))


FEED_ARRIVAL_LAG_SQL = f"""
SELECT batch_id, max(received_at) AS received_at, count(c_ot) AS timed_lines,
       date_sub('minute', min(c_ot), max(received_at)) AS max_lag_minutes,
       count(*) FILTER (WHERE c_ot < received_at - INTERVAL 24 HOUR) AS late_lines
FROM ({FLAGGED_LINES_SQL}) GROUP BY batch_id
"""


def validate_feed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict and per-rule line counts for every received batch."""
    return batches.validate_feed_batches(read_feed(spark, base_dir))


VALIDATE_FEED_BATCHES_SQL = BATCH_VERDICTS_SQL


def quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of rejected batches with their reasons, written to a rejects table.

    Returns the rejects table read back.
    """
    rejects_path = f"{new_work_dir(spark, 'quarantine')}/rejects"
    rejected = batches.quarantine_rejected_rows(read_feed(spark, base_dir))
    load.write_quarantine(rejected, rejects_path)
    return spark.read.parquet(rejects_path)


QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT f.batch_id, f.seq, f.received_at, f.order_time, f.delivery_time, f.order_value, f.location, f.courier_id,
       f.order_status,
       list_filter([CASE WHEN r_cast THEN 'cast_error' END, CASE WHEN r_null THEN 'not_null' END,
                    CASE WHEN r_status THEN 'status_domain' END, CASE WHEN r_length THEN 'text_length' END,
                    CASE WHEN r_delivery THEN 'delivery_after_order' END, CASE WHEN r_value THEN 'positive_value' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM ({FLAGGED_LINES_SQL}) f JOIN ({BATCH_VERDICTS_SQL}) v USING (batch_id)
WHERE NOT v.accepted
"""


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced batches against received ones."""
    return batches.batch_reconciliation(read_feed(spark, base_dir), read_batches(spark, base_dir))


BATCH_RECONCILIATION_SQL = """
WITH r AS (SELECT batch_id, count(*) AS received_lines, count(DISTINCT seq) AS distinct_lines FROM order_feed GROUP BY 1),
     m AS (SELECT batch_id, declared_rows FROM feed_batches)
SELECT coalesce(m.batch_id, r.batch_id) AS batch_id, m.declared_rows,
       CAST(coalesce(r.received_lines, 0) AS BIGINT) AS received_lines,
       CAST(coalesce(r.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CASE WHEN r.batch_id IS NULL THEN 'missing' WHEN m.batch_id IS NULL THEN 'unannounced'
            WHEN m.declared_rows IS NULL THEN 'undeclared' WHEN m.declared_rows <> r.distinct_lines THEN 'mismatch'
            ELSE 'ok' END AS state
FROM m FULL OUTER JOIN r ON m.batch_id = r.batch_id
"""


def resent_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches whose file landed more than once."""
    return batches.resent_batches(read_feed(spark, base_dir))


RESENT_BATCHES_SQL = """
SELECT batch_id, CAST(sum(c) AS BIGINT) AS lines, count(*) AS distinct_lines, CAST(max(c) AS BIGINT) AS copies
FROM (SELECT batch_id, seq, count(*) AS c FROM order_feed GROUP BY 1, 2)
GROUP BY batch_id HAVING max(c) > 1
"""


def sender_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from sending to arrival, and clock skew, per sending system."""
    return batches.sender_arrival_lag(read_feed(spark, base_dir), read_batches(spark, base_dir))


SENDER_ARRIVAL_LAG_SQL = """
SELECT sender, count(*) AS batches,
       quantile_cont(date_sub('minute', sent_at, received_at), 0.5) AS median_delay_mins,
       max(date_sub('minute', sent_at, received_at)) AS max_delay_mins,
       count(*) FILTER (WHERE sent_at > received_at) AS skewed_batches
FROM feed_batches JOIN (SELECT batch_id, max(received_at) AS received_at FROM order_feed GROUP BY 1) USING (batch_id)
GROUP BY sender
"""


def kpis_by_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three KPIs and status counts over accepted feed lines, per sending system."""
    lines = batches.accepted_lines_by_sender(read_feed(spark, base_dir), read_batches(spark, base_dir))
    return kpis.kpis_by(lines, ["sender"])


KPIS_BY_SENDER_SQL = f"""
SELECT sender, total_orders, delivered_orders, cancelled_orders, failed_orders, {KPI_VALUES_SQL}
FROM (SELECT coalesce(m.sender, 'unannounced') AS sender, {KPI_AGGREGATES_SQL}
      FROM ({ACCEPTED_LINES_SQL}) a LEFT JOIN feed_batches m USING (batch_id)
      GROUP BY 1)
"""


def kpi_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each day's KPIs changed while late order lines came in."""
    flagged = batches.flagged_lines(read_feed(spark, base_dir))
    return revisions.kpi_revisions(batches.accepted_lines(flagged, batches.batch_verdicts(flagged)))


# Every arrival date of an order date, joined to all lines that had come by then.
KPI_REVISIONS_SQL = f"""
WITH lines AS (SELECT *, CAST(order_time AS DATE) AS order_date, CAST(received_at AS DATE) AS known_on FROM ({ACCEPTED_LINES_SQL})),
days AS (SELECT order_date, known_on, count(*) AS new_orders FROM lines GROUP BY 1, 2)
SELECT order_date, known_on, new_orders, total_orders, delivered_orders, cancelled_orders, {KPI_VALUES_SQL}
FROM (SELECT d.order_date, d.known_on, d.new_orders, {KPI_AGGREGATES_SQL}
      FROM days d JOIN lines l ON l.order_date = d.order_date AND l.known_on <= d.known_on GROUP BY 1, 2, 3)
"""


def assign_order_ids(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Consecutive new ids for every distinct feed line, in arrival order."""
    return batches.assign_order_ids(read_feed(spark, base_dir), start)


ASSIGN_ORDER_IDS_SQL = """
SELECT batch_id, seq, row_number() OVER (ORDER BY received_at, batch_id, seq) AS order_id
FROM (SELECT DISTINCT ON (batch_id, seq) batch_id, seq, received_at FROM order_feed)
"""


def _table_over_orders(spark: SparkSession, base_dir: str, purpose: str) -> tuple[OrdersTable, str]:
    """An orders table whose current contents are the stored orders (read in place)."""
    work = new_work_dir(spark, purpose)
    table = OrdersTable.create(spark, f"{work}/orders", base_path=table_path(base_dir, ORDERS_TABLE))
    return table, work


def load_feed_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append accepted feed batches after the stored orders; returns the appended rows."""
    table, work = _table_over_orders(spark, base_dir, "append")
    return load.load_feed_append(table, read_feed(spark, base_dir), quarantine_path=f"{work}/rejects")


def reload_orders_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the orders table with the accepted feed batches; returns its contents."""
    table, work = _table_over_orders(spark, base_dir, "reload")
    return load.reload_orders_from_feed(table, read_feed(spark, base_dir), quarantine_path=f"{work}/rejects")


def withdraw_batches(
    spark: SparkSession, base_dir: str, sender: str = "hub-tlv-05", since: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """Load the feed, then take one sender's batches since a moment out of the orders table again; returns them."""
    table, work = _table_over_orders(spark, base_dir, "withdraw")
    load.load_feed_append(table, read_feed(spark, base_dir), quarantine_path=f"{work}/rejects")
    return load.withdraw_batches(table, read_batches(spark, base_dir), sender, since)


WITHDRAW_BATCHES_SQL = f"""
SELECT batch_id, file_name, count(order_id) AS removed_orders, min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM feed_batches
LEFT JOIN (SELECT batch_id, (SELECT coalesce(max(order_id), 0) FROM delivery_orders)
                              + row_number() OVER (ORDER BY received_at, batch_id, seq) AS order_id
           FROM ({ACCEPTED_LINES_SQL})) USING (batch_id)
WHERE sender = 'hub-tlv-05' AND sent_at >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY batch_id, file_name
"""


LOAD_FEED_APPEND_SQL = f"""
SELECT (SELECT coalesce(max(order_id), 0) FROM delivery_orders)
         + row_number() OVER (ORDER BY received_at, batch_id, seq) AS order_id,
       order_time, delivery_time, order_value, location, courier_id, order_status
FROM ({ACCEPTED_LINES_SQL})
"""

RELOAD_ORDERS_FROM_FEED_SQL = f"""
SELECT row_number() OVER (ORDER BY received_at, batch_id, seq) AS order_id,
       order_time, delivery_time, order_value, location, courier_id, order_status
FROM ({ACCEPTED_LINES_SQL})
"""


def _catalog_orders(spark: SparkSession, base_dir: str, purpose: str) -> tuple[str, str]:
    """A database of its own whose orders table holds the stored orders, read in place; returns both names' parts."""
    work = new_work_dir(spark, purpose)
    database = f"orders_{work.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work}'")
    spark.sql(f"CREATE TABLE {database}.orders USING parquet LOCATION '{table_path(base_dir, ORDERS_TABLE)}'")
    return database, work


def create_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a table holding the stored orders with an empty typed one; returns its columns."""
    database, work = _catalog_orders(spark, base_dir, "create")
    return load.create_orders(spark, database, work)


def enforce_order_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move stored orders that break a rule out of the orders table and declare its rules; returns them."""
    database, work = _catalog_orders(spark, base_dir, "rules")
    return load.enforce_order_rules(spark, f"{database}.orders", work)


ENFORCE_ORDER_RULES_SQL = """
SELECT * FROM (
  SELECT order_id, order_time, delivery_time, order_value, location, courier_id, order_status,
         list_filter([
           CASE WHEN order_id IS NULL OR order_time IS NULL OR order_value IS NULL OR location IS NULL OR courier_id IS NULL
                  OR order_status IS NULL THEN 'not_null' END,
           CASE WHEN order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1 THEN 'primary_key' END,
           CASE WHEN order_status NOT IN ('Delivered', 'Cancelled', 'Failed') THEN 'status_domain' END,
           CASE WHEN length(location) > 100 OR length(courier_id) > 20 THEN 'text_length' END,
           CASE WHEN delivery_time <= order_time THEN 'delivery_after_order' END,
           CASE WHEN order_value <= 0 THEN 'positive_value' END], lambda x: x IS NOT NULL) AS broken_rules
  FROM delivery_orders)
WHERE len(broken_rules) > 0
"""


def rebuild_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the table afresh, load the feed into it and report its KPIs."""
    work = new_work_dir(spark, "rebuild")
    database = f"orders_{work.rsplit('-', 1)[-1]}"
    return load.rebuild_dashboard(spark, database, work, read_feed(spark, base_dir), f"{work}/rejects")


def refresh_daily_kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load new feed batches and bring the stored KPI summary per day and location up to date."""
    table, work = _table_over_orders(spark, base_dir, "summary")
    summary = DailySummary(table, f"{work}/summary")
    summary.refresh()
    load.load_feed_append(table, read_feed(spark, base_dir), quarantine_path=f"{work}/rejects")
    return summary.refresh()


REFRESH_DAILY_KPI_SUMMARY_SQL = f"""
SELECT CAST(order_time AS DATE) AS order_date, location, total_orders, delivered_orders, cancelled_orders, failed_orders,
       timed_orders, coalesce(timed_minutes, 0) AS processing_minutes_total
FROM (SELECT date_trunc('day', order_time) AS order_time, location, {KPI_AGGREGATES_SQL}
      FROM (SELECT order_time, delivery_time, location, order_status FROM delivery_orders
            UNION ALL SELECT order_time, delivery_time, location, order_status FROM ({ACCEPTED_LINES_SQL}))
      GROUP BY date_trunc('day', order_time), location)
"""


def truncate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty the orders table; returns the row counts before and after."""
    table, _ = _table_over_orders(spark, base_dir, "truncate")
    return load.truncate_orders(table)


TRUNCATE_ORDERS_SQL = "SELECT count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after FROM delivery_orders"
