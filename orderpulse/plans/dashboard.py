"""Dashboard jobs over the stored orders table.

Each job takes the session and the folder holding the tables, reads
``delivery_orders`` with its declared schema and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB's dialect; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import breakdowns, couriers, delivery_curve, diagnosis, kpis, ordered, quality, sketches, timeseries
from orderpulse.plans.sql import (
    KPI_AGGREGATES_SQL,
    MINUTES_SQL,
    TIMED_SQL,
    kpis_by_sql,
    pct_sql,
    ratio_sql,
)
from orderpulse.sources.tables import read_orders


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_orders(spark, base_dir)


# ---------------------------------------------------------------- core KPIs


def scan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored order, seven columns in declared order, no row order."""
    return _orders(spark, base_dir)


SCAN_ORDERS_SQL = """
SELECT order_id, order_time, delivery_time, order_value, location, courier_id, order_status FROM delivery_orders
"""


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of stored rows."""
    return kpis.row_count(_orders(spark, base_dir))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows_inserted FROM delivery_orders"


def filter_by_status(spark: SparkSession, base_dir: str, status: str = "Failed") -> DataFrame:
    """Orders with one exact status."""
    return kpis.filter_by_status(_orders(spark, base_dir), status)


FILTER_BY_STATUS_SQL = SCAN_ORDERS_SQL + " WHERE order_status = 'Failed'"


def processing_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processing minutes of every order."""
    return kpis.processing_minutes_table(_orders(spark, base_dir))


PROCESSING_MINUTES_SQL = f"SELECT order_id, order_status, {MINUTES_SQL} AS processing_minutes FROM delivery_orders"


def status_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """1/0 delivered and cancelled indicators per order."""
    return kpis.status_flags_table(_orders(spark, base_dir))


STATUS_FLAGS_SQL = """
SELECT order_id,
       CAST(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END AS INTEGER) AS is_delivered,
       CAST(CASE WHEN order_status = 'Cancelled' THEN 1 ELSE 0 END AS INTEGER) AS is_cancelled
FROM delivery_orders
"""


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All, delivered and cancelled orders in one row."""
    return kpis.status_counts(_orders(spark, base_dir))


STATUS_COUNTS_SQL = f"SELECT total_orders, delivered_orders, cancelled_orders FROM (SELECT {KPI_AGGREGATES_SQL} FROM delivery_orders)"


def avg_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI 1: mean processing minutes of delivered orders."""
    return kpis.avg_processing_time(_orders(spark, base_dir))


AVG_PROCESSING_TIME_SQL = (
    f"SELECT {ratio_sql('timed_minutes', 'timed_orders')} AS avg_processing_time_mins "
    f"FROM (SELECT {KPI_AGGREGATES_SQL} FROM delivery_orders)"
)


def fulfillment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI 2: delivered orders as a percentage of all orders."""
    return kpis.fulfillment_rate(_orders(spark, base_dir))


FULFILLMENT_RATE_SQL = (
    f"SELECT total_orders, delivered_orders, {pct_sql('delivered_orders', 'total_orders')} AS fulfillment_rate_pct "
    f"FROM (SELECT {KPI_AGGREGATES_SQL} FROM delivery_orders)"
)


def cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI 3: cancelled orders as a percentage of all orders."""
    return kpis.cancellation_rate(_orders(spark, base_dir))


CANCELLATION_RATE_SQL = (
    f"SELECT total_orders, cancelled_orders, {pct_sql('cancelled_orders', 'total_orders')} AS cancellation_rate_pct "
    f"FROM (SELECT {KPI_AGGREGATES_SQL} FROM delivery_orders)"
)


def kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard row: all three KPIs in one pass."""
    return kpis.kpi_report(_orders(spark, base_dir))


KPI_REPORT_SQL = f"""
SELECT total_orders, delivered_orders, cancelled_orders,
       {pct_sql('delivered_orders', 'total_orders')} AS fulfillment_rate_pct,
       {pct_sql('cancelled_orders', 'total_orders')} AS cancellation_rate_pct,
       {ratio_sql('timed_minutes', 'timed_orders')} AS avg_processing_time_mins
FROM (SELECT {KPI_AGGREGATES_SQL} FROM delivery_orders)
"""

# ----------------------------------------------------------- grouped KPIs


def kpis_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per exact location."""
    return kpis.kpis_by_location(_orders(spark, base_dir))


KPIS_BY_LOCATION_SQL = kpis_by_sql("location", "location")


def kpis_by_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per exact courier code."""
    return kpis.kpis_by_courier(_orders(spark, base_dir))


KPIS_BY_COURIER_SQL = kpis_by_sql("courier_id", "courier_id")


def kpis_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per order date."""
    return kpis.kpis_by_day(_orders(spark, base_dir))


KPIS_BY_DAY_SQL = kpis_by_sql("CAST(order_time AS DATE)", "order_date")


def kpis_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per Monday-to-Sunday week."""
    return kpis.kpis_by_week(_orders(spark, base_dir))


KPIS_BY_WEEK_SQL = kpis_by_sql("CAST(date_trunc('week', order_time) AS DATE)", "week_start")


def kpis_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per month."""
    return kpis.kpis_by_month(_orders(spark, base_dir))


KPIS_BY_MONTH_SQL = kpis_by_sql("CAST(date_trunc('month', order_time) AS DATE)", "order_month")


def kpis_rollup_location_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per (location, courier) with location subtotals and a grand total."""
    return breakdowns.kpis_rollup_location_courier(_orders(spark, base_dir))


KPIS_ROLLUP_LOCATION_COURIER_SQL = f"""
SELECT CAST(CASE grouping(location, courier_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       location, courier_id, count(*) AS total_orders,
       CAST(sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(sum(CASE WHEN order_status = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_orders,
       {pct_sql("sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END)", 'count(*)')} AS fulfillment_rate_pct
FROM delivery_orders GROUP BY ROLLUP (location, courier_id)
"""


def kpis_by_value_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates per order-value band (edges 100, 250, 500, 1000, 5000)."""
    return breakdowns.kpis_by_value_band(_orders(spark, base_dir))


KPIS_BY_VALUE_BAND_SQL = f"""
SELECT band,
       CAST(CASE band WHEN 1 THEN 100 WHEN 2 THEN 250 WHEN 3 THEN 500 WHEN 4 THEN 1000 WHEN 5 THEN 5000 END AS DECIMAL(10,2)) AS band_low,
       count(*) AS total_orders,
       CAST(sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(sum(CASE WHEN order_status = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_orders,
       {pct_sql("sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END)", 'count(*)')} AS fulfillment_rate_pct,
       {pct_sql("sum(CASE WHEN order_status = 'Cancelled' THEN 1 ELSE 0 END)", 'count(*)')} AS cancellation_rate_pct
FROM (SELECT *, CAST((order_value >= 100)::INT + (order_value >= 250)::INT + (order_value >= 500)::INT
                     + (order_value >= 1000)::INT + (order_value >= 5000)::INT AS INTEGER) AS band
      FROM delivery_orders)
GROUP BY band
"""


def processing_time_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and mean processing time per hour of day of ordering."""
    return breakdowns.processing_time_by_hour(_orders(spark, base_dir))


PROCESSING_TIME_BY_HOUR_SQL = f"""
SELECT hour_of_day, total_orders, timed_orders, {ratio_sql('timed_minutes', 'timed_orders')} AS avg_processing_time_mins
FROM (SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, {KPI_AGGREGATES_SQL} FROM delivery_orders GROUP BY 1)
"""


def hourly_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per hour of day and status."""
    return breakdowns.hourly_order_profile(_orders(spark, base_dir))


HOURLY_ORDER_PROFILE_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, order_status, count(*) AS orders
FROM delivery_orders GROUP BY 1, 2
"""


def location_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, couriers and orders per courier per location and hour of day."""
    return breakdowns.location_hourly_load(_orders(spark, base_dir))


LOCATION_HOURLY_LOAD_SQL = f"""
SELECT location, hour_of_day, orders, couriers, {ratio_sql('orders', 'couriers')} AS orders_per_courier
FROM (SELECT location, CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*) AS orders,
             count(DISTINCT courier_id) AS couriers
      FROM delivery_orders GROUP BY 1, 2)
"""


def order_value_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total and mean order value per status."""
    return breakdowns.order_value_by_status(_orders(spark, base_dir))


ORDER_VALUE_BY_STATUS_SQL = """
SELECT order_status, orders, total_value,
       CAST(CAST(sign(total_value) * ((abs(CAST(total_value * 100 AS HUGEINT)) * 2 + orders) // (2 * CAST(orders AS HUGEINT))) AS DOUBLE) / 100
            AS DECIMAL(16,2)) AS avg_value
FROM (SELECT order_status, count(*) AS orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_value
      FROM delivery_orders GROUP BY 1)
"""


def sla_breach_rate(spark: SparkSession, base_dir: str, limit_mins: int = 60) -> DataFrame:
    """Share of timed deliveries per location over the time limit."""
    return breakdowns.sla_breach_rate(_orders(spark, base_dir), limit_mins)


SLA_BREACH_RATE_SQL = f"""
SELECT location, timed_orders, breached, {pct_sql('breached', 'timed_orders')} AS breach_rate_pct
FROM (SELECT location, count(*) AS timed_orders, count(CASE WHEN {MINUTES_SQL} > 60 THEN 1 END) AS breached
      FROM delivery_orders WHERE {TIMED_SQL} GROUP BY 1)
"""


def courier_sla_breach_rate(spark: SparkSession, base_dir: str, limit_mins: int = 60) -> DataFrame:
    """Share of each courier's timed deliveries over the time limit, ranked."""
    return breakdowns.courier_sla_breach_rate(_orders(spark, base_dir), limit_mins)


COURIER_SLA_BREACH_RATE_SQL = f"""
SELECT courier_id, timed_orders, breached, {pct_sql('breached', 'timed_orders')} AS breach_rate_pct,
       CAST(rank() OVER (ORDER BY CAST(breached AS DECIMAL(38,18)) / timed_orders DESC) AS INTEGER) AS rank
FROM (SELECT courier_id, count(*) AS timed_orders, count(CASE WHEN {MINUTES_SQL} > 60 THEN 1 END) AS breached
      FROM delivery_orders WHERE {TIMED_SQL} GROUP BY 1)
"""


def processing_time_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed deliveries per ten-minute bucket of processing time."""
    return breakdowns.processing_time_histogram(_orders(spark, base_dir))


PROCESSING_TIME_HISTOGRAM_SQL = f"""
SELECT CAST(floor({MINUTES_SQL} / 10.0) * 10 AS BIGINT) AS bucket_start_mins, count(*) AS orders
FROM delivery_orders WHERE {TIMED_SQL} GROUP BY 1
"""


def processing_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50, p90, p95 processing minutes per location."""
    return breakdowns.processing_time_percentiles(_orders(spark, base_dir))


PROCESSING_TIME_PERCENTILES_SQL = f"""
SELECT location, count(*) AS timed_orders,
       CAST(quantile_disc(m, 0.5) AS BIGINT) AS p50_mins,
       CAST(quantile_disc(m, 0.9) AS BIGINT) AS p90_mins,
       CAST(quantile_disc(m, 0.95) AS BIGINT) AS p95_mins
FROM (SELECT location, {MINUTES_SQL} AS m FROM delivery_orders WHERE {TIMED_SQL})
GROUP BY location
"""


def courier_fulfillment_rank(spark: SparkSession, base_dir: str, min_orders: int = 50) -> DataFrame:
    """Couriers with enough orders ranked by fulfillment rate."""
    return breakdowns.courier_fulfillment_rank(_orders(spark, base_dir), min_orders)


COURIER_FULFILLMENT_RANK_SQL = f"""
SELECT courier_id, total_orders, delivered_orders,
       {pct_sql('delivered_orders', 'total_orders')} AS fulfillment_rate_pct,
       CAST(rank() OVER (ORDER BY CAST(delivered_orders AS DECIMAL(38,18)) / total_orders DESC) AS INTEGER) AS rank
FROM (SELECT courier_id, count(*) AS total_orders,
             CAST(sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders
      FROM delivery_orders GROUP BY 1 HAVING count(*) >= 50)
"""


def top_couriers_per_location(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per location, the couriers with the most delivered orders."""
    return breakdowns.top_couriers_per_location(_orders(spark, base_dir), k)


TOP_COURIERS_PER_LOCATION_SQL = """
SELECT * FROM (
  SELECT location, courier_id, delivered_orders,
         CAST(rank() OVER (PARTITION BY location ORDER BY delivered_orders DESC) AS INTEGER) AS rank
  FROM (SELECT location, courier_id, count(*) AS delivered_orders FROM delivery_orders
        WHERE order_status = 'Delivered' GROUP BY 1, 2))
WHERE rank <= 3
"""


def courier_repeat_failures(spark: SparkSession, base_dir: str, min_failures: int = 2) -> DataFrame:
    """Couriers whose failed orders cluster at one location, with rates that tell courier from address."""
    return diagnosis.courier_repeat_failures(read_orders(spark, base_dir), min_failures)


def fulfillment_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's change in fulfillment rate by location: delivery there, or its share of orders."""
    return diagnosis.fulfillment_change_drivers(read_orders(spark, base_dir))


def location_peak_open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most orders under way at once at each location, and when."""
    return diagnosis.location_peak_open_orders(read_orders(spark, base_dir))


def delivered_without_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders with no delivery time."""
    return breakdowns.delivered_without_time(_orders(spark, base_dir))


DELIVERED_WITHOUT_TIME_SQL = """
SELECT order_id, order_time, location, courier_id FROM delivery_orders
WHERE order_status = 'Delivered' AND delivery_time IS NULL
"""

# ------------------------------------------------------------- time series


def rolling_7day_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing seven-day fulfillment for every calendar date."""
    return timeseries.rolling_7day_kpis(_orders(spark, base_dir))


ROLLING_7DAY_KPIS_SQL = f"""
WITH daily AS (
  SELECT CAST(order_time AS DATE) AS d, count(*) AS n,
         sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) AS dl
  FROM delivery_orders GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
win AS (
  SELECT cal.d AS order_date,
         CAST(coalesce(sum(daily.n), 0) AS BIGINT) AS window_orders,
         CAST(coalesce(sum(daily.dl), 0) AS BIGINT) AS window_delivered
  FROM cal LEFT JOIN daily ON daily.d BETWEEN cal.d - INTERVAL 6 DAY AND cal.d
  GROUP BY cal.d)
SELECT order_date, window_orders, window_delivered, {pct_sql('window_delivered', 'window_orders')} AS fulfillment_rate_pct
FROM win
"""


def kpi_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose fulfillment ratio departs from the previous four weeks."""
    return timeseries.kpi_anomaly_days(_orders(spark, base_dir))


KPI_ANOMALY_DAYS_SQL = """
WITH daily AS (
  SELECT CAST(order_time AS DATE) AS d,
         sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) / count(*) AS ratio
  FROM delivery_orders GROUP BY 1),
base AS (
  SELECT a.d, a.ratio, count(b.ratio) AS n, avg(b.ratio) AS baseline_mean, stddev_pop(b.ratio) AS baseline_sd
  FROM daily a JOIN daily b ON b.d BETWEEN a.d - INTERVAL 28 DAY AND a.d - INTERVAL 1 DAY
  GROUP BY a.d, a.ratio)
SELECT d AS order_date, ratio, baseline_mean, baseline_sd,
       abs(ratio - baseline_mean) > 3 * baseline_sd AS is_anomaly
FROM base WHERE n >= 7
"""


def month_over_month_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rates and their change from the previous calendar month."""
    return timeseries.month_over_month_kpis(_orders(spark, base_dir))


MONTH_OVER_MONTH_KPIS_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', order_time) AS DATE) AS order_month,
         {pct_sql("sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END)", 'count(*)')} AS fulfillment_rate_pct,
         {pct_sql("sum(CASE WHEN order_status = 'Cancelled' THEN 1 ELSE 0 END)", 'count(*)')} AS cancellation_rate_pct
  FROM delivery_orders GROUP BY 1)
SELECT a.order_month, a.fulfillment_rate_pct, a.cancellation_rate_pct,
       CAST(a.fulfillment_rate_pct - p.fulfillment_rate_pct AS DECIMAL(6,2)) AS fulfillment_change,
       CAST(a.cancellation_rate_pct - p.cancellation_rate_pct AS DECIMAL(6,2)) AS cancellation_change
FROM m a LEFT JOIN m p ON p.order_month = CAST(a.order_month - INTERVAL 1 MONTH AS DATE)
"""


def late_entered_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders keyed in after orders placed later, and by how much."""
    return ordered.late_entered_orders(_orders(spark, base_dir))


LATE_ENTERED_ORDERS_SQL = """
SELECT order_id, order_time, date_sub('minute', order_time, latest_before) AS lateness_minutes
FROM (SELECT order_id, order_time,
             max(order_time) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM delivery_orders)
WHERE latest_before > order_time
"""

# ---------------------------------------------------------------- couriers


def courier_daily_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, deliveries and busiest hour per courier and day."""
    return couriers.courier_daily_workload(_orders(spark, base_dir))


COURIER_DAILY_WORKLOAD_SQL = """
SELECT courier_id, order_date, CAST(sum(n) AS BIGINT) AS orders, CAST(sum(dl) AS BIGINT) AS delivered_orders,
       CAST(max(n) AS BIGINT) AS busiest_hour_orders
FROM (SELECT courier_id, CAST(order_time AS DATE) AS order_date, hour(order_time) AS h, count(*) AS n,
             sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) AS dl
      FROM delivery_orders GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""


def courier_location_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations served per courier and its main location."""
    return couriers.courier_location_coverage(_orders(spark, base_dir))


COURIER_LOCATION_COVERAGE_SQL = """
WITH p AS (SELECT courier_id, location, count(*) AS n FROM delivery_orders GROUP BY 1, 2)
SELECT courier_id, CAST(sum(n) AS BIGINT) AS orders, count(location) AS locations,
       arg_min(location, (-n, location)) AS main_location, max(n) AS main_location_orders
FROM p GROUP BY courier_id
"""


def courier_shift_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier and day: orders, first and last order, longest idle gap."""
    return couriers.courier_shift_gaps(_orders(spark, base_dir))


COURIER_SHIFT_GAPS_SQL = """
SELECT courier_id, order_date, count(*) AS orders, min(order_time) AS first_order_time,
       max(order_time) AS last_order_time, max(gap) AS longest_gap_minutes
FROM (SELECT courier_id, CAST(order_time AS DATE) AS order_date, order_time,
             CASE WHEN CAST(prev AS DATE) = CAST(order_time AS DATE) THEN date_sub('minute', prev, order_time) END AS gap
      FROM (SELECT *, lag(order_time) OVER (PARTITION BY courier_id ORDER BY order_time, order_id) AS prev
            FROM delivery_orders))
GROUP BY 1, 2
"""


def courier_longest_miss_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive undelivered orders per courier."""
    return couriers.courier_longest_miss_streak(_orders(spark, base_dir))


COURIER_LONGEST_MISS_STREAK_SQL = """
WITH o AS (
  SELECT courier_id, order_id, order_time, coalesce(order_status <> 'Delivered', true) AS miss,
         row_number() OVER (PARTITION BY courier_id ORDER BY order_time, order_id) AS pos,
         sum(CASE WHEN coalesce(order_status <> 'Delivered', true) THEN 0 ELSE 1 END)
             OVER (PARTITION BY courier_id ORDER BY order_time, order_id ROWS UNBOUNDED PRECEDING) AS hits
  FROM delivery_orders),
runs AS (
  SELECT courier_id, hits, count(*) AS len, min(pos) AS start_pos, arg_min(order_id, pos) AS start_id
  FROM o WHERE miss GROUP BY 1, 2),
best AS (
  SELECT courier_id, arg_max(start_id, (len, -start_pos)) AS start_id, max(len) AS len FROM runs GROUP BY 1)
SELECT c.courier_id, c.orders, CAST(coalesce(b.len, 0) AS BIGINT) AS longest_streak, b.start_id AS streak_start_order_id
FROM (SELECT courier_id, count(*) AS orders FROM delivery_orders GROUP BY 1) c
LEFT JOIN best b USING (courier_id)
"""

# ---------------------------------------------------------------- quality


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids used on more than one row."""
    return quality.check_primary_key(_orders(spark, base_dir))


CHECK_PRIMARY_KEY_SQL = """
SELECT order_id, count(*) AS n_rows FROM delivery_orders WHERE order_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""


def audit_stored_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every breach of the six integrity rules."""
    return quality.audit_stored_orders(_orders(spark, base_dir))


AUDIT_STORED_ORDERS_SQL = """
SELECT DISTINCT order_id, rule FROM (
  SELECT order_id, 'not_null' AS rule FROM delivery_orders
   WHERE order_id IS NULL OR order_time IS NULL OR order_value IS NULL OR location IS NULL
      OR courier_id IS NULL OR order_status IS NULL
  UNION ALL SELECT order_id, 'status_domain' FROM delivery_orders
   WHERE order_status NOT IN ('Delivered', 'Cancelled', 'Failed')
  UNION ALL SELECT order_id, 'text_length' FROM delivery_orders
   WHERE length(location) > 100 OR length(courier_id) > 20
  UNION ALL SELECT order_id, 'delivery_after_order' FROM delivery_orders WHERE delivery_time <= order_time
  UNION ALL SELECT order_id, 'positive_value' FROM delivery_orders WHERE order_value <= 0
  UNION ALL SELECT order_id, 'primary_key' FROM delivery_orders WHERE order_id IS NOT NULL
   GROUP BY order_id HAVING count(*) > 1)
"""


def data_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, distinct values, range and text length per column."""
    return quality.data_quality_profile(_orders(spark, base_dir))


DATA_QUALITY_PROFILE_SQL = """
SELECT 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       CAST(min(order_id) AS VARCHAR) AS min_value, CAST(max(order_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_chars FROM delivery_orders
UNION ALL SELECT 'order_time', count(*) - count(order_time), count(DISTINCT order_time),
       strftime(min(order_time), '%Y-%m-%d %H:%M:%S'), strftime(max(order_time), '%Y-%m-%d %H:%M:%S'), NULL FROM delivery_orders
UNION ALL SELECT 'delivery_time', count(*) - count(delivery_time), count(DISTINCT delivery_time),
       strftime(min(delivery_time), '%Y-%m-%d %H:%M:%S'), strftime(max(delivery_time), '%Y-%m-%d %H:%M:%S'), NULL FROM delivery_orders
UNION ALL SELECT 'order_value', count(*) - count(order_value), count(DISTINCT order_value),
       CAST(min(order_value) AS VARCHAR), CAST(max(order_value) AS VARCHAR), NULL FROM delivery_orders
UNION ALL SELECT 'location', count(*) - count(location), count(DISTINCT location),
       min(location), max(location), CAST(max(length(location)) AS INTEGER) FROM delivery_orders
UNION ALL SELECT 'courier_id', count(*) - count(courier_id), count(DISTINCT courier_id),
       min(courier_id), max(courier_id), CAST(max(length(courier_id)) AS INTEGER) FROM delivery_orders
UNION ALL SELECT 'order_status', count(*) - count(order_status), count(DISTINCT order_status),
       min(order_status), max(order_status), CAST(max(length(order_status)) AS INTEGER) FROM delivery_orders
"""


def identical_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of orders equal in every column but the id."""
    return quality.identical_order_rows(_orders(spark, base_dir))


IDENTICAL_ORDER_ROWS_SQL = """
SELECT order_time, delivery_time, order_value, location, courier_id, order_status,
       count(*) AS n_orders, min(order_id) AS min_order_id, max(order_id) AS max_order_id
FROM delivery_orders GROUP BY ALL HAVING count(*) >= 2
"""


def location_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location spellings differing only in case, spaces or accents."""
    return quality.location_name_variants(_orders(spark, base_dir))


# ---------------------------------------------------------------- sketches


def approx_distinct_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct couriers per location."""
    return sketches.approx_distinct_couriers(_orders(spark, base_dir))


def approx_processing_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 processing minutes per location."""
    return sketches.approx_processing_quantiles(_orders(spark, base_dir))


def approx_top_couriers(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The couriers with the most orders, from a one-pass sketch."""
    return sketches.approx_top_couriers(_orders(spark, base_dir), k)


def sampled_kpis(spark: SparkSession, base_dir: str, fraction: float = 0.01) -> DataFrame:
    """Order count and rates estimated from a 1% sample."""
    return sketches.sampled_kpis(_orders(spark, base_dir), fraction)


def delivery_time_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of placed orders delivered within any number of minutes, per location."""
    return delivery_curve.delivery_time_curve(read_orders(spark, base_dir))


DELIVERY_TIME_CURVE_SQL = f"""
WITH timed AS (
  SELECT location, {MINUTES_SQL} AS minutes, order_status = 'Delivered' AS delivered FROM delivery_orders
  WHERE CASE WHEN delivery_time IS NULL THEN order_status <> 'Delivered' ELSE delivery_time > order_time END),
counts AS (SELECT location, minutes, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders FROM timed GROUP BY 1, 2),
waiting AS (
  SELECT location, minutes, delivered_orders,
         CAST(sum(orders) OVER (PARTITION BY location ORDER BY minutes DESC NULLS FIRST) AS BIGINT) AS open_orders
  FROM counts)
SELECT location, minutes, open_orders, delivered_orders,
       1 - product(1 - delivered_orders / open_orders) OVER (PARTITION BY location ORDER BY minutes) AS delivered_share
FROM waiting WHERE delivered_orders > 0
"""


def courier_adjusted_fulfillment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each courier's deliveries against what others achieve at the same locations and hours."""
    return diagnosis.courier_adjusted_fulfillment(read_orders(spark, base_dir))


COURIER_ADJUSTED_FULFILLMENT_SQL = """
WITH o AS (SELECT location, hour(order_time) AS h, courier_id, count(*) AS n, count(*) FILTER (WHERE order_status = 'Delivered') AS d
           FROM delivery_orders GROUP BY ALL),
pairs AS (SELECT a.courier_id, a.n, a.d, sum(b.n) AS others, sum(b.d) AS others_delivered
          FROM o a LEFT JOIN o b ON a.location = b.location AND a.h = b.h AND a.courier_id <> b.courier_id
          GROUP BY a.location, a.h, a.courier_id, a.n, a.d),
sums AS (SELECT courier_id, CAST(sum(n) AS BIGINT) AS total_orders,
                CAST(coalesce(sum(n) FILTER (WHERE others > 0), 0) AS BIGINT) AS compared_orders,
                CAST(coalesce(sum(d) FILTER (WHERE others > 0), 0) AS BIGINT) AS delivered_orders,
                coalesce(sum(n * CAST(others_delivered AS DOUBLE) / others), 0) AS expected_deliveries
         FROM pairs GROUP BY courier_id)
SELECT *, CASE WHEN expected_deliveries > 0 THEN delivered_orders / expected_deliveries END AS score FROM sums
"""
