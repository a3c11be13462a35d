"""Building blocks for the DuckDB statements kept beside the jobs.

Each statement states, in DuckDB's dialect over the tables registered as
views under their own names, what a job returns. Tests run both and compare.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, factor: int = 1, out: str = "DECIMAL(18,2)") -> str:
    """Exact ``factor * num / den`` rounded half away from zero to two decimals.

    Integer arithmetic on HUGEINT, so a near-tie rounds the right way.
    """
    return (
        f"CASE WHEN ({den}) > 0 AND ({num}) IS NOT NULL THEN CAST(CAST("
        f"sign({num}) * ((abs(CAST({num} AS HUGEINT)) * {2 * factor * 100} + ({den})) // (2 * CAST({den} AS HUGEINT)))"
        f" AS DOUBLE) / 100 AS {out}) END"
    )


def pct_sql(num: str, den: str) -> str:
    """100 * num / den as DECIMAL(5,2), rounded half away from zero."""
    return ratio_sql(num, den, factor=100, out="DECIMAL(5,2)")


# Whole minutes from order to delivery, truncated toward zero.
MINUTES_SQL = "date_sub('minute', order_time, delivery_time)"

# Delivered orders with a delivery time: the rows the average uses.
TIMED_SQL = "order_status = 'Delivered' AND delivery_time IS NOT NULL"

# Counts and sums every KPI is derived from.
KPI_AGGREGATES_SQL = f"""
    count(*) AS total_orders,
    CAST(sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
    CAST(sum(CASE WHEN order_status = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_orders,
    CAST(sum(CASE WHEN order_status = 'Failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_orders,
    count(CASE WHEN {TIMED_SQL} THEN 1 END) AS timed_orders,
    CAST(sum(CASE WHEN {TIMED_SQL} THEN {MINUTES_SQL} END) AS BIGINT) AS timed_minutes
"""

# The three KPIs from the columns of KPI_AGGREGATES_SQL.
KPI_VALUES_SQL = f"""
    {pct_sql('delivered_orders', 'total_orders')} AS fulfillment_rate_pct,
    {pct_sql('cancelled_orders', 'total_orders')} AS cancellation_rate_pct,
    {ratio_sql('timed_minutes', 'timed_orders')} AS avg_processing_time_mins
"""


def kpis_by_sql(key_expr: str, key_name: str) -> str:
    """KPIs and status counts per group of one key expression."""
    return f"""
SELECT {key_name}, total_orders, delivered_orders, cancelled_orders, failed_orders, {KPI_VALUES_SQL}
FROM (SELECT {key_expr} AS {key_name}, {KPI_AGGREGATES_SQL} FROM delivery_orders GROUP BY 1)
"""
