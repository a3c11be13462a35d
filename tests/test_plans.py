"""Physical plans: no Python in KPI paths, filters and pruning reach the scan."""

from __future__ import annotations

from orderpulse.operators import kpis
from orderpulse.plans import dashboard, feed_jobs
from orderpulse.sources.tables import read_orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plans_have_no_python(spark, sf0001):
    for job in [dashboard.kpi_report, dashboard.kpis_by_location, dashboard.processing_time_percentiles,
                dashboard.courier_daily_workload, feed_jobs.validate_feed_batches]:
        plan = _plan(job(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_status_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(kpis.filter_by_status(read_orders(spark, sf0001), "Failed"))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Failed)]" in plan


def test_kpi_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(kpis.kpi_report(read_orders(spark, sf0001)))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "location" not in read_schema and "courier_id" not in read_schema and "order_value" not in read_schema
