"""Physical plans: native expressions only, map-side reduction before shuffles, pushdown."""

import pytest

from ordercraft import jobs
from ordercraft.operators import reports as R
from ordercraft.plans import publish as P
from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources.tables import load_feeds

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["consolidate_orders", "kpis", "monthly_volume", "top_customers_by_status", "volume_cells", "duplicate_order_report",
     "overridden_sheet_rows", "normalized_keys", "approx_top_customers", "top_customers_per_year"],
)
def test_no_python_in_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_dedup_limits_groups_before_the_shuffle(spark, data_dir):
    df = consolidate(load_feeds(spark, f"{data_dir}/sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_per_year_limits_before_the_shuffle(spark, data_dir):
    df = R.top_customers_per_year(clean(consolidate(load_feeds(spark, f"{data_dir}/sf0.001"))))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_reports_aggregate_map_side(spark, data_dir):
    final = clean(consolidate(load_feeds(spark, f"{data_dir}/sf0.001")))
    for df in (R.kpis(final), R.monthly_volume(final), R.volume_cells(final)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "partial_count" in plan


def test_period_filter_reaches_published_scan(spark, data_dir, scratch_dir):
    final = clean(consolidate(load_feeds(spark, f"{data_dir}/sf0.001")))
    table = f"{scratch_dir}/by-year"
    P.publish_by_year(final, table)
    plan = _plan(P.read_by_year(spark, table, "2025-01-01", "2025-12-31"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "PartitionFilters" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = R.monthly_volume(clean(consolidate(load_feeds(spark, f"{data_dir}/sf0.001"))))
    plan = _plan(df)
    # Columns no step of the report needs are never read.
    for unused in ("required_date", "hire_date", "title", "company_name"):
        assert unused not in plan


def test_consolidation_shuffles_only_ids_of_the_history(spark, data_dir):
    """Workbook rows are matched with a scan of the history's IDs; its other columns are never ranked."""
    plan = _plan(consolidate(load_feeds(spark, f"{data_dir}/sf0.001")))
    assert "ReadSchema: struct<order_id:bigint>" in plan[plan.index("LeftAnti") :]
    assert all("row_no" in line for line in plan.splitlines() if " Sort [order_id" in line)


def test_building_a_query_starts_no_job(spark, data_dir):
    feeds = load_feeds(spark, f"{data_dir}/sf0.001")
    spark.sparkContext.setJobGroup("building", "building a plan")
    consolidate(feeds)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not started


def test_top_customer_reports_consolidate_once(spark, data_dir):
    final = clean(consolidate(load_feeds(spark, f"{data_dir}/sf0.001")))
    for report in (R.top_customers_by_status, R.top_customers_monthly_volume):
        assert _plan(report(final)).count("LeftAnti") == 1
