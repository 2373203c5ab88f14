"""Physical plans stay in the JVM, push scopes to the scan and never join without keys."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tillroll import jobs
from tillroll.plans.oracle import oracle_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
WITHOUT_SQL = {
    "new_customers_by_month", "new_corporate_customers", "new_customers_by_location", "repeat_lines_by_month",
    "repeat_revenue_by_month", "consumer_repeat_revenue", "city_repeat_lines", "city_segment_repeat_lines",
    "city_repeat_sales", "state_repeat_lines", "state_repeat_lines_quarterly", "delivery_survival",
    "open_orders_by_day", "same_customers", "discount_effect", "revenue_rollup",
}
REPORTS = sorted(set(oracle_queries()) | WITHOUT_SQL)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python_and_without_keyless_joins(spark, tables, name):
    plan = plan_text(getattr(jobs, name)(spark, tables))
    assert not any(node in plan for node in PAIRING_NODES), plan
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "name", ["total_revenue", "sales_totals", "category_revenue", "monthly_revenue", "discount_cost"]
)
def test_lines_are_summed_before_they_meet_the_products(spark, tables, name):
    """In the plan, read from the top, the join with products comes before the lines' sums."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(getattr(jobs, name)(spark, tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = plan.index("SortMergeJoin [product_id")
    assert "HashAggregate(keys=" in plan[join : plan.index("store_carts.parquet")]


def test_place_filters_reach_the_scan(spark, tables):
    plan = plan_text(jobs.city_repeat_lines(spark, tables))
    assert "EqualTo(city,New York City)" in plan
    plan = plan_text(jobs.deliveries_by_city(spark, tables))
    assert "EqualTo(state,California)" in plan


def test_scans_read_only_the_columns_they_use(spark, tables):
    plan = plan_text(jobs.order_count(spark, tables))
    assert "ReadSchema: struct<order_date:date>" in plan


@pytest.mark.parametrize("name", ["repeat_revenue_by_month", "city_repeat_sales", "state_repeat_lines"])
def test_repeat_reports_read_the_lines_once(spark, tables, name):
    plan = plan_text(getattr(jobs, name)(spark, tables))
    assert "partial_min" in plan
    assert plan.count("store_carts.parquet") == 1


def test_numbering_leaves_no_files_and_windows_see_no_customer_whole(spark, tables):
    plan = plan_text(jobs.purchase_sequence(spark, tables))
    assert "ExistingRDD" not in plan and "rangepartitioning" not in plan
    ranked = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert ranked and all("order_id#" in line.split("], [")[1] for line in ranked)
