"""What crosses the network and what is written: keys, counts and narrow rows, not whole tables again."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tillroll import jobs
from tillroll.sources.load import split_by_key


@pytest.fixture
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def without_broadcasts(spark):
    """Plans as they are for tables too large to copy to every executor."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_products_are_counted_by_number_not_by_name(spark, tables, without_broadcasts):
    plan = plan_text(jobs.bought_together(spark, tables))
    assert "hashpartitioning(first#" in plan
    assert "hashpartitioning(product_" not in plan


def test_product_names_join_the_sales_lines_last(spark, tables, without_broadcasts):
    plan = plan_text(jobs.sales_lines(spark, tables))
    assert plan.index("SortMergeJoin [product_id") < plan.index("SortMergeJoin [order_id")


def test_numbered_lines_are_not_shuffled_again_for_their_offsets(spark, tables, without_broadcasts):
    """Read from the top, the numbering comes before any shuffle of the lines."""
    plan = plan_text(jobs.purchase_sequence(spark, tables))
    assert "Exchange" not in plan[plan.index("SortMergeJoin") : plan.index("row_number()")]


def test_rows_with_their_own_key_are_loaded_without_a_shuffle(spark):
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(50)] + [(1, "v1"), (2, "w")], "k long, v string")
    clean, _ = split_by_key(rows, "k")
    plan = plan_text(clean)
    assert "hashpartitioning" not in plan[: plan.index("LeftAnti")]
    assert clean.count() == 49
