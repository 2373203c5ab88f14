"""Runnable jobs: each takes a session and the folder holding the four store tables.

Each job reads ``store_customers``, ``store_products``, ``store_delivery`` and ``store_carts``
(``<tables_dir>/<name>.parquet``), runs one report with its default parameters and returns the
lazy result. Jobs that also write (exports, clean tables, the stream) keep their files under
:func:`tillroll.session.work_dir` unless given another folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.delivery import delivery_status as _delivery_status
from tillroll.operators.lines import order_lines, sales_lines as _sales_lines
from tillroll.operators.sequence import purchase_sequence as _purchase_sequence
from tillroll.plans import customers, decisions, delivery, exports, geography, matching, overview, patterns, quality
from tillroll.plans import revenue, review, trends, value
from tillroll.session import work_dir
from tillroll.sources import load
from tillroll.sources.schemas import COSTS, PROMISES
from tillroll.sources.store import delivery_scan as _delivery_scan
from tillroll.sources.store import load_store, table_path
from tillroll.streaming.overdue import read_overdue_parcels, start_overdue_parcels_stream
from tillroll.streaming.revenue import read_monthly_revenue, start_monthly_revenue_stream


def _store(spark: SparkSession, tables_dir: str):
    return load_store(spark, tables_dir)


# Scans and shared relations


def delivery_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order and delivery table with its declared types."""
    return _delivery_scan(_store(spark, tables_dir))


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced line with its product and order."""
    return _sales_lines(_store(spark, tables_dir))


def purchase_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's lines (of known orders, any product) numbered in purchase order."""
    store = _store(spark, tables_dir)
    return _purchase_sequence(order_lines(store, store.delivery))


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order classified as late, on time or unclassified."""
    return _delivery_status(_store(spark, tables_dir).delivery)


# Revenue


def order_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.order_date_range(_store(spark, tables_dir))


def order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.order_count(_store(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.total_revenue(_store(spark, tables_dir))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.sales_totals(_store(spark, tables_dir))


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.product_categories(_store(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue(_store(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.category_revenue(_store(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_products(_store(spark, tables_dir))


def discount_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.discount_cost(_store(spark, tables_dir))


def unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_rows(_store(spark, tables_dir))


# Customers


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.segment_summary(_store(spark, tables_dir))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_customers_by_month(_store(spark, tables_dir), segment="Consumer")


def new_corporate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_customers_by_month(_store(spark, tables_dir), segment="Corporate")


def repeat_lines_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_lines_by_month(_store(spark, tables_dir), segment="Corporate")


def repeat_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_revenue_by_month(_store(spark, tables_dir), segment="Corporate")


def consumer_repeat_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_revenue_by_month(_store(spark, tables_dir), segment="Consumer")


def line_revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.line_revenue_stats(_store(spark, tables_dir), segment="Corporate")


def consumer_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.line_revenue_stats(_store(spark, tables_dir), segment="Consumer")


def avg_lines_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_lines_per_order(_store(spark, tables_dir), segment="Corporate")


def consumer_lines_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_lines_per_order(_store(spark, tables_dir), segment="Consumer")


def avg_deliveries_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_deliveries_per_customer(_store(spark, tables_dir), segment="Corporate")


def consumer_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_deliveries_per_customer(_store(spark, tables_dir), segment="Consumer")


def avg_units_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_units_per_order(_store(spark, tables_dir), segment="Corporate")


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_order_value(_store(spark, tables_dir), segment="Corporate")


def avg_sites_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_sites_per_customer(_store(spark, tables_dir), segment="Corporate")


def avg_distinct_products_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_distinct_products_per_order(_store(spark, tables_dir), segment="Corporate")


def segment_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.segment_footprint(_store(spark, tables_dir), segment="Corporate")


def segment_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.segment_comparison(_store(spark, tables_dir))


def active_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.active_customers_by_month(_store(spark, tables_dir))


def active_customers_by_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.active_customers_by_month_approx(_store(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(_store(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_profile(_store(spark, tables_dir))


# Delivery


def on_time_by_ship_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.on_time_by_ship_mode(_store(spark, tables_dir))


def late_share_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.late_share_by_quarter(_store(spark, tables_dir))


def second_class_late_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.late_share_by_quarter(_store(spark, tables_dir), ship_mode="Second Class")


# Geography


def deliveries_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.deliveries_by_city(_store(spark, tables_dir), state="California")


def deliveries_by_city_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.deliveries_by_city_all(_store(spark, tables_dir))


def deliveries_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.deliveries_by_state(_store(spark, tables_dir))


def city_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.city_repeat_lines(_store(spark, tables_dir), city="New York City")


def city_segment_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.city_repeat_lines(_store(spark, tables_dir), city="Los Angeles", segment="Corporate")


def city_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.city_monthly_sales(_store(spark, tables_dir), city="New York City")


def city_repeat_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.city_monthly_sales(
        _store(spark, tables_dir), city="New York City", segment="Corporate", repeat_only=True
    )


def state_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.state_repeat_lines(_store(spark, tables_dir), state="California")


def state_repeat_lines_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.state_repeat_lines(_store(spark, tables_dir), state="California", grain="quarter")


def new_customers_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.new_customers_by_location(_store(spark, tables_dir))


def state_store_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.state_store_ranking(_store(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.monthly_kpis(_store(spark, tables_dir))


# Jobs that write. Their files go under the session's shared work folder, one folder per job
# and input, so runs over different table folders never mix.


def _output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"


def cohort_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the Corporate first-order cohort as a CSV report and return its rows."""
    path = _output_dir(spark, "cohort_export", tables_dir) + "/report"
    return exports.cohort_export(_store(spark, tables_dir), path, segment="Corporate")


def store_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean tables and a quarantine; return the counts per table."""
    return load.store_load(spark, tables_dir, _output_dir(spark, "store_load", tables_dir))


def business_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report as a named table; return each report's row count."""
    out = _output_dir(spark, "business_review", tables_dir)
    return review.business_review(_store(spark, tables_dir), out)


def monthly_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order lines into revenue by month until caught up; return the result.

    Progress is kept per input folder, so a rerun resumes where the last one stopped.
    """
    base = _output_dir(spark, "monthly_revenue_stream", tables_dir)
    start_monthly_revenue_stream(
        spark,
        table_path(tables_dir, "store_carts"),
        lambda: _store(spark, tables_dir),
        output_path=f"{base}/result",
        checkpoint_path=f"{base}/checkpoint",
    ).awaitTermination()
    return read_monthly_revenue(spark, f"{base}/result", _store(spark, tables_dir))


def overdue_parcels_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the orders and deliveries until caught up; return the current overdue alerts.

    Progress is kept per input folder, so a rerun resumes where the last one stopped.
    """
    base = _output_dir(spark, "overdue_parcels_stream", tables_dir)
    start_overdue_parcels_stream(
        spark, table_path(tables_dir, "store_delivery"), f"{base}/result", f"{base}/checkpoint"
    ).awaitTermination()
    return read_overdue_parcels(spark, f"{base}/result")


# Further reports


def delivery_time_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_time_by_state(_store(spark, tables_dir))


def segment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.segment_mix_by_month(_store(spark, tables_dir))


def repeat_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_interval(_store(spark, tables_dir))


def product_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.product_revenue_pareto(_store(spark, tables_dir))


def state_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.state_monthly_trend(_store(spark, tables_dir))


# Decisions


def product_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and profit per product; also reads ``store_costs``."""
    costs = spark.read.schema(COSTS).parquet(table_path(tables_dir, "store_costs"))
    return decisions.product_profit(_store(spark, tables_dir), costs)


def promise_keeping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels later than promised; also reads ``store_promises``."""
    promises = spark.read.schema(PROMISES).parquet(table_path(tables_dir, "store_promises"))
    return decisions.promise_keeping(_store(spark, tables_dir), promises)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.customer_rfm(_store(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.bought_together(_store(spark, tables_dir))


def store_site_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.store_site_selection(_store(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.demand_forecast(_store(spark, tables_dir))


def delivery_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_survival(_store(spark, tables_dir))


def open_orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.open_orders_by_day(_store(spark, tables_dir))


def next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.next_purchase(_store(spark, tables_dir))


def same_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.same_customers(_store(spark, tables_dir))


def sales_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sales_change_points(_store(spark, tables_dir))


def discount_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.discount_effect(_store(spark, tables_dir))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_rollup(_store(spark, tables_dir))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value.customer_value(_store(spark, tables_dir))
