"""Run every report on one snapshot of the four tables and write each as a named table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lines import monthly_sales, order_facts, product_sales
from tillroll.plans import customers, decisions, delivery, geography, matching, overview, patterns, quality
from tillroll.plans import revenue, trends, value
from tillroll.sources.store import Store

# Report name and how to build it from the store, with default parameters.
REPORTS: dict[str, Callable[[Store], DataFrame]] = {
    "order_date_range": revenue.order_date_range,
    "order_count": revenue.order_count,
    "total_revenue": revenue.total_revenue,
    "sales_totals": revenue.sales_totals,
    "product_categories": revenue.product_categories,
    "monthly_revenue": revenue.monthly_revenue,
    "category_revenue": revenue.category_revenue,
    "top_products": revenue.top_products,
    "segment_summary": customers.segment_summary,
    "new_customers_by_month": customers.new_customers_by_month,
    "new_corporate_customers": lambda s: customers.new_customers_by_month(s, "Corporate"),
    "repeat_lines_by_month": customers.repeat_lines_by_month,
    "repeat_revenue_by_month": customers.repeat_revenue_by_month,
    "consumer_repeat_revenue": lambda s: customers.repeat_revenue_by_month(s, "Consumer"),
    "line_revenue_stats": customers.line_revenue_stats,
    "consumer_line_stats": lambda s: customers.line_revenue_stats(s, "Consumer"),
    "avg_lines_per_order": customers.avg_lines_per_order,
    "consumer_lines_per_order": lambda s: customers.avg_lines_per_order(s, "Consumer"),
    "avg_deliveries_per_customer": customers.avg_deliveries_per_customer,
    "consumer_deliveries": lambda s: customers.avg_deliveries_per_customer(s, "Consumer"),
    "avg_units_per_order": customers.avg_units_per_order,
    "avg_order_value": customers.avg_order_value,
    "avg_sites_per_customer": customers.avg_sites_per_customer,
    "avg_distinct_products_per_order": customers.avg_distinct_products_per_order,
    "segment_footprint": customers.segment_footprint,
    "segment_comparison": customers.segment_comparison,
    "active_customers_by_month": customers.active_customers_by_month,
    "cohort_retention": customers.cohort_retention,
    "customer_profile": customers.customer_profile,
    "first_order_cohort": customers.first_order_cohort,
    "on_time_by_ship_mode": delivery.on_time_by_ship_mode,
    "late_share_by_quarter": delivery.late_share_by_quarter,
    "second_class_late_share": lambda s: delivery.late_share_by_quarter(s, ship_mode="Second Class"),
    "deliveries_by_city": geography.deliveries_by_city,
    "deliveries_by_city_all": geography.deliveries_by_city_all,
    "deliveries_by_state": geography.deliveries_by_state,
    "city_repeat_lines": geography.city_repeat_lines,
    "city_segment_repeat_lines": lambda s: geography.city_repeat_lines(s, "Los Angeles", "Corporate"),
    "city_monthly_sales": geography.city_monthly_sales,
    "city_repeat_sales": lambda s: geography.city_monthly_sales(
        s, "New York City", "Corporate", repeat_only=True
    ),
    "state_repeat_lines": geography.state_repeat_lines,
    "state_repeat_lines_quarterly": lambda s: geography.state_repeat_lines(s, grain="quarter"),
    "new_customers_by_location": geography.new_customers_by_location,
    "state_store_ranking": geography.state_store_ranking,
    "monthly_kpis": overview.monthly_kpis,
    "delivery_time_by_state": delivery.delivery_time_by_state,
    "segment_mix_by_month": customers.segment_mix_by_month,
    "repeat_interval": customers.repeat_interval,
    "product_revenue_pareto": revenue.product_revenue_pareto,
    "state_monthly_trend": geography.state_monthly_trend,
    "discount_cost": revenue.discount_cost,
    "unmatched_rows": quality.unmatched_rows,
    "customer_rfm": decisions.customer_rfm,
    "bought_together": decisions.bought_together,
    "store_site_selection": decisions.store_site_selection,
    "demand_forecast": decisions.demand_forecast,
    "delivery_survival": delivery.delivery_survival,
    "open_orders_by_day": delivery.open_orders_by_day,
    "next_purchase": patterns.next_purchase,
    "same_customers": matching.same_customers,
    "sales_change_points": trends.sales_change_points,
    "discount_effect": trends.discount_effect,
    "revenue_rollup": trends.revenue_rollup,
    "customer_value": value.customer_value,
}


def business_review(store: Store, out_dir: str, parallel: int = 8) -> DataFrame:
    """Write each report to ``<out_dir>/<report>`` as Parquet and list what was written.

    All reports read the same :class:`Store`, whose file listings are fixed when it is
    loaded, so they describe one snapshot even if files are appended meanwhile. What many of them
    start from is worked out once and kept (memory, then disk) while the review runs: lines and
    orders dealt out and sorted by order, so that joining them moves and sorts no row again, and
    the sums per order, per product and per month. Lost blocks are recomputed from the same files.
    Reports are submitted ``parallel`` at a time so small
    ones share the cluster. A rerun replaces each
    table. The result has one row per report: ``report`` and ``rows`` read back from the files.
    """
    out = out_dir.rstrip("/")
    spark = store.delivery.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared: list[DataFrame] = []

    def keep(frame: DataFrame) -> DataFrame:
        shared.append(frame.persist(StorageLevel.MEMORY_AND_DISK))
        # Worked out at once, so that the reports, which start together, find it whole.
        frame.count()
        return frame

    def keep_by_order(frame: DataFrame) -> DataFrame:
        return keep(frame.repartition(partitions, "order_id").sortWithinPartitions("order_id"))

    def write(item: tuple[str, Callable[[Store], DataFrame]]) -> str:
        name, build = item
        build(store).write.mode("overwrite").parquet(f"{out}/{name}")
        return name

    try:
        store = replace(store, carts=keep_by_order(store.carts), delivery=keep_by_order(store.delivery))
        store = replace(store, order_facts=keep_by_order(order_facts(store, distinct_products=True)))
        # Spark's cache finds these again in every report whose plan contains them.
        keep(product_sales(store))
        keep(monthly_sales(store))
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            written = list(pool.map(write, REPORTS.items()))
    finally:
        for frame in shared:
            frame.unpersist()
    listing = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        for name in written
    ]
    return reduce(DataFrame.unionByName, listing)
