"""Who the customers are, when they were won, and how they buy.

A segment is the customer's stored segment compared exactly: ``corporate`` or a NULL segment
matches neither ``Corporate`` nor ``Consumer``. Customer scopes are applied to orders before
any line is joined. Means are taken from exact sums and counts and rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import mean, month_label, rounded
from tillroll.operators.lines import (
    order_facts,
    order_lines,
    order_revenue,
    priced_order_lines,
    purchases,
    scoped_orders,
)
from tillroll.operators.sequence import first_purchase_dates, new_customers_per_month, repeat_summary
from tillroll.sources.store import Store

SEGMENTS = ("Corporate", "Consumer")


def segment_summary(store: Store) -> DataFrame:
    """Buying customers and their revenue per segment, highest revenue first.

    Revenue is summed per order, then per customer, and only then joined to the customer
    table, so each join sees one row per order or per customer. A customer counts once they
    have a priced line, even one without revenue; customers missing from the customer table
    are left out, and a NULL segment is a group of its own.
    """
    per_order = order_revenue(store)
    per_customer = (
        per_order.join(store.delivery.select("order_id", "cust_id"), "order_id", "inner")
        .groupBy("cust_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer.join(store.customers.select("cust_id", "segment"), "cust_id", "inner")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("cust_cnt"), rounded(F.sum("revenue"), 0).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("segment").asc_nulls_last())
    )


def first_order_cohort(store: Store, segment: str = "Corporate") -> DataFrame:
    """One row per customer of the segment with a purchase: first order date and its month.

    A purchase is an order with at least one line of any product. Sorted by date, then id.
    """
    firsts = first_purchase_dates(purchases(scoped_orders(store, segment=segment), store))
    return firsts.select(
        "cust_id",
        F.col("first_order_date").alias("order_date"),
        month_label("first_order_date").alias("first_visit"),
    ).orderBy("order_date", "cust_id")


def new_customers_by_month(store: Store, segment: str = "Consumer") -> DataFrame:
    """Customers of the segment by the month of their first purchase."""
    return new_customers_per_month(purchases(scoped_orders(store, segment=segment), store))


def repeat_lines_by_month(store: Store, segment: str = "Corporate") -> DataFrame:
    """Lines of the segment per month, leaving out each customer's first line.

    The other lines of a first order stay. Lines of any product count.
    """
    lines = order_lines(store, scoped_orders(store, segment=segment)).withColumn("month", month_label())
    return repeat_summary(lines, "month").orderBy("month")


def repeat_revenue_by_month(store: Store, segment: str = "Corporate") -> DataFrame:
    """Priced lines and revenue of the segment per month, leaving out each first priced line."""
    lines = priced_order_lines(store, scoped_orders(store, segment=segment)).withColumn(
        "month", month_label()
    )
    return (
        repeat_summary(lines, "month", revenue="revenue")
        .select("month", "lines_cnt", rounded("revenue", 0).alias("revenue"))
        .orderBy("month")
    )


def line_revenue_stats(store: Store, segment: str = "Corporate") -> DataFrame:
    """Count, sum, mean, maximum and minimum of the segment's line revenue.

    Both counts count lines. With no lines the counts are 0 and the rest NULL.
    """
    lines = priced_order_lines(store, scoped_orders(store, segment=segment))
    return lines.agg(
        F.count("order_id").alias("order_id_cnt"),
        F.count("cust_id").alias("cust_id_cnt"),
        rounded(F.sum("revenue"), 0).alias("sum_revenue"),
        mean(F.sum("revenue"), F.count("revenue"), 0).alias("avg_revenue"),
        rounded(F.max("revenue"), 0).alias("max_revenue"),
        rounded(F.min("revenue"), 0).alias("min_revenue"),
    )


def _segment_order_facts(store: Store, orders: DataFrame, distinct_products: bool = False) -> DataFrame:
    """Per-order facts of the given orders; orders without lines are absent."""
    return orders.join(order_facts(store, distinct_products), "order_id", "inner")


def _basket_columns() -> dict[str, Column]:
    """Aggregates over per-order facts, shared by the single-segment and combined reports."""
    priced = F.col("priced_cnt") > 0
    named = F.sum(F.when(priced, F.col("named_cnt")))
    priced_orders = F.count_if(priced)
    return {
        "priced_orders_cnt": priced_orders,
        "lines_cnt": named,
        "avg_lines": mean(named, priced_orders, 2),
        "orders_with_lines_cnt": F.count(F.lit(1)),
        "avg_quantity": mean(F.sum("units"), F.count("units"), 1),
        "avg_revenue": mean(F.sum("revenue"), F.count("revenue"), 1),
        "avg_products": mean(F.sum(F.when(priced, F.col("products_cnt"))), priced_orders, 2),
    }


def avg_lines_per_order(store: Store, segment: str = "Corporate") -> DataFrame:
    """Orders with a priced line, their named priced lines, and lines per order (2 places)."""
    c = _basket_columns()
    return _segment_order_facts(store, scoped_orders(store, segment=segment)).agg(
        c["priced_orders_cnt"].alias("orders_cnt"),
        c["lines_cnt"].alias("lines_cnt"),
        c["avg_lines"].alias("avg_lines"),
    )


def avg_units_per_order(store: Store, segment: str = "Corporate") -> DataFrame:
    """Orders with any line and their mean units per order (1 place)."""
    units = store.carts.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return scoped_orders(store, segment=segment).join(units, "order_id").agg(
        F.count(F.lit(1)).alias("orders_cnt"),
        mean(F.sum("units"), F.count("units"), 1).alias("avg_quantity"),
    )


def avg_order_value(store: Store, segment: str = "Corporate") -> DataFrame:
    """Orders with a priced line and their mean revenue (1 place).

    An order whose priced lines all lack revenue is counted but not averaged.
    """
    c = _basket_columns()
    return _segment_order_facts(store, scoped_orders(store, segment=segment)).agg(
        c["priced_orders_cnt"].alias("orders_cnt"), c["avg_revenue"].alias("avg_revenue")
    )


def avg_distinct_products_per_order(store: Store, segment: str = "Corporate") -> DataFrame:
    """Orders with a priced line and their mean number of different products (2 places)."""
    c = _basket_columns()
    return _segment_order_facts(
        store, scoped_orders(store, segment=segment), distinct_products=True
    ).agg(c["priced_orders_cnt"].alias("orders_cnt"), c["avg_products"].alias("avg_products"))


def _address_columns() -> dict[str, Column]:
    return {
        "avg_deliveries": mean(F.sum("deliveries"), F.count("deliveries"), 0),
        "avg_sites": mean(F.sum("sites"), F.count("sites"), 1),
    }


def _customer_addresses(orders: DataFrame, *keys: str) -> DataFrame:
    """Per ordering customer: orders with a zip code, and distinct zip codes."""
    return orders.groupBy(*keys, "cust_id").agg(
        F.count("zip_code").alias("deliveries"), F.count_distinct("zip_code").alias("sites")
    )


def avg_deliveries_per_customer(store: Store, segment: str = "Corporate") -> DataFrame:
    """Mean orders with a zip code per ordering customer of the segment (whole number)."""
    addresses = _customer_addresses(scoped_orders(store, segment=segment))
    return addresses.agg(_address_columns()["avg_deliveries"].alias("avg_deliveries"))


def avg_sites_per_customer(store: Store, segment: str = "Corporate") -> DataFrame:
    """Mean distinct zip codes per ordering customer of the segment (1 place)."""
    addresses = _customer_addresses(scoped_orders(store, segment=segment))
    return addresses.agg(_address_columns()["avg_sites"].alias("avg_sites"))


def segment_footprint(store: Store, segment: str = "Corporate") -> DataFrame:
    """Distinct ordering customers of the segment and distinct zip codes they ship to."""
    return scoped_orders(store, segment=segment).agg(
        F.count_distinct("cust_id").alias("cust_cnt"), F.count_distinct("zip_code").alias("zip_cnt")
    )


def segment_comparison(store: Store, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """The basket, order value, delivery and address means side by side, one row per segment.

    Each value equals the single-segment report's, but all segments come from one pass over
    the orders grouped by segment. Every listed segment gets a row, with 0 and NULL when it
    has no orders.
    """
    spark = store.delivery.sparkSession
    wanted = spark.createDataFrame([(s,) for s in segments], "segment string")
    tagged = store.delivery.join(
        store.customers.where(F.col("segment").isin(list(segments))).select("cust_id", "segment"),
        "cust_id",
        "inner",
    )
    c = _basket_columns()
    baskets = _segment_order_facts(store, tagged, distinct_products=True).groupBy("segment").agg(
        c["priced_orders_cnt"].alias("orders_cnt"),
        c["avg_lines"].alias("avg_lines"),
        c["avg_quantity"].alias("avg_quantity"),
        c["avg_revenue"].alias("avg_revenue"),
        c["avg_products"].alias("avg_products"),
    )
    a = _address_columns()
    addresses = _customer_addresses(tagged, "segment").groupBy("segment").agg(
        a["avg_deliveries"].alias("avg_deliveries"), a["avg_sites"].alias("avg_sites")
    )
    return (
        wanted.join(baskets, "segment", "left")
        .join(addresses, "segment", "left")
        .select(
            "segment",
            F.coalesce(F.col("orders_cnt"), F.lit(0)).cast("bigint").alias("orders_cnt"),
            "avg_lines",
            "avg_quantity",
            "avg_revenue",
            "avg_deliveries",
            "avg_sites",
            "avg_products",
        )
    )


def active_customers_by_month(
    store: Store, segment: str | None = None, city: str | None = None
) -> DataFrame:
    """Distinct buying customers and revenue per order month.

    A buyer has a priced line in the month's orders (in the city, of the segment, if given).
    """
    per_order = order_revenue(store)
    orders = scoped_orders(store, segment=segment, city=city).select("order_id", "cust_id", "order_date")
    return (
        per_order.join(orders, "order_id", "inner")
        .groupBy(month_label().alias("month"))
        .agg(F.count_distinct("cust_id").alias("cust_cnt"), rounded(F.sum("revenue"), 0).alias("revenue"))
        .orderBy("month")
    )


def active_customers_by_month_approx(store: Store, relative_error: float = 0.01) -> DataFrame:
    """As :func:`active_customers_by_month`, with buyers estimated by HyperLogLog++.

    The sketch merges map-side in fixed memory per month instead of de-duplicating customer
    ids through a shuffle. ``relative_error`` is the sketch's standard error; at 1% a row is
    off by more than 5% with negligible probability. Revenue stays exact.
    """
    per_order = order_revenue(store)
    orders = store.delivery.select("order_id", "cust_id", "order_date")
    return (
        per_order.join(orders, "order_id", "inner")
        .groupBy(month_label().alias("month"))
        .agg(
            F.approx_count_distinct("cust_id", relative_error).cast("double").alias("cust_cnt"),
            rounded(F.sum("revenue"), 0).alias("revenue"),
        )
        .orderBy("month")
    )


def cohort_retention(store: Store) -> DataFrame:
    """For each first-purchase month, how many of its customers buy in each later month.

    Purchases are reduced to distinct (customer, month) pairs first, so the per-customer
    window that finds the cohort sees at most one row per month of history.
    """
    months = (
        purchases(store.delivery, store)
        .select("cust_id", month_label().alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_id")))
    )
    since = F.months_between(F.to_date("month"), F.to_date("cohort_month")).cast("int")
    counts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).orderBy("cohort_month", "months_since")


def customer_profile(store: Store) -> DataFrame:
    """One row per customer: orders, lines, revenue (2 places), first order date and sites.

    Orders are summarised from per-order facts, so the customer-level aggregate reads one
    row per order. Customers without orders get 0 counts and NULL revenue and date.
    """
    facts = order_facts(store).select("order_id", "lines_cnt", "revenue")
    per_customer = (
        store.delivery.select("order_id", "cust_id", "order_date", "zip_code")
        .join(facts, "order_id", "left")
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("orders_cnt"),
            F.sum("lines_cnt").alias("lines_cnt"),
            F.sum("revenue").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.count_distinct("zip_code").alias("sites_cnt"),
        )
    )
    return store.customers.select("cust_id", "segment").join(per_customer, "cust_id", "left").select(
        "cust_id",
        "segment",
        F.coalesce(F.col("orders_cnt"), F.lit(0)).cast("bigint").alias("orders_cnt"),
        F.coalesce(F.col("lines_cnt"), F.lit(0)).cast("bigint").alias("lines_cnt"),
        rounded("revenue", 2).alias("revenue"),
        "first_order_date",
        F.coalesce(F.col("sites_cnt"), F.lit(0)).cast("bigint").alias("sites_cnt"),
    )


def segment_mix_by_month(store: Store) -> DataFrame:
    """Per order month and customer segment: orders, distinct buyers and priced revenue.

    Segment is the stored value (NULL is a group); orders of customers missing from the
    customer table are left out. Revenue is summed per order first, then per month.
    """
    per_order = order_revenue(store)
    orders = store.delivery.select("order_id", "cust_id", "order_date").join(
        store.customers.select("cust_id", "segment"), "cust_id", "inner"
    )
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy(month_label().alias("month"), "segment")
        .agg(
            F.count(F.lit(1)).alias("orders_cnt"),
            F.count_distinct("cust_id").alias("buyers_cnt"),
            rounded(F.sum("revenue"), 0).alias("revenue"),
        )
        .orderBy("month", F.col("segment").asc_nulls_last())
    )


def repeat_interval(store: Store) -> DataFrame:
    """How long customers wait between purchases, per segment.

    A purchase day is a day with at least one order that has a line. Each customer's gaps are
    the days between consecutive purchase days; the window that finds them runs over distinct
    (customer, day) pairs, so even the largest account brings at most one row per day of
    history. Per stored segment (customers missing from the customer table left out):
    customers with a gap, the number of gaps, their exact mean (2 places) and median.
    """
    days = purchases(store.delivery, store).select("cust_id", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("cust_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", previous)).where(F.col("gap").isNotNull())
    return (
        gaps.join(store.customers.select("cust_id", "segment"), "cust_id", "inner")
        .groupBy("segment")
        .agg(
            F.count_distinct("cust_id").alias("customers_cnt"),
            F.count(F.lit(1)).alias("intervals_cnt"),
            mean(F.sum("gap"), F.count("gap"), 2).alias("avg_gap_days"),
            F.percentile("gap", 0.5).alias("median_gap_days"),
        )
        .orderBy(F.col("segment").asc_nulls_last())
    )
