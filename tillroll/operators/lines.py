"""Order lines joined to their product and order.

Lines are only ever joined on ``product_id`` and ``order_id``; customer and location scopes
are applied to orders first and reach the lines through the order join. That keeps the large
line table off the ``cust_id`` key, where one account can own a large share of all orders.
Products and orders both grow with the data, so no side is forced into a broadcast: adaptive
execution broadcasts a side only when its measured size is under the threshold and splits
skewed partitions (a best-selling product) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue
from tillroll.sources.store import Store

PRODUCT_COLUMNS = ("product_id", "category", "subcategory", "product_nm", "price")


def priced_lines(store: Store) -> DataFrame:
    """Lines of a known product with ``revenue``; lines of an unknown product are dropped."""
    return store.carts.join(
        store.products.select(*PRODUCT_COLUMNS), "product_id", "inner"
    ).withColumn("revenue", line_revenue())


def sold_amounts() -> dict[str, Column]:
    """Sums over lines that suffice to price them once their product is known.

    ``price x sum(quantity x (1 - discount))`` is the revenue of all lines of one product.
    """
    paid = line_revenue(F.lit(1), "quantity", "discount")
    return {
        "paid_units": F.sum(paid),
        "quantity": F.sum("quantity"),
        "lines_cnt": F.count(F.lit(1)),
    }


def product_sales(store: Store) -> DataFrame:
    """Per product with lines: its columns, ``revenue``, ``quantity`` and ``lines_cnt``.

    The lines are summed per product first, so that a best-selling product reaches the join as
    one row. Lines of an unknown product are dropped.
    """
    sums = [total.alias(name) for name, total in sold_amounts().items()]
    sold = store.carts.groupBy("product_id").agg(*sums)
    return sold.join(store.products.select(*PRODUCT_COLUMNS), "product_id").withColumn(
        "revenue", sold_revenue()
    )


def sold_revenue() -> Column:
    """Revenue of summed lines; NULL when the price or every discount is missing."""
    return F.col("price") * F.col("paid_units")


def monthly_sales(store: Store) -> DataFrame:
    """Sums per product ``category``, ``subcategory`` and ``month`` of order (its first day).

    ``list_revenue`` is what the lines with a discount would bring at list price, ``discount_amount``
    what was given away of it. Lines of unknown orders have a NULL month and ``known_order``. Lines are
    summed per product and month before they meet the products, whose many rows end here.
    """
    orders = store.delivery.select(
        "order_id", F.trunc("order_date", "month").alias("month"), F.lit(True).alias("known_order")
    )
    units, given = F.col("quantity").cast("decimal(10,0)"), F.col("discount").isNotNull()
    sums = {name: total for name, total in sold_amounts().items() if name != "lines_cnt"}
    sums["list_units"] = F.sum(F.when(given, units))
    sums["given_units"] = F.sum(units * F.col("discount"))
    sold = store.carts.join(orders, "order_id", "left").groupBy("product_id", "month", "known_order").agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    priced = sold.join(store.products.select("product_id", "category", "subcategory", "price"), "product_id")
    return priced.groupBy("category", "subcategory", "month", "known_order").agg(
        F.sum(sold_revenue()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("list_units")).alias("list_revenue"),
        F.sum(F.col("price") * F.col("given_units")).alias("discount_amount"),
    )


def order_revenue(store: Store) -> DataFrame:
    """Priced revenue per ``order_id`` found among the priced lines (NULL when none has one).

    Reports that need no line detail meet the order table through this, one row per order.
    """
    if store.order_facts is not None:
        return store.order_facts.where("priced_cnt > 0").select("order_id", "revenue")
    return priced_lines(store).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))


def sales_lines(store: Store) -> DataFrame:
    """Every priced line with its product and its order's customer and date.

    Lines whose order is missing are kept with NULL ``cust_id`` and ``order_date``; repeated
    lines stay repeated. ``revenue`` is exact to six places. The products come last, so that their
    long names are never shuffled with the lines.
    """
    orders = store.delivery.select("order_id", "cust_id", "order_date")
    placed = store.carts.join(orders, "order_id", "left")
    priced = placed.join(store.products.select(*PRODUCT_COLUMNS), "product_id")
    return priced.select(
        "id",
        "order_id",
        "product_id",
        "quantity",
        "discount",
        "category",
        "subcategory",
        "product_nm",
        "price",
        "cust_id",
        "order_date",
        line_revenue().cast("decimal(38,6)").alias("revenue"),
    )


def segment_customers(store: Store, segment: str) -> DataFrame:
    """Ids of the customers whose segment equals ``segment`` exactly."""
    return store.customers.where(F.col("segment") == F.lit(segment)).select("cust_id")


def scoped_orders(
    store: Store,
    segment: str | None = None,
    city: str | None = None,
    state: str | None = None,
    known_customers: bool = False,
) -> DataFrame:
    """Orders in a city and/or state, of one segment or of any known customer.

    Every filter is an exact match and runs on the order table before any join with lines.
    """
    orders = store.delivery
    if city is not None:
        orders = orders.where(F.col("city") == F.lit(city))
    if state is not None:
        orders = orders.where(F.col("state") == F.lit(state))
    if segment is not None:
        orders = orders.join(segment_customers(store, segment), "cust_id", "left_semi")
    elif known_customers:
        orders = orders.join(store.customers.select("cust_id"), "cust_id", "left_semi")
    return orders


def order_ids_with_lines(store: Store) -> DataFrame:
    """Distinct ``order_id`` of the lines, de-duplicated map-side before the shuffle."""
    if store.order_facts is not None:
        return store.order_facts.select("order_id")
    return store.carts.select("order_id").distinct()


def purchases(orders: DataFrame, store: Store) -> DataFrame:
    """Orders that have at least one line, any product (a purchase)."""
    return orders.join(order_ids_with_lines(store), "order_id", "left_semi")


def order_lines(store: Store, orders: DataFrame) -> DataFrame:
    """Lines of the given orders, any product, with the order's customer and date."""
    return store.carts.join(
        orders.select("order_id", "cust_id", "order_date"), "order_id", "inner"
    )


def priced_order_lines(store: Store, orders: DataFrame) -> DataFrame:
    """Priced lines of the given orders with ``revenue``, customer and order date."""
    return (
        order_lines(store, orders)
        .join(store.products.select(*PRODUCT_COLUMNS), "product_id", "inner")
        .withColumn("revenue", line_revenue())
    )


def order_facts(store: Store, distinct_products: bool = False) -> DataFrame:
    """One row per ``order_id`` found in the lines, with what the reports count per order.

    ``lines_cnt`` counts all lines, ``priced_cnt`` those of a known product, ``named_cnt`` the
    priced ones with a product name, ``units`` sums quantity over all lines and ``revenue``
    sums priced line revenue (NULL when none has one). With ``distinct_products``,
    ``products_cnt`` counts the different known products. Facts that the store keeps have all columns.
    """
    if store.order_facts is not None:
        return store.order_facts
    products = store.products.select("product_id", "product_nm", "price", F.lit(True).alias("_known"))
    lines = store.carts.join(products, "product_id", "left").withColumn("revenue", line_revenue())
    aggs = [
        F.count(F.lit(1)).alias("lines_cnt"),
        F.count("_known").alias("priced_cnt"),
        F.count("product_nm").alias("named_cnt"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    ]
    if distinct_products:
        aggs.append(F.count_distinct(F.when(F.col("_known"), F.col("product_id"))).alias("products_cnt"))
    return lines.groupBy("order_id").agg(*aggs)
