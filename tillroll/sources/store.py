"""The four store tables as one bundle, read from Parquet with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import TABLES


@dataclass(frozen=True)
class Store:
    """Customers, products, order lines (carts) and orders with their delivery.

    ``customers`` carries the customer segment as ``segment`` (stored as ``category``, a name
    it shares with the product category). Keys are ``cust_id``, ``product_id``, ``order_id``
    and the line ``id``; foreign keys are not enforced, so reports decide how to treat orphans.

    ``order_facts`` is set where many reports share one store: what the lines of each order add up
    to, worked out once (see :func:`tillroll.operators.lines.order_facts`).
    """

    customers: DataFrame
    products: DataFrame
    carts: DataFrame
    delivery: DataFrame
    order_facts: DataFrame | None = None


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one store table (``store_customers`` ...) from ``<tables_dir>/<table>.parquet``."""
    schema, _ = TABLES[table]
    return spark.read.schema(schema).parquet(table_path(tables_dir, table))


def store_from_frames(
    customers: DataFrame, products: DataFrame, carts: DataFrame, delivery: DataFrame
) -> Store:
    """Bundle four DataFrames in the raw layout, naming the customer column ``segment``."""
    return Store(
        customers=customers.withColumnRenamed("category", "segment"),
        products=products,
        carts=carts,
        delivery=delivery,
    )


def load_store(spark: SparkSession, tables_dir: str) -> Store:
    """Read the four tables from ``tables_dir``; nothing is scanned until an action runs."""
    return store_from_frames(
        read_table(spark, tables_dir, "store_customers"),
        read_table(spark, tables_dir, "store_products"),
        read_table(spark, tables_dir, "store_carts"),
        read_table(spark, tables_dir, "store_delivery"),
    )


def delivery_scan(store: Store) -> DataFrame:
    """Every order with its delivery, all eight columns unchanged: the reports' entry point."""
    return store.delivery.select(
        "order_id", "cust_id", "order_date", "ship_date", "ship_mode", "state", "city", "zip_code"
    )
