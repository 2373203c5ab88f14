"""Declared schemas of the four store tables, as the files carry them.

Reading with a declared schema (never inference) keeps zip codes such as ``00501`` as text and
fixes decimal precision, so money is exact from the scan onwards.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CUSTOMERS = StructType(
    [
        StructField("cust_id", StringType()),
        StructField("cust_nm", StringType()),
        StructField("category", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("product_nm", StringType()),
        StructField("price", DecimalType(12, 2)),
    ]
)

CARTS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("product_id", StringType()),
        StructField("id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("discount", DecimalType(5, 4)),
    ]
)

DELIVERY = StructType(
    [
        StructField("order_id", StringType()),
        StructField("cust_id", StringType()),
        StructField("order_date", DateType()),
        StructField("ship_date", DateType()),
        StructField("ship_mode", StringType()),
        StructField("state", StringType()),
        StructField("city", StringType()),
        StructField("zip_code", StringType()),
    ]
)

COSTS = StructType(
    [
        StructField("cost_id", LongType()),
        StructField("product_id", StringType()),
        StructField("valid_from", DateType()),
        StructField("unit_cost", DecimalType(12, 2)),
    ]
)

PROMISES = StructType(
    [StructField("order_id", StringType()), StructField("promised_date", DateType())]
)

# File name stem of each table and its schema; keys are the primary key of each table.
TABLES = {
    "store_customers": (CUSTOMERS, "cust_id"),
    "store_products": (PRODUCTS, "product_id"),
    "store_delivery": (DELIVERY, "order_id"),
    "store_carts": (CARTS, "id"),
}
