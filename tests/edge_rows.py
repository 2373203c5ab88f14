"""A tiny store made up for the tests, with every awkward case in a few rows.

Two product ids share a name; line 2 makes a rounding tie, lines 3 and 4 repeat a product,
line 5 has no discount, line 7 names an unknown order and line 8 an unknown product. Order O1
arrives exactly on its allowance across a year end, O2 one day late, O4 is undelivered and O5
has an unknown ship mode and no lines.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tillroll.sources.schemas import CARTS, CUSTOMERS, DELIVERY, PRODUCTS
from tillroll.sources.store import Store, store_from_frames

D = Decimal

CUSTOMER_ROWS = [("C1", "Ann", "Corporate"), ("C2", "Bo", "Consumer"), ("C3", "Cy", "Corporate")]
PRODUCT_ROWS = [
    ("P1", "Furniture", "Chairs", "Chair", D("10.00")),
    ("P2", "Furniture", "Chairs", "Chair", D("20.00")),
    ("P3", "Technology", "Phones", "Phone", D("5.00")),
]
CART_ROWS = [
    ("O1", "P1", 1, 2, D("0")),
    ("O1", "P3", 2, 1, D("0.5")),
    ("O2", "P2", 3, 1, D("0.1")),
    ("O2", "P2", 4, 3, D("0")),
    ("O3", "P3", 5, 1, None),
    ("O4", "P1", 6, 1, D("0")),
    ("O9", "P3", 7, 2, D("0")),
    ("O3", "P9", 8, 4, D("0")),
]
DELIVERY_ROWS = [
    ("O1", "C1", date(2019, 12, 30), date(2020, 1, 5), "Standard Class", "California", "Los Angeles", "90001"),
    ("O2", "C1", date(2020, 2, 10), date(2020, 2, 15), "Second Class", "New York", "New York City", "10001"),
    ("O3", "C1", date(2020, 2, 20), date(2020, 2, 20), "Same Day", "New York", "New York City", "10001"),
    ("O4", "C2", date(2020, 4, 1), None, "First Class", "Massachusetts", "Lowell", "01852"),
    ("O5", "C3", date(2020, 4, 2), date(2020, 4, 3), "Drone", "California", "San Francisco", "94101"),
]


def edge_store(spark: SparkSession) -> Store:
    return store_from_frames(
        spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        spark.createDataFrame(CART_ROWS, CARTS),
        spark.createDataFrame(DELIVERY_ROWS, DELIVERY),
    )
