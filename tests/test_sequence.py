"""Purchase numbering and first/repeat lines against a brute-force window.

The brute force numbers each customer's lines with ``row_number`` over a window partitioned by
customer: simple, and fine for test-sized rows.
"""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root, table_set
from tillroll.functions.columns import PURCHASE_ORDER
from tillroll.operators.lines import order_lines
from tillroll.operators.sequence import purchase_sequence, repeat_summary
from tillroll.sources.store import load_store

LINE_SCHEMA = "cust_id string, order_date date, order_id string, id bigint, product_id string, quantity int, discount decimal(5,4)"


def brute_force(lines):
    w = Window.partitionBy("cust_id").orderBy(*[F.col(c).asc_nulls_last() for c in PURCHASE_ORDER])
    return lines.withColumn("line_seq", F.row_number().over(w))


def as_counter(df):
    cols = ["cust_id", "line_seq", "order_id", "id", "product_id", "quantity", "discount", "order_date"]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def hot_customer_lines(spark):
    """Lines made up for the test: one customer with most lines, exact copies, NULL discounts
    and ties on the date."""
    rows = []
    for i in range(120):
        rows.append(("HOT", date(2020, 1, 1 + i % 20), f"O{i // 3:03d}", i, f"P{i % 7}", 1 + i % 5, D("0.1") if i % 4 else None))
    rows += rows[:10]  # exact copies of the first lines
    for c in range(12):
        rows.append((f"C{c:02d}", date(2020, 2, 1), f"Q{c}", 1000 + c, "P1", 1, D("0")))
        rows.append((f"C{c:02d}", date(2020, 2, 1), f"Q{c}", 1000 + c, "P1", 1, D("0")))
    rows.append((None, date(2020, 3, 1), "Z1", 9, "P1", 1, None))
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.fixture(params=[1, 5, 13])
def partitions(spark, request):
    """Run with this many shuffle partitions, none of them merged."""
    settings = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in old.items():
        spark.conf.set(name, value)


def test_numbering_matches_window_when_a_customer_spans_partitions(spark, partitions):
    lines = hot_customer_lines(spark)
    got = as_counter(purchase_sequence(lines))
    assert got == as_counter(brute_force(lines))


def test_numbers_run_from_one_without_gaps(spark):
    numbered = purchase_sequence(hot_customer_lines(spark))
    gaps = numbered.groupBy("cust_id").agg(
        F.min("line_seq").alias("lo"), F.max("line_seq").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("line_seq").alias("d"),
    ).where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    assert gaps.count() == 0


def test_numbering_of_the_store_tables_matches_window(spark):
    store = load_store(spark, os.path.join(data_root(), "sf0.001"))
    lines = order_lines(store, store.delivery)
    assert as_counter(purchase_sequence(lines)) == as_counter(brute_force(lines))


def test_numbering_of_dirty_tables_matches_window(spark, partitions):
    store = load_store(spark, table_set("odd"))
    lines = order_lines(store, store.delivery)
    assert as_counter(purchase_sequence(lines)) == as_counter(brute_force(lines))


def test_repeat_summary_matches_dropping_number_one(spark):
    lines = hot_customer_lines(spark).withColumn(
        "revenue", F.col("quantity").cast("decimal(30,6)") * F.col("discount")
    ).withColumn("month", F.date_format("order_date", "yyyy-MM-01"))
    expected = (
        brute_force(lines)
        .where(F.col("line_seq") != 1)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("lines_cnt"), F.sum("revenue").alias("revenue"))
    )
    got = repeat_summary(lines, "month", revenue="revenue")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_repeat_revenue_is_null_when_only_null_revenue_remains(spark):
    rows = [
        ("A", date(2020, 1, 1), "O1", 1, "P", 1, D("0.1")),
        ("A", date(2020, 2, 1), "O2", 2, "P", 1, None),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA).withColumn(
        "revenue", F.col("quantity").cast("decimal(30,6)") * F.col("discount")
    ).withColumn("month", F.date_format("order_date", "yyyy-MM-01"))
    got = [tuple(r) for r in repeat_summary(lines, "month", revenue="revenue").collect()]
    assert got == [("2020-02-01", 1, None)]


@pytest.mark.parametrize("partitions", [1, 4, 11])
def test_running_total_matches_a_single_ordered_pass(spark, partitions):
    from tillroll.operators.sequence import running_total

    rows = [(f"k{i:03d}", D(i % 7) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v decimal(10,0)")
    order = [F.col("v").desc_nulls_first(), F.col("k").asc_nulls_last()]
    got = {r.k: (r.position, r.running_value) for r in running_total(df, order, "v", partitions).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    running = D(0)
    for position, (k, v) in enumerate(ordered, start=1):
        running += v or 0
        assert got[k] == (position, running)


# Random lines made up for the property test: few customers and days so ties are common,
# duplicated rows, NULL discounts and NULL revenue.
_LINE = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.integers(min_value=1, max_value=4),
    st.sampled_from(["O1", "O2", "O3"]),
    st.integers(min_value=1, max_value=5),
    st.sampled_from(["P1", "P2"]),
    st.integers(min_value=1, max_value=3),
    st.none() | st.sampled_from([D("0"), D("0.5")]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(_LINE, min_size=1, max_size=30), copies=st.integers(min_value=0, max_value=3))
def test_repeat_summary_property(spark, lines, copies):
    rows = [(c, date(2020, m, 1), o, i, p, q, d) for c, m, o, i, p, q, d in lines] + [
        (c, date(2020, m, 1), o, i, p, q, d) for c, m, o, i, p, q, d in lines[:copies]
    ]
    df = (
        spark.createDataFrame(rows, LINE_SCHEMA)
        .withColumn("revenue", F.col("quantity").cast("decimal(30,6)") * F.col("discount"))
        .withColumn("month", F.date_format("order_date", "yyyy-MM-01"))
    )
    expected = (
        brute_force(df)
        .where(F.col("line_seq") != 1)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("lines_cnt"), F.sum("revenue").alias("revenue"))
    )
    got = repeat_summary(df, "month", revenue="revenue")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
