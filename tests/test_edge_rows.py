"""Every report on the hand-made edge rows, against results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from tests.edge_rows import edge_store
from tillroll.operators.lines import sales_lines
from tillroll.plans import customers


@pytest.fixture(scope="module")
def store(spark):
    return edge_store(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_segment_summary(store):
    assert rows(customers.segment_summary(store)) == [("Corporate", 1, D("101")), ("Consumer", 1, D("10"))]


def test_first_order_cohort_skips_orders_without_lines(store):
    assert rows(customers.first_order_cohort(store)) == [("C1", date(2019, 12, 30), "2019-12-01")]


def test_new_customers(store):
    assert rows(customers.new_customers_by_month(store, "Corporate")) == [("2019-12-01", 1)]
    assert rows(customers.new_customers_by_month(store, "Consumer")) == [("2020-04-01", 1)]


def test_repeat_lines_keep_the_rest_of_the_first_order(store):
    assert rows(customers.repeat_lines_by_month(store)) == [("2019-12-01", 1), ("2020-02-01", 4)]


def test_repeat_revenue(store):
    assert rows(customers.repeat_revenue_by_month(store)) == [
        ("2019-12-01", 1, D("3")),
        ("2020-02-01", 3, D("78")),
    ]


def test_line_revenue_stats(store):
    assert rows(customers.line_revenue_stats(store)) == [(5, 5, D("101"), D("25"), D("60"), D("3"))]


def test_line_revenue_stats_without_lines(store):
    assert rows(customers.line_revenue_stats(store, "Nobody")) == [(0, 0, None, None, None, None)]


def test_basket_reports(store):
    assert rows(customers.avg_lines_per_order(store)) == [(3, 5, D("1.67"))]
    assert rows(customers.avg_units_per_order(store)) == [(3, D("4.0"))]
    assert rows(customers.avg_order_value(store)) == [(3, D("50.3"))]
    assert rows(customers.avg_distinct_products_per_order(store)) == [(3, D("1.33"))]


def test_address_reports(store):
    assert rows(customers.avg_deliveries_per_customer(store)) == [(D("2"),)]
    assert rows(customers.avg_sites_per_customer(store)) == [(D("1.5"),)]
    assert rows(customers.segment_footprint(store)) == [(2, 3)]


def test_segment_comparison_matches_single_segment_reports(store):
    got = {r["segment"]: tuple(r)[1:] for r in customers.segment_comparison(store).collect()}
    assert got["Corporate"] == (3, D("1.67"), D("4.0"), D("50.3"), D("2"), D("1.5"), D("1.33"))
    assert got["Consumer"] == (1, D("1.00"), D("1.0"), D("10.0"), D("1"), D("1.0"), D("1.00"))


def test_segment_comparison_keeps_a_segment_without_orders(store):
    got = rows(customers.segment_comparison(store, ["Corporate", "Nobody"]))
    assert got[1] == ("Nobody", 0, None, None, None, None, None, None)


def test_sales_lines_keep_lines_of_unknown_orders(store):
    got = {r["id"]: (r["cust_id"], r["revenue"]) for r in sales_lines(store).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    assert got[7] == (None, D("10.000000"))
    assert got[5] == ("C1", None)


def test_customer_profile(store):
    got = {r["cust_id"]: tuple(r)[1:] for r in customers.customer_profile(store).collect()}
    assert got["C1"] == ("Corporate", 3, 6, D("100.50"), date(2019, 12, 30), 2)
    assert got["C2"] == ("Consumer", 1, 1, D("10.00"), date(2020, 4, 1), 1)
    assert got["C3"] == ("Corporate", 1, 0, None, date(2020, 4, 2), 1)


def test_segment_mix_by_month(store):
    assert rows(customers.segment_mix_by_month(store)) == [
        ("2019-12-01", "Corporate", 1, 1, D("23")),
        ("2020-02-01", "Corporate", 2, 1, D("78")),
        ("2020-04-01", "Consumer", 1, 1, D("10")),
        ("2020-04-01", "Corporate", 1, 1, None),
    ]


def test_repeat_interval(store):
    assert rows(customers.repeat_interval(store)) == [("Corporate", 1, 2, D("26.00"), 26.0)]
