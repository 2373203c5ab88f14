"""Relations that must hold between reports over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_set
from tillroll.operators.lines import order_lines, scoped_orders
from tillroll.plans import customers
from tillroll.sources.store import load_store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(spark, request):
    return load_store(spark, table_set(request.param))


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize("segment", ["Corporate", "Consumer"])
def test_first_and_repeat_lines_add_up_to_all_lines(store, segment):
    lines = order_lines(store, scoped_orders(store, segment=segment)).count()
    firsts = total(customers.new_customers_by_month(store, segment), "new_customers")
    repeats = total(customers.repeat_lines_by_month(store, segment), "lines_cnt")
    assert firsts + repeats == lines
    assert firsts == customers.first_order_cohort(store, segment).count()


def test_approximate_buyers_stay_within_five_percent(store):
    exact = {r.month: r for r in customers.active_customers_by_month(store).collect()}
    approx = {r.month: r for r in customers.active_customers_by_month_approx(store).collect()}
    assert set(exact) == set(approx)
    for month, r in approx.items():
        assert abs(r.cust_cnt - exact[month].cust_cnt) <= 0.05 * exact[month].cust_cnt
        assert r.revenue == exact[month].revenue


def test_customer_profile_covers_each_customer_once(store):
    profile = customers.customer_profile(store)
    assert profile.count() == store.customers.count()
    assert profile.select("cust_id").distinct().count() == store.customers.count()
