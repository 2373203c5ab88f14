"""Reports on first and repeat buying against a plain pass over each customer's lines."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.conftest import table_set
from tillroll import jobs
from tillroll.sources.store import load_store


def months(day):
    return day.strftime("%Y-%m-01")


def quarters(day):
    return f"{day.year}-{(day.month + 2) // 3}"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    """The folder, and each customer's lines in purchase order with place, segment and revenue."""
    folder = table_set(request.param)
    store = load_store(spark, folder)
    prices = {r.product_id: r.price for r in store.products.collect()}
    segments = {r.cust_id: r.segment for r in store.customers.collect()}
    orders = {r.order_id: r for r in store.delivery.collect()}
    lines = []
    for line in store.carts.collect():
        if order := orders.get(line.order_id):
            price, discount = prices.get(line.product_id), line.discount
            paid = None if price is None or discount is None else price * line.quantity * (1 - discount)
            key = (order.order_date, line.order_id, line.id, line.product_id, line.quantity, discount is None, discount or 0)
            lines.append((key, order, segments.get(order.cust_id), line.product_id in prices, paid))
    return folder, sorted(lines, key=lambda line: line[0])


def split(lines, priced=False, **wanted):
    """Each customer's first line at the place and in the segment, and all their other lines."""
    first, others = {}, []
    for key, order, segment, known, paid in lines:
        place = {"city": order.city, "state": order.state, "segment": segment}
        if (known or not priced) and all(place[name] == value for name, value in wanted.items()):
            if order.cust_id in first:
                others.append((key[0], paid))
            else:
                first[order.cust_id] = key[0]
    return first, others


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        ("new_customers_by_month", {"segment": "Consumer"}),
        ("new_corporate_customers", {"segment": "Corporate"}),
        ("new_customers_by_location", {}),
    ],
)
def test_new_customers(spark, tables, job, wanted):
    folder, lines = tables
    expected = defaultdict(int)
    for day in split(lines, **wanted)[0].values():
        expected[months(day)] += 1
    assert [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()] == sorted(expected.items())


@pytest.mark.parametrize(
    ("job", "wanted", "period"),
    [
        ("repeat_lines_by_month", {"segment": "Corporate"}, months),
        ("city_repeat_lines", {"city": "New York City"}, months),
        ("city_segment_repeat_lines", {"city": "Los Angeles", "segment": "Corporate"}, months),
        ("state_repeat_lines", {"state": "California"}, months),
        ("state_repeat_lines_quarterly", {"state": "California"}, quarters),
    ],
)
def test_repeat_lines(spark, tables, job, wanted, period):
    folder, lines = tables
    expected = defaultdict(int)
    for day, _ in split(lines, **wanted)[1]:
        expected[period(day)] += 1
    assert [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()] == sorted(expected.items())


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        ("repeat_revenue_by_month", {"segment": "Corporate"}),
        ("consumer_repeat_revenue", {"segment": "Consumer"}),
        ("city_repeat_sales", {"city": "New York City", "segment": "Corporate"}),
    ],
)
def test_repeat_revenue(spark, tables, job, wanted):
    folder, lines = tables
    expected = defaultdict(list)
    for day, paid in split(lines, priced=True, **wanted)[1]:
        expected[months(day)].append(paid)
    rows = []
    for month, amounts in sorted(expected.items()):
        known = [a for a in amounts if a is not None]
        total = sum(known, Decimal(0)).quantize(Decimal(1), ROUND_HALF_UP) if known else None
        rows.append((month, len(amounts), total))
    assert [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()] == rows
