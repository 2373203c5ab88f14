"""Exact rounding of quotients against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tillroll.functions.columns import line_revenue, round_quotient


def rounded_quotient(n: Decimal, d: Decimal, places: int) -> Decimal | None:
    """``n / d`` rounded half away from zero, with enough precision to be exact here."""
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        return (n / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("places", [0, 1, 2])
def test_round_quotient_is_exact_half_away_from_zero(spark, places):
    rng = random.Random(places)
    cases = [
        (Decimal(rng.randint(-10**9, 10**9)).scaleb(-6), Decimal(rng.randint(-5000, 5000)).scaleb(-rng.choice([0, 2, 6])))
        for _ in range(300)
    ]
    cases += [
        (Decimal("2.5"), Decimal(1)),
        (Decimal("-2.5"), Decimal(1)),
        (Decimal("0.125"), Decimal(1)),
        (Decimal("-0.125"), Decimal(1)),
        (Decimal(1), Decimal(3)),
        (Decimal(-1), Decimal(-3)),
        (Decimal(5), Decimal(0)),
    ]
    df = spark.createDataFrame(cases, "n decimal(20,6), d decimal(20,6)")
    for row in df.select("n", "d", round_quotient("n", "d", places).alias("q")).collect():
        assert row.q == rounded_quotient(row.n, row.d, places), (row.n, row.d)


def test_line_revenue_is_exact_and_null_safe(spark):
    rows = [
        (Decimal("19.99"), 3, Decimal("0.1500")),
        (Decimal("0.00"), 5, Decimal("0.2")),
        (None, 1, Decimal(0)),
        (Decimal("5.00"), 2, None),
    ]
    df = spark.createDataFrame(rows, "price decimal(12,2), quantity int, discount decimal(5,4)")
    revenue = df.select(line_revenue().alias("r"))
    assert [r.r for r in revenue.collect()] == [Decimal("50.974500"), Decimal("0E-6"), None, None]
    assert revenue.schema["r"].dataType.simpleString() == "decimal(30,6)"
