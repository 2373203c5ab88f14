"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Money stays decimal end to end: a line is priced exactly and rounded only once, after
aggregation, half away from zero (Spark's ``round`` on decimals).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days a parcel may take after the order day, per ship mode; the mode text must match exactly.
DEFAULT_SLA: Mapping[str, int] = {
    "Standard Class": 6,
    "Second Class": 4,
    "First Class": 3,
    "Same Day": 0,
}

# A customer's lines are numbered in this order, with NULLs last in every column.
PURCHASE_ORDER = ("order_date", "order_id", "id", "product_id", "quantity", "discount")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(
    price: str | Column = "price",
    quantity: str | Column = "quantity",
    discount: str | Column = "discount",
) -> Column:
    """``price x quantity x (1 - discount)`` as an exact ``decimal(30,6)``.

    The operands are narrowed first so the product needs no precision loss; a NULL price or
    discount gives NULL (a missing discount is not taken as zero).
    """
    one = F.lit(1).cast("decimal(1,0)")
    return (
        col(price).cast("decimal(12,2)")
        * col(quantity).cast("decimal(10,0)")
        * (one - col(discount).cast("decimal(5,4)"))
    )


def month_label(date: str | Column = "order_date") -> Column:
    """First day of the date's month as text, ``2020-02-01``."""
    return F.date_format(col(date), "yyyy-MM-01")


def quarter_label(date: str | Column = "order_date") -> Column:
    """Year and quarter as text, ``2020-1``."""
    return F.date_format(col(date), "yyyy-q")


def rounded(value: str | Column, places: int) -> Column:
    """Round half away from zero and type the result ``decimal(38, places)``."""
    return F.round(col(value), places).cast(f"decimal(38,{places})")


def round_quotient(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, exactly.

    Works for counts and for money with up to six decimals: both sides are scaled to whole
    numbers and divided with integral division, so no binary or truncated decimal quotient
    can tip a value that sits next to a rounding boundary. NULL when the denominator is 0 or
    NULL. The result is ``decimal(38, places)``.
    """
    n = col(numerator).cast("decimal(38,6)") * F.lit(10**places)
    d = col(denominator).cast("decimal(38,6)")
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    scaled = signed.cast("decimal(20,0)") / F.lit(10**places)
    return F.when(d != 0, scaled.cast(f"decimal(38,{places})"))


def percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part x 100 / whole``, rounded exactly; NULL when ``whole`` is 0."""
    return round_quotient(col(part) * F.lit(100), whole, places)


def mean(total: str | Column, count: str | Column, places: int) -> Column:
    """Mean from a sum and a count of non-NULL values, rounded exactly; NULL for no values."""
    return round_quotient(total, count, places)


def allowed_days(ship_mode: str | Column = "ship_mode", sla: Mapping[str, int] | None = None) -> Column:
    """Days allowed for the ship mode, matched exactly; NULL for another mode or NULL."""
    sla = DEFAULT_SLA if sla is None else sla
    result = None
    for mode, days in sla.items():
        cond = col(ship_mode) == F.lit(mode)
        result = F.when(cond, F.lit(int(days))) if result is None else result.when(cond, F.lit(int(days)))
    return result.cast("int") if result is not None else F.lit(None).cast("int")


def purchase_key(*extra: str | Column) -> Column:
    """Sort key of a line in its customer's purchase order, NULLs last, as one struct.

    ``min`` of this struct picks a customer's first line with a map-side partial aggregate, so
    a customer holding a large share of all lines is never gathered into one task. Columns in
    ``extra`` ride along; they never decide the order because the six key columns identify a
    line up to exact copies.
    """
    fields = []
    for name in PURCHASE_ORDER:
        fields.append(F.col(name).isNull().alias(f"{name}_missing"))
        fields.append(F.col(name).alias(name))
    for c in extra:
        fields.append(c if isinstance(c, Column) else F.col(c).alias(c))
    return F.struct(*fields)
