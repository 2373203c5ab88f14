"""Positions in an order: each customer's purchase numbering, first and repeat lines, and
running totals over a global order.

Lines are ordered by ``order_date, order_id, id, product_id, quantity, discount`` with NULLs
last; exact copies of a line take consecutive numbers in either order.

A window partitioned by customer would put all lines of one customer into one task, and one
account may own a third of all lines. So:

* :func:`purchase_sequence` numbers a customer's lines within each day and adds the lines of
  earlier days. These come from counts per day, so the window over a customer sees one row per
  day, however many lines there are.
* :func:`repeat_summary` needs only which line is each customer's first. It takes the minimum
  of the sort key per customer (a map-side partial aggregate) and subtracts those lines from
  per-period totals, with no numbering at all.
* :func:`running_total` numbers and sums rows in one global order range by
  range, with a correction table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import PURCHASE_ORDER, purchase_key
from tillroll.session import work_dir

SEQUENCE_COLUMNS = ("cust_id", "line_seq", "order_id", "id", "product_id", "quantity", "discount", "order_date")


def _nulls_last(*names: str) -> list[Column]:
    return [F.col(name).asc_nulls_last() for name in names]


def purchase_sequence(lines: DataFrame) -> DataFrame:
    """Number each customer's lines from 1 in purchase order as ``line_seq``.

    ``lines`` needs ``cust_id`` and the six ordering columns.
    """
    # As one column, a missing customer or date equals another missing one.
    lines = lines.select(F.struct("cust_id", "order_date").alias("_day"), *PURCHASE_ORDER[1:])
    by_order = Window.partitionBy("_day").orderBy(*_nulls_last("order_id"))
    within = Window.partitionBy("_day", "order_id").orderBy(*_nulls_last(*PURCHASE_ORDER[2:]))
    numbered = lines.withColumn("_order", F.rank().over(by_order)).withColumn("_line", F.row_number().over(within))

    days = lines.groupBy("_day").agg(F.count(F.lit(1)).alias("_lines"))
    by_day = Window.partitionBy("_day.cust_id").orderBy(*_nulls_last("_day.order_date"))
    earlier = F.sum("_lines").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    before = days.select("_day", F.coalesce(earlier, F.lit(0)).alias("_before"))

    position = (F.col("_before") + F.col("_order") + F.col("_line") - 1).cast("int").alias("line_seq")
    placed = numbered.join(before, "_day").select("_day.*", position, *PURCHASE_ORDER[1:])
    return placed.select(*SEQUENCE_COLUMNS)


def repeat_summary(lines: DataFrame, period: str, revenue: str | None = None) -> DataFrame:
    """Per ``period`` value, lines left after dropping each customer's first line.

    Returns ``period, lines_cnt`` and, with ``revenue``, the unrounded sum of the remaining
    lines' revenue (NULLs skipped; NULL when none is left). Periods left with no line are
    absent. Exact copies of a first line are dropped once, as numbering would.

    One pass over the lines: they are summed per customer and period, with the first line of
    each. A customer's very first line is the smallest of these, so it is taken off there. The
    window sees one row per customer and period, never lines.
    """
    value = F.col(revenue) if revenue else F.lit(None).cast("decimal(38,6)")
    sums = lines.groupBy("cust_id", period).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_valued"),
        F.min(purchase_key(value.alias("_value"))).alias("_first"),
    )
    earliest = F.row_number().over(Window.partitionBy("cust_id").orderBy("_first")) == 1
    left = sums.select(period, "_lines", "_sum", "_valued", "_first._value", earliest.alias("_earliest"))
    taken = F.when(F.col("_earliest"), F.col("_value"))
    summary = left.groupBy(period).agg(
        (F.sum("_lines") - F.count_if("_earliest")).alias("lines_cnt"),
        (F.sum("_valued") - F.count(taken)).alias("_valued"),
        (F.sum("_sum") - F.coalesce(F.sum(taken), F.lit(0))).alias("_sum"),
    )
    columns = [F.col(period), F.col("lines_cnt")]
    if revenue:
        columns.append(F.when(F.col("_valued") > 0, F.col("_sum")).alias(revenue))
    return summary.where(F.col("lines_cnt") > 0).select(*columns)


def first_purchase_dates(purchases: DataFrame) -> DataFrame:
    """Each customer's earliest order date among ``purchases`` as ``first_order_date``."""
    return purchases.groupBy("cust_id").agg(F.min("order_date").alias("first_order_date"))


def new_customers_per_month(purchases: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: ``month, new_customers``, by month."""
    return (
        first_purchase_dates(purchases)
        .groupBy(F.date_format("first_order_date", "yyyy-MM-01").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("month")
    )


def running_total(
    rows: DataFrame, order: list[Column], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``position`` (1, 2, ... in ``order``), ``running_value`` (sum of ``value`` so far)
    and ``whole_value`` (its sum over all rows).

    ``order`` must be a total order (ties broken by a unique column). NULL values add 0. The
    rows are range-partitioned on ``order`` and written once to the checkpoint folder; each
    range is summed with a window of its own (bounded by the range size), and the totals of
    earlier ranges, one row per range, are broadcast and added.
    """
    spark = rows.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        rows.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_value", F.coalesce(F.col(value), F.lit(0)))
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_pos", F.row_number().over(within)).withColumn(
        "_run", F.sum("_value").over(within)
    )
    # One row per range: this window's single group is bounded by the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_s"))
        .select(
            F.col("_part").alias("_o_part"),
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_n"),
            F.sum("_s").over(earlier).alias("_before_s"),
            F.sum("_s").over(every).alias("whole_value"),
        )
    )
    joined = local.join(F.broadcast(offsets), local["_part"] == offsets["_o_part"], "inner")
    return joined.select(
        *rows.columns,
        (F.col("_pos") + F.col("_before_n")).cast("bigint").alias("position"),
        (F.col("_run") + F.coalesce(F.col("_before_s"), F.lit(0))).alias("running_value"),
        "whole_value",
    )
