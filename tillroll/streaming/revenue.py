"""Revenue by order month, kept current as order lines arrive.

Order lines are read as a stream of appended Parquet files. After every batch a new version of
the sums is written: settled lines by month and product, and lines whose order is not known yet
by order and product, so that they can be matched when the order arrives. Only new and waiting
lines meet the orders. Orders and products are read afresh for every batch and every result, so
rows that other programs add count too. A stop and restart neither loses nor double counts a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import month_label, rounded
from tillroll.operators.lines import sold_amounts, sold_revenue
from tillroll.sources.schemas import CARTS
from tillroll.sources.store import Store
from tillroll.streaming.versions import VersionedTable

SUMS = "settled boolean, month string, order_id string, product_id string, paid_units decimal(38,4)"
_GLOB_CHARS = set("*?[]{}")


def stream_path(path: str) -> str:
    """A file-stream source watches a folder or a glob; one file is named by a one-file glob."""
    if any(ch in path for ch in _GLOB_CHARS):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    if not name or "." not in name:
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def settle(sums: DataFrame, orders: DataFrame) -> DataFrame:
    """Match waiting sums with ``orders`` and sum what is settled by month and product."""
    months = orders.select("order_id", month_label().alias("found"), F.lit(True).alias("known"))
    waiting = sums.where(~F.col("settled")).join(months, "order_id", "left").select(
        F.col("known").isNotNull().alias("settled"),
        F.col("found").alias("month"),
        F.when(F.col("known").isNull(), F.col("order_id")).alias("order_id"),
        "product_id",
        "paid_units",
    )
    keys = ["settled", "month", "order_id", "product_id"]
    together = sums.where("settled").unionByName(waiting).groupBy(*keys)
    return together.agg(F.sum("paid_units").cast("decimal(38,4)").alias("paid_units"))


def priced_months(sums: DataFrame, store: Store) -> DataFrame:
    """Revenue by month of the summed lines; lines still waiting for their order form a NULL month."""
    by_product = sums.groupBy("month", "product_id").agg(
        F.sum("paid_units").cast("decimal(24,4)").alias("paid_units")
    )
    priced = by_product.join(store.products.select("product_id", "price"), "product_id")
    return priced.groupBy("month").agg(rounded(F.sum(sold_revenue()), 0).alias("revenue"))


def start_monthly_revenue_stream(
    spark: SparkSession,
    lines_path: str,
    open_store: Callable[[], Store],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops.

    ``open_store`` opens the tables anew on every call. Under ``output_path``, ``sums`` holds the
    versions of the sums and ``revenue`` the result after each batch.
    """
    reader = spark.readStream.schema(CARTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    sums_table = VersionedTable(spark, f"{output_path}/sums", SUMS)
    results = VersionedTable(spark, f"{output_path}/revenue", "month string, revenue decimal(38,0)")

    def add(batch: DataFrame, number: int) -> None:
        store = open_store()
        sums = batch.groupBy("order_id", "product_id").agg(sold_amounts()["paid_units"].alias("paid_units"))
        sums = sums.select(
            F.lit(False).alias("settled"),
            F.lit(None).cast("string").alias("month"),
            "order_id",
            "product_id",
            F.col("paid_units").cast("decimal(38,4)").alias("paid_units"),
        )
        sums = settle(sums.unionByName(sums_table.newest(before=number)), store.delivery)
        results.write(priced_months(sums_table.write(sums, number), store), number)

    writer = (
        reader.parquet(stream_path(lines_path))
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(add)
    )
    return (
        writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    ).start()


def read_monthly_revenue(spark: SparkSession, output_path: str, store: Store) -> DataFrame:
    """Revenue by month of all lines so far, sorted with the NULL month last.

    Lines that waited for their order are matched with the orders of ``store``.
    """
    sums = settle(VersionedTable(spark, f"{output_path}/sums", SUMS).newest(), store.delivery)
    return priced_months(sums, store).orderBy(F.col("month").asc_nulls_last())
