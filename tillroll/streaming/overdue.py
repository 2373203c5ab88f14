"""Alerts for parcels that are overdue, kept current while orders and deliveries are reported.

Each row of the order table is a message: an order dated ``order_date`` and, with a ``ship_date``,
its delivery. Messages may come in any order and however late. The clock is the latest date that any
message has named. Spark's state store keeps one small record per order; only orders with new
messages pass through a batch. They update the table of watched orders, which holds those without a
timely delivery, so alerts appear as the clock passes due dates and go when a late message disproves them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import allowed_days
from tillroll.sources.schemas import DELIVERY
from tillroll.streaming.revenue import stream_path
from tillroll.streaming.versions import VersionedTable

ORDER_STATE = "order_id string, cust_id string, ship_mode string, order_date date, ship_date date, latest date"
WATCHED = "order_id string, cust_id string, ship_mode string, due_date date, ship_date date"


def order_states(messages: DataFrame) -> DataFrame:
    """What all messages so far say about each order: the first order and delivery, the latest date."""
    ordered = F.when(F.col("order_date").isNotNull(), F.struct("order_date", "cust_id", "ship_mode"))
    states = messages.where("order_id is not null").groupBy("order_id").agg(
        F.min(ordered).alias("ordered"),
        F.min("ship_date").alias("ship_date"),
        F.max(F.greatest("order_date", "ship_date")).alias("latest"),
    )
    return states.select(
        "order_id", "ordered.cust_id", "ordered.ship_mode", "ordered.order_date", "ship_date", "latest"
    )


def without_timely_delivery(states: DataFrame, sla: Mapping[str, int] | None = None) -> DataFrame:
    """Orders of a known ship mode that were not delivered by their due date, as far as is known."""
    due = F.date_add("order_date", allowed_days("ship_mode", sla))
    watched = states.select("order_id", "cust_id", "ship_mode", due.alias("due_date"), "ship_date")
    return watched.where("due_date is not null and (ship_date is null or ship_date > due_date)")


def start_overdue_parcels_stream(
    spark: SparkSession,
    orders_path: str,
    output_path: str,
    checkpoint_path: str,
    sla: Mapping[str, int] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops.

    Under ``output_path``, ``changes`` holds the orders a batch touched, ``clock`` the latest date and
    ``watched`` the orders without a timely delivery; :func:`read_overdue_parcels` picks the alerts.
    """
    reader = spark.readStream.schema(DELIVERY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = VersionedTable(spark, f"{output_path}/changes", ORDER_STATE)
    clock = VersionedTable(spark, f"{output_path}/clock", "latest date")
    watched = VersionedTable(spark, f"{output_path}/watched", WATCHED)

    def update(batch: DataFrame, number: int) -> None:
        changed = changes.write(batch, number)
        times = changed.select("latest").unionByName(clock.newest(before=number))
        clock.write(times.agg(F.max("latest").alias("latest")), number)
        others = watched.newest(before=number).join(changed, "order_id", "left_anti")
        watched.write(others.unionByName(without_timely_delivery(changed, sla)), number)

    writer = (
        order_states(reader.parquet(stream_path(orders_path)))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(update)
    )
    return (
        writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    ).start()


def read_overdue_parcels(spark: SparkSession, output_path: str) -> DataFrame:
    """The current alerts: watched orders whose due date is before the clock.

    ``ship_date`` is NULL while the parcel is missing.
    """
    clock = VersionedTable(spark, f"{output_path}/clock", "latest date").newest()
    watched = VersionedTable(spark, f"{output_path}/watched", WATCHED).newest()
    return watched.where(F.col("due_date") < clock.agg(F.max("latest")).scalar())
