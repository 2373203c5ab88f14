"""Overdue alerts from streamed messages equal a plain pass over all of them, in any order."""

from __future__ import annotations

import random
import tempfile
from datetime import date, timedelta

from tests.conftest import table_set
from tillroll import jobs
from tillroll.functions.columns import DEFAULT_SLA
from tillroll.sources.schemas import DELIVERY
from tillroll.sources.store import read_table
from tillroll.streaming.overdue import read_overdue_parcels, start_overdue_parcels_stream
from tillroll.streaming.versions import VersionedTable


def plain_alerts(rows):
    """``order_id`` to due and delivery date of every order that is overdue at the latest date."""
    clock = max(d for r in rows for d in (r.order_date, r.ship_date) if d is not None)
    alerts = {}
    for r in rows:
        if r.ship_mode in DEFAULT_SLA:
            due = r.order_date + timedelta(days=DEFAULT_SLA[r.ship_mode])
            if due < clock and not (r.ship_date and r.ship_date <= due):
                alerts[r.order_id] = (due, r.ship_date)
    return alerts


def found_alerts(frame):
    rows = frame.collect()
    alerts = {r.order_id: (r.due_date, r.ship_date) for r in rows}
    assert len(alerts) == len(rows)
    return alerts


def test_alerts_equal_a_plain_pass(spark, sf001):
    expected = plain_alerts(read_table(spark, sf001, "store_delivery").collect())
    assert found_alerts(jobs.overdue_parcels_stream(spark, sf001)) == expected
    assert found_alerts(jobs.overdue_parcels_stream(spark, sf001)) == expected


def test_alerts_do_not_depend_on_order_or_restarts(spark):
    rows = read_table(spark, table_set("odd"), "store_delivery").collect()
    expected = plain_alerts(rows)
    random.Random(5).shuffle(rows)
    folder, size = tempfile.mkdtemp(prefix="orders-"), len(rows) // 5 + 1
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at : at + size], DELIVERY).coalesce(1).write.mode("append").parquet(f"{folder}/orders")
        query = start_overdue_parcels_stream(
            spark, f"{folder}/orders", f"{folder}/result", f"{folder}/progress", max_files_per_trigger=1
        )
        query.awaitTermination()
    assert found_alerts(read_overdue_parcels(spark, f"{folder}/result")) == expected


def test_late_messages_withdraw_and_change_alerts(spark):
    """Made-up messages: each step is one run of the stream."""
    folder = tempfile.mkdtemp(prefix="orders-")

    def send(*messages):
        rows = [(o, "C1", ordered, shipped, mode, None, None, None) for o, ordered, shipped, mode in messages]
        spark.createDataFrame(rows, DELIVERY).coalesce(1).write.mode("append").parquet(f"{folder}/orders")
        start_overdue_parcels_stream(
            spark, f"{folder}/orders", f"{folder}/result", f"{folder}/progress"
        ).awaitTermination()
        return found_alerts(read_overdue_parcels(spark, f"{folder}/result"))

    first, day = date(2020, 3, 1), timedelta(days=1)
    assert send(("A", first, None, "First Class"), ("B", first, None, "Second Class"), ("X", first, None, "Drone")) == {}
    # The clock reaches A's due date, which is still in time.
    assert send(("C", first + 3 * day, first + 3 * day, "Same Day")) == {}
    assert send(("D", first + 4 * day, None, None)) == {"A": (first + 3 * day, None)}
    # A came in time after all; B came late, and a message without delivery repeats A.
    late = {"B": (first + 4 * day, first + 6 * day)}
    assert send(("A", first, first + 2 * day, "First Class"), ("B", first, first + 6 * day, "Second Class")) == late
    assert send(("A", first, None, "First Class")) == late


def test_superseded_versions_go(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"), "n long")
    assert table.newest().collect() == []
    for batch in range(4):
        table.write(spark.range(batch).toDF("n"), batch)
    assert table.newest().count() == 3
    assert table.newest(before=3).count() == 2
    assert table.newest(before=2).count() == 0
