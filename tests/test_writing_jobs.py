"""Jobs that write: the cohort export, the cleaning load, the business review, the stream."""

from __future__ import annotations

import glob
import tempfile
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise, table_set
from tillroll.operators.lines import order_facts
from tillroll.plans.customers import new_customers_by_month
from tillroll.plans.exports import cohort_export
from tillroll.plans.review import REPORTS, business_review
from tillroll.sources.csv import read_csv_report
from tillroll.sources.load import split_by_key, store_load
from tillroll.sources.schemas import TABLES
from tillroll.sources.store import load_store, read_table
from tillroll.streaming.revenue import read_monthly_revenue, start_monthly_revenue_stream, stream_path


@pytest.fixture(scope="module")
def odd(spark):
    return table_set("odd")


def scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_cohort_export_writes_the_report_and_a_rerun_replaces_it(spark, sf0001):
    from pyspark.sql.types import DateType, StringType, StructType

    store = load_store(spark, sf0001)
    path = scratch("cohort-") + "/report"
    rows = cohort_export(store, path).collect()
    cohort_export(store, path)
    schema = StructType().add("cust_id", StringType()).add("order_date", DateType()).add("first_visit", StringType())
    back = read_csv_report(spark, path, schema).collect()
    assert sorted(back) == sorted(rows)
    assert [(r.order_date, r.cust_id) for r in rows] == sorted((r.order_date, r.cust_id) for r in rows)
    assert all(r.first_visit == r.order_date.strftime("%Y-%m-01") for r in rows)
    first = open(sorted(glob.glob(path + "/part-*"))[0], "rb").read()
    assert first.startswith(b'"cust_id","order_date","first_visit"\r\n"')
    total = new_customers_by_month(store, "Corporate").agg(F.sum("new_customers")).first()[0]
    assert total == len(rows)


def test_split_by_key_quarantines_every_row_of_a_conflicting_key(spark):
    rows = [("K1", "a"), ("K1", "a"), ("K2", "b"), ("K2", "c"), (None, "d"), (None, "d"), ("K3", "e")]
    df = spark.createDataFrame(rows, "k string, v string")
    clean, quarantined = split_by_key(df, "k")
    assert sorted(map(tuple, clean.collect())) == [("K1", "a"), ("K3", "e")]
    assert sorted(map(tuple, quarantined.collect()), key=repr) == sorted(
        [("K2", "b"), ("K2", "c"), (None, "d")], key=repr
    )


def test_store_load_laws_on_dirty_tables(spark, odd):
    out = scratch("load-")
    counts = {r.table_name: r for r in store_load(spark, odd, out).collect()}
    again = {r.table_name: r for r in store_load(spark, odd, out).collect()}
    assert counts == again
    for table, (_, key) in TABLES.items():
        raw = read_table(spark, odd, table)
        row = counts[table]
        assert row.rows_read == raw.count()
        assert row.rows_written + row.rows_quarantined == raw.distinct().count()
        clean = spark.read.parquet(f"{out}/clean/{table}")
        assert clean.count() == row.rows_written
        assert clean.groupBy(key).count().where("count > 1").count() == 0
    assert "segment" in spark.read.parquet(f"{out}/clean/store_customers").columns
    carts = counts["store_carts"]
    assert carts.rows_read > carts.rows_written


def test_business_review_reads_every_line_and_order_once(spark, sf0001):
    read = {"carts": spark.sparkContext.accumulator(0), "delivery": spark.sparkContext.accumulator(0)}
    store = load_store(spark, sf0001)

    def counted(table):
        def count(order_id):
            read[table].add(1)
            return order_id

        rows = getattr(store, table)
        return rows.withColumn("order_id", F.udf(count)("order_id")).select(*rows.columns)

    watched = replace(store, carts=counted("carts"), delivery=counted("delivery"))
    business_review(watched, scratch("review-"))
    assert read["carts"].value == store.carts.count()
    assert read["delivery"].value == store.delivery.count()


@pytest.mark.parametrize(
    "report",
    ["segment_summary", "segment_comparison", "avg_lines_per_order", "avg_distinct_products_per_order", "monthly_kpis",
     "customer_profile", "cohort_retention", "unmatched_rows", "state_monthly_trend"],
)
def test_reports_are_the_same_from_kept_order_facts(spark, report):
    from tests.edge_rows import edge_store

    store = edge_store(spark)
    kept = replace(store, order_facts=order_facts(store, distinct_products=True))
    assert normalise(REPORTS[report](kept).collect()) == normalise(REPORTS[report](store).collect())


def test_stream_path_names_one_file_by_a_glob():
    assert stream_path("/data/x/store_carts.parquet") == "/data/x/[s]tore_carts.parquet"
    assert stream_path("/data/x/incoming/") == "/data/x/incoming/"
    assert stream_path("/data/x/*.parquet") == "/data/x/*.parquet"


def test_stream_counts_lines_of_unknown_orders_and_null_revenue(spark):
    from tests.edge_rows import edge_store

    store = edge_store(spark)
    incoming = scratch("lines-") + "/incoming"
    store.carts.write.parquet(incoming)
    base = scratch("stream-")
    start_monthly_revenue_stream(
        spark, incoming, lambda: store, f"{base}/result", f"{base}/checkpoint"
    ).awaitTermination()
    got = [tuple(r) for r in read_monthly_revenue(spark, f"{base}/result", store).collect()]
    assert got == [("2019-12-01", D("23")), ("2020-02-01", D("78")), ("2020-04-01", D("10")), (None, D("10"))]
