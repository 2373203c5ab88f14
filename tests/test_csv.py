"""The CSV exchange format: exact bytes on write, exact values on read."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import table_set
from tillroll.sources.csv import read_customers_csv, write_csv_report
from tillroll.sources.schemas import CUSTOMERS
from tillroll.sources.store import read_table

# Made-up customer rows that exercise quoting: spaces, case, quotes, commas, non-ASCII,
# digit-only text, a long name, NULL and the empty string.
ODD_CUSTOMERS = [
    ("AB-1", "  Lead and trail  ", "Corporate"),
    ("Ab-2", 'Say "hi", then go', "corporate"),
    ("AB-3", "Zoë O'Brien-Łukasz", None),
    ("AB-4", None, "Consumer"),
    ("AB-5", "", "Consumer"),
    ("0004", "12345", ""),
    ("AB-6", "x" * 5000, "Corporate"),
    ("AB-7", "double  space", "Consumer"),
]


def part_files(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def test_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ODD_CUSTOMERS, CUSTOMERS)
    path = tempfile.mkdtemp(prefix="csv-") + "/customers"
    write_csv_report(df, path)
    back = read_customers_csv(spark, path)
    assert back.columns == ["cust_id", "cust_nm", "segment"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD_CUSTOMERS, key=repr)


def test_written_bytes_follow_the_exchange_format(spark):
    df = spark.createDataFrame([("A", 'q"t', None), ("B", "", "x")], CUSTOMERS).coalesce(1)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv_report(df, path, sort_by=["cust_id"])
    text = b"".join(open(f, "rb").read() for f in part_files(path) if os.path.getsize(f))
    assert text == b'"cust_id","cust_nm","category"\r\n"A","q""t",\r\n"B","","x"\r\n'


def test_sorted_report_parts_are_in_order(spark):
    df = spark.range(500).selectExpr("cast(499 - id as string) as k", "id").repartition(7)
    path = tempfile.mkdtemp(prefix="csv-") + "/sorted"
    write_csv_report(df.selectExpr("lpad(k, 4, '0') as k", "id"), path, sort_by=["k"])
    keys = []
    for f in part_files(path):
        lines = open(f, "rb").read().decode("utf-8").split("\r\n")
        if lines and lines[0]:
            assert lines[0] == '"k","id"'
            keys += [line.split(",")[0].strip('"') for line in lines[1:] if line]
    assert keys == sorted(keys) and len(keys) == 500


def test_line_breaks_in_values_are_refused(spark):
    df = spark.createDataFrame([("A", "two\nlines", "x")], CUSTOMERS)
    with pytest.raises(Exception):
        write_csv_report(df, tempfile.mkdtemp(prefix="csv-") + "/bad")


# Deliberately malformed lines, made up for the test: too few fields, too many, a stray quote.
@pytest.mark.parametrize("line", ['"A","B"', '"A","B","C","D"', '"A","B,"C"'])
def test_malformed_lines_fail_the_read(spark, line):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "bad.csv"), "w", newline="") as f:
        f.write('"cust_id","cust_nm","category"\r\n' + line + "\r\n")
    with pytest.raises(Exception):
        read_customers_csv(spark, folder).collect()


def test_store_customers_survive_the_round_trip(spark):
    customers = read_table(spark, table_set("odd"), "store_customers")
    path = tempfile.mkdtemp(prefix="csv-") + "/store_customers"
    write_csv_report(customers, path)
    back = read_customers_csv(spark, path)
    assert back.count() == customers.count()
    assert back.exceptAll(customers.withColumnRenamed("category", "segment")).count() == 0
    assert customers.withColumnRenamed("category", "segment").exceptAll(back).count() == 0


@pytest.mark.parametrize("table", ["store_customers", "store_products", "store_delivery", "store_carts"])
def test_every_store_table_survives_the_round_trip(spark, table):
    from tillroll.sources.csv import read_table_csv

    source = read_table(spark, table_set("odd"), table)
    path = tempfile.mkdtemp(prefix="csv-") + "/" + table
    write_csv_report(source, path)
    back = read_table_csv(spark, path, table)
    assert back.schema == source.schema
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


# Made-up text for the property test: printable characters from several scripts plus the
# characters that need quoting, but none of the line-break or control characters a CSV
# report refuses.
_TEXT = st.text(
    alphabet=st.characters(
        whitelist_categories=("Lu", "Ll", "Nd", "Zs", "Po", "Pd", "Ps", "Pe"),
        whitelist_characters='",\'',
    ),
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(_TEXT, st.none() | _TEXT, st.none() | _TEXT), min_size=1, max_size=15))
def test_any_text_survives_the_round_trip(spark, rows):
    df = spark.createDataFrame(rows, CUSTOMERS)
    path = tempfile.mkdtemp(prefix="csv-prop-") + "/customers"
    write_csv_report(df, path)
    back = read_customers_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
