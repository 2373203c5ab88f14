"""Reports written as files for people and other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.plans.customers import first_order_cohort
from tillroll.sources.csv import read_csv_report, write_csv_report
from tillroll.sources.store import Store


def cohort_export(store: Store, path: str, segment: str = "Corporate") -> DataFrame:
    """Write the segment's first-order cohort as a CSV report at ``path``; return the rows as written.

    Columns ``cust_id, order_date, first_visit``; rows sorted by order date, then id, so the
    part files are in that order. A rerun replaces the earlier export.
    """
    order = ["order_date", "cust_id"]
    cohort = first_order_cohort(store, segment)
    write_csv_report(cohort, path, sort_by=order)
    return read_csv_report(cohort.sparkSession, path, cohort.schema).orderBy(*order)
