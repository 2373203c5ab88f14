"""Each report equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_over, normalise, table_set
from tillroll import jobs
from tillroll.plans.oracle import oracle_queries

SQL = oracle_queries()


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="module")
def odd_dir():
    return table_set("odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_over(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, sf001, duck, name):
    _compare(spark, sf001, duck, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_on_dirty_tables(spark, odd_dir, odd_duck, name):
    """The same on tables with NULLs, repeated rows and repeated keys."""
    _compare(spark, odd_dir, odd_duck, name)


def _compare(spark, tables_dir, duck, name):
    frame = getattr(jobs, name)(spark, tables_dir)
    expected = duck.execute(SQL[name])
    expected_names = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert frame.columns == expected_names
    actual_rows = frame.collect()
    assert len(actual_rows) == len(expected_rows)
    assert normalise(actual_rows) == normalise(expected_rows)


def test_every_sql_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in SQL)
