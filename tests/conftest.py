"""Shared fixtures: one local Spark session and the folder of generated test tables.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tillroll.session import build_session

STORE_TABLES = (
    "store_customers",
    "store_products",
    "store_delivery",
    "store_carts",
    "store_costs",
    "store_promises",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def table_set(name: str) -> str:
    """Path of one generated table set under ``TEST_DATA_DIR``; skips the test if it is absent."""
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables in {data_root()}")
    return folder


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillroll-test-")
    session = build_session(
        app_name="tillroll-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": os.path.join(checkpoints, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per store table in ``tables_dir``."""
    con = duckdb.connect()
    for table in STORE_TABLES:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')"
        )
    return con


def normalise(rows):
    """Rows as tuples sorted with NULLs placed consistently, for multiset comparison."""
    def key(row):
        return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)

    return sorted((tuple(r) for r in rows), key=key)
