"""Hot keys are split across tasks: a best-selling product and a large account.

The store tables here are single files, so their scans are one task and a skewed partition
could not be divided by map output. The test writes lines and orders as many files first, as
they would be on a cluster, turns broadcasts off and lowers the skew thresholds, so
adaptive execution must split the hot partitions. Results must not change.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import data_root
from tillroll.operators.lines import order_facts, priced_lines, scoped_orders
from tillroll.plans.customers import avg_lines_per_order
from tillroll.sources.schemas import CARTS, DELIVERY
from tillroll.sources.store import Store, load_store

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_settings(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def spread_store(spark):
    base = load_store(spark, os.path.join(data_root(), "sf0.01"))
    folder = tempfile.mkdtemp(prefix="spread-")
    base.carts.repartition(32).write.parquet(f"{folder}/carts")
    base.delivery.repartition(32).write.parquet(f"{folder}/delivery")
    return Store(
        customers=base.customers,
        products=base.products,
        carts=spark.read.schema(CARTS).parquet(f"{folder}/carts"),
        delivery=spark.read.schema(DELIVERY).parquet(f"{folder}/delivery"),
    )


def final_plan(df) -> tuple[str, list]:
    rows = df.collect()
    return df._jdf.queryExecution().executedPlan().toString(), rows


def test_best_selling_product_is_split(spark, spread_store, skew_settings):
    for build in (lambda s: priced_lines(s).groupBy("order_id").count(), order_facts):
        plan, rows = final_plan(build(spread_store))
        assert "SortMergeJoin(skew=true)" in plan
    plain = load_store(spark, os.path.join(data_root(), "sf0.01"))
    assert sorted(rows) == sorted(order_facts(plain).collect())


def test_large_account_is_split_when_scoping_orders(spark, spread_store, skew_settings):
    # The large account holds about 5% of orders here, so its partition is only about 1.4
    # times the median; a lower factor makes that count as skew.
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.1")
    scoped = scoped_orders(spread_store, segment="Corporate").select("order_id", "cust_id")
    plan, _ = final_plan(scoped.join(spread_store.carts, "order_id").groupBy("order_id").count())
    assert "skew=true" in plan
    report = avg_lines_per_order(spread_store)
    plain = load_store(spark, os.path.join(data_root(), "sf0.01"))
    assert report.collect() == avg_lines_per_order(plain).collect()
