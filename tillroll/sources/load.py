"""Load the four raw store tables into clean tables plus a quarantine.

Each table is read with its declared schema. Exact repeated rows are kept once. A row is then
quarantined when its key is NULL or another row has the same key with any other column
different; all rows of such a key go to quarantine, since none of them can be trusted over
the others. Every other row is written unchanged, only the customer ``category`` is named
``segment``. Foreign keys are not checked: reports decide how to treat orphans.

Only keys are shuffled to find the repeated ones. These are usually few, so their rows alone are
compared; every other row goes from the input to its clean table without a shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructField, StructType

from tillroll.sources.schemas import TABLES
from tillroll.sources.store import Store, read_table
from tillroll.work_tables import WorkTables

RENAMES = {"store_customers": {"category": "segment"}}


def tag_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows of one table with ``_quarantined``: NULL key or a key with differing rows."""
    distinct = rows.distinct()
    conflicts = (
        distinct.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key, F.lit(True).alias("_conflict"))
    )
    return distinct.join(conflicts, key, "left").select(
        *rows.columns,
        (F.col(key).isNull() | F.coalesce(F.col("_conflict"), F.lit(False))).alias("_quarantined"),
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys that more than one row has."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > 1).select(key)


def split_by_key(rows: DataFrame, key: str, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (clean, quarantined) rows of one table, repeated rows kept once.

    ``repeated`` are its :func:`repeated_keys`, if they are known already.
    """
    repeated = repeated_keys(rows, key) if repeated is None else repeated
    missing = F.col(key).isNull()
    once = rows.where(~missing).join(repeated, key, "left_anti").select(*rows.columns)
    unclear = rows.join(repeated, key, "left_semi").select(*rows.columns).unionByName(rows.where(missing))
    tagged = tag_conflicts(unclear, key)
    settled = tagged.where(~F.col("_quarantined")).drop("_quarantined")
    return once.unionByName(settled), tagged.where(F.col("_quarantined")).drop("_quarantined")


def _renamed(df: DataFrame, table: str) -> DataFrame:
    for old, new in RENAMES.get(table, {}).items():
        df = df.withColumnRenamed(old, new)
    return df


def store_load(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/clean/<table>`` and ``<out_dir>/quarantine``; return counts per table.

    The quarantine holds ``table_name`` and the row as JSON text, so rows of all four tables
    share one layout (one folder per source table under ``quarantine``). Each table's repeated
    keys are written once for its two outputs, and the four tables load concurrently. A rerun replaces all outputs. The returned counts are read back from
    what was written: ``rows_written + rows_quarantined`` equals the distinct input rows.
    """
    out = out_dir.rstrip("/")
    keys = WorkTables(spark, "repeated-keys")

    def load_one(table: str) -> None:
        _, key = TABLES[table]
        raw = read_table(spark, tables_dir, table)
        repeated = keys.write(repeated_keys(raw, key), table)
        clean, held = split_by_key(raw, key, repeated)
        # Sorted by key within each file (no shuffle) so Parquet statistics let later
        # lookups and filters on the key skip row groups.
        _renamed(clean.sortWithinPartitions(key), table).write.mode("overwrite").parquet(f"{out}/clean/{table}")
        held.select(
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("record"),
        ).write.mode("overwrite").parquet(f"{out}/quarantine/table={table}")
        keys.remove(table)

    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        list(pool.map(load_one, TABLES))

    held = spark.read.parquet(*[f"{out}/quarantine/table={t}" for t in TABLES])
    tagged = [held.select("table_name", F.lit("quarantined").alias("kind"))]
    for table in TABLES:
        tagged.append(read_table(spark, tables_dir, table).select(F.lit(table).alias("table_name"), F.lit("read").alias("kind")))
        tagged.append(
            spark.read.parquet(f"{out}/clean/{table}").select(
                F.lit(table).alias("table_name"), F.lit("written").alias("kind")
            )
        )
    counts = reduce(DataFrame.unionByName, tagged).groupBy("table_name").agg(
        F.count_if(F.col("kind") == "read").alias("rows_read"),
        F.count_if(F.col("kind") == "written").alias("rows_written"),
        F.count_if(F.col("kind") == "quarantined").alias("rows_quarantined"),
    )
    names = spark.createDataFrame([(t,) for t in TABLES], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_written", "rows_quarantined")],
    )


def load_clean_store(spark: SparkSession, out_dir: str) -> Store:
    """The clean tables written by :func:`store_load`, as a :class:`Store` for the reports.

    Keys are unique in every table and exact repeated rows appear once, so reports over it
    count a repeated order line once.
    """
    out = out_dir.rstrip("/")

    def clean(table: str) -> DataFrame:
        schema, _ = TABLES[table]
        for old, new in RENAMES.get(table, {}).items():
            schema = StructType([StructField(new if f.name == old else f.name, f.dataType, f.nullable) for f in schema.fields])
        return spark.read.schema(schema).parquet(f"{out}/clean/{table}")

    return Store(
        customers=clean("store_customers"),
        products=clean("store_products"),
        carts=clean("store_carts"),
        delivery=clean("store_delivery"),
    )
