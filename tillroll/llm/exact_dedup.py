"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when every byte is. The index holds one entry per distinct text, in buckets that
are ranges of the text's hash. A directory maps each hash prefix to its bucket. It doubles, one more
bit of the hash at a time, until no bucket has more entries than it should; buckets that fit
are not split. Each task that writes the index owns a range of buckets. Different texts with one
hash are chained: they are entries of their own, told apart by comparing whole texts as they are
inserted and by their SHA-256 when they are looked up. Copies are combined before they are shuffled,
so a text on a third of all rows costs one entry per task.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_dir

BUCKET_ENTRIES = 100_000
# Hashes that agree in so many bits stay in one bucket.
HASH_BITS = 63


def _cell(depth: int) -> Column:
    """The first ``depth`` bits of ``text_hash``."""
    return F.shiftrightunsigned("text_hash", 64 - depth)


def directory(hashes: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[int, DataFrame]:
    """The directory's depth in bits, and ``cell, bucket`` for every hash prefix of that length.

    ``hashes`` has each ``text_hash`` once. The depth follows from the fullest cell, so it grows
    with the table. A bucket is named by its first cell; it covers the longest range around a
    cell that holds at most ``capacity`` hashes.
    """
    depth = 1
    while True:
        cells = hashes.groupBy(_cell(depth).alias("cell")).agg(F.count(F.lit(1)).alias("entries"))
        fullest = cells.agg(F.max("entries")).first()[0] or 0
        if fullest <= capacity or depth == HASH_BITS:
            break
        depth = min(HASH_BITS, depth + math.ceil(math.log2(fullest / capacity)))
    # Every range that a cell lies in, from the whole table (no bits) to the cell itself.
    bits = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")
    ranges = cells.select("cell", "entries", bits).withColumn(
        "first", F.expr(f"shiftleft(shiftright(cell, {depth} - bits), {depth} - bits)")
    )
    fitting = (
        ranges.groupBy("bits", "first")
        .agg(F.sum("entries").alias("total"))
        .where((F.col("total") <= capacity) | (F.col("bits") == depth))
    )
    widest = ranges.join(fitting, ["bits", "first"]).groupBy("cell").agg(F.min(F.struct("bits", "first")).alias("widest"))
    return depth, widest.select("cell", F.col("widest.first").alias("bucket"))


def _indexed(
    docs: DataFrame, hash_of: Callable[[Column], Column], *carried: Column
) -> tuple[DataFrame, DataFrame]:
    """Write the index of all texts; return the rows with their place in it, and the index.

    Rows: ``doc_id, bucket, text_hash, text_sha256`` and the ``carried`` columns. Index: ``bucket,
    text_hash, text_sha256, keep_id, group_size``.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/text-index-{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    docs.select(hash_of(text).alias("text_hash")).distinct().write.parquet(f"{folder}/hashes")
    depth, cells = directory(spark.read.parquet(f"{folder}/hashes"))
    cells.coalesce(1 + depth // 16).write.parquet(f"{folder}/directory")
    cells = spark.read.parquet(f"{folder}/directory")

    def placed(*columns: Column) -> DataFrame:
        rows = docs.select("doc_id", hash_of(text).alias("text_hash"), *columns)
        return rows.withColumn("cell", _cell(depth)).join(cells, "cell").drop("cell")

    entries = (
        placed(text.alias("text"))
        .groupBy("bucket", "text_hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    sha256 = F.sha2(text, 256).alias("text_sha256")
    (
        entries.select("bucket", "text_hash", sha256, "keep_id", "group_size")
        .repartitionByRange("bucket", "text_hash")
        .sortWithinPartitions("bucket", "text_hash")
        .write.parquet(f"{folder}/buckets")
    )
    return placed(sha256, *carried), spark.read.parquet(f"{folder}/buckets")


def exact_groups(docs: DataFrame, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Each document with the one that stays of its group of equal texts.

    One row per input row: ``doc_id``; ``keep_id``, the largest ``doc_id`` of the group;
    ``group_size``; ``kept``; and ``text_sha256``. A null text counts as empty. A null ``doc_id``
    stays only if its group has no other. Rows that repeat the kept ``doc_id`` are all kept.
    Other columns are ignored. ``hash_of`` gives a text's 64-bit hash; the result does not depend on it.
    """
    rows, index = _indexed(docs, hash_of)
    return rows.join(index, ["bucket", "text_hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def keep_one_of_each(docs: DataFrame, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """All columns of one row per distinct text: that with the largest ``doc_id``.

    A null text equals an empty one. Of rows that agree in text and ``doc_id``, any one stays.
    Rows look up their text's entry together with their ``doc_id``, so the copies of one text are
    spread over the tasks.
    """
    rows, index = _indexed(docs, hash_of, F.struct(*docs.columns).alias("row"))
    place = ["bucket", "text_hash", "text_sha256"]
    stays = rows["doc_id"].eqNullSafe(index["keep_id"])
    for column in place:
        stays &= rows[column] == index[column]
    kept = rows.join(index, stays, "left_semi").dropDuplicates([*place, "doc_id"])
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
