"""Approximate nearest neighbours from randomly rotated one-bit codes.

Each vector is centred, rotated and reduced to one sign bit per dimension, with its length and
its code's inner product with the true direction as correction scalars. From these a search
estimates all distances with error bounds and computes exact distances only for vectors that may still be
among the nearest. Vectors and queries meet in blocks of bounded size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import work_dir

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
# Width of the error bound in standard deviations of the estimate.
BOUND = 2.0
ROTATION_SEED = 7


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows that can take part.

    Left out are null ids and null, empty or all-zero vectors, vectors with a null or non-finite
    component, and vectors whose length is not the most common one.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    valid = vectors.where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    noise = np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions))
    return np.linalg.qr(noise)[0]


class CodeBlock:
    """One-bit codes of a block of vectors, with what is needed to correct estimates."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray):
        moved = (vectors - centre) @ turn
        self.length = np.linalg.norm(moved, axis=1)
        directions = moved / np.maximum(self.length, 1e-300)[:, None]
        self.bits = np.packbits(directions > 0, axis=1)
        self.fit = np.abs(directions).sum(axis=1) / np.sqrt(vectors.shape[1])
        self.fit[self.length == 0] = 1

    def bounds(self, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray):
        """Estimated squared distances (queries x vectors), and how far off they may be."""
        dimensions = queries.shape[1]
        moved = (queries - centre) @ turn
        lengths = np.linalg.norm(moved, axis=1)
        signs = np.unpackbits(self.bits, axis=1)[:, :dimensions] * 2.0 - 1
        inner = moved @ signs.T / np.sqrt(dimensions) / self.fit * self.length
        spread = np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / np.sqrt(max(dimensions - 1, 1))
        estimate = self.length**2 + lengths[:, None] ** 2 - 2 * inner
        return estimate, 2 * BOUND * np.outer(lengths, self.length * spread)


def search_block(
    ids: np.ndarray,
    vectors: np.ndarray,
    codes: CodeBlock,
    query_ids: np.ndarray,
    queries: np.ndarray,
    centre: np.ndarray,
    turn: np.ndarray,
    nearest: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, ids and exact distances of its nearest vectors in the block."""
    estimate, error = codes.bounds(queries, centre, turn)
    own = query_ids[:, None] == ids
    highest = np.where(own, np.inf, estimate + error)
    keep = min(nearest, len(ids)) - 1
    limit = np.partition(highest, keep, axis=1)[:, keep]
    possible = (estimate - error <= limit[:, None]) & ~own
    for at, query_id in enumerate(query_ids):
        rows = np.flatnonzero(possible[at])
        distance = np.sqrt(((vectors[rows] - queries[at]) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:nearest]
        yield query_id, ids[rows][best], distance[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, nearest: int = 10) -> DataFrame:
    """The ``nearest`` rows of ``embeddings`` for every row of ``queries`` (same columns).

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance of
    the original vectors in double precision. Equal distances rank by ``vec_id``. A row is not its own
    neighbour. With too few candidates all are returned; without any, the query has no row.
    """
    spark = embeddings.sparkSession
    rows = usable_vectors(embeddings)
    common = (
        rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    )
    dimensions = common["size"] if common else 1
    rows = rows.where(F.size("embedding") == dimensions)
    asked = usable_vectors(queries).where(F.size("embedding") == dimensions)
    means = rows.select(
        *[F.avg(F.get("embedding", F.lit(k))).alias(f"m{k}") for k in range(dimensions)]
    ).first()
    centre = np.array([m or 0.0 for m in means])
    turn = rotation(dimensions)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                vectors = _matrix(part["embedding"])
                codes = CodeBlock(vectors, centre, turn)
                values = (
                    part["vec_id"].to_numpy(zero_copy_only=False).astype("<i8"),
                    vectors,
                    codes.bits,
                    codes.length,
                    codes.fit,
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.tobytes()], pa.binary()) for v in values],
                    ["ids", "vectors", "bits", "length", "fit"],
                )

    path = f"{work_dir(spark)}/vector-index-{uuid.uuid4().hex}"
    columns = "ids binary, vectors binary, bits binary, length binary, fit binary"
    rows.mapInArrow(index, columns).write.parquet(path)
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    query_blocks = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, bits, length, fit = (
                    np.frombuffer(batch[name][row].as_py(), kind)
                    for name, kind in zip(
                        ("ids", "vectors", "bits", "length", "fit"), ("<i8", "f8", "u1", "f8", "f8"), strict=True
                    )
                )
                codes = CodeBlock.__new__(CodeBlock)
                codes.bits, codes.length, codes.fit = bits.reshape(len(ids), -1), length, fit
                asked_here = batch["queries"][row].values
                query_ids = asked_here.field("vec_id").to_numpy(zero_copy_only=False)
                found = search_block(
                    ids, vectors.reshape(len(ids), -1), codes, query_ids,
                    _matrix(asked_here.field("embedding")), centre, turn, nearest,
                )
                parts = [(np.full(len(near), q), near, far) for q, near, far in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([p[k] for p in parts]), kind)
                        for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))
                    ],
                    ["query_id", "vec_id", "score"],
                )

    # Blocks of the stated queries meet blocks of the index: the rows grow with their product
    # divided by the two block sizes.
    found = (
        spark.read.parquet(path)
        .crossJoin(query_blocks.select("queries"))
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
