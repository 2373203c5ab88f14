"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``. Each round ties every node's larger neighbours to
    its smallest one, then its smaller neighbours to each other's smallest. Rounds grow with
    the logarithm of the largest component, rows never exceed the links. Each round is written
    to the shared folder, so no lineage builds up. Nodes without links are not returned.
    """
    spark, folder = links.sparkSession, f"{work_dir(links.sparkSession)}/components-{uuid.uuid4().hex}"

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def tied(edges: DataFrame) -> DataFrame:
        """Replace each ``(node, other)`` by ``(other, smallest other or node)``."""
        least = edges.groupBy("node").agg(F.min("other").alias("least"))
        return edges.join(least, "node").select(
            "node", "other", F.least("node", "least").alias("least")
        )

    def measure(edges: DataFrame) -> tuple:
        return tuple(
            edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        )

    # Every edge is held once, as (larger node, smaller node).
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = stored(edges.distinct(), "start")
    before = measure(edges)
    for turn in range(1000):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = tied(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = tied(large.distinct())
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            small.select("node", F.col("least").alias("other"))
        )
        edges = stored(small.where("node != other").distinct(), f"turn-{turn}")
        now = measure(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
