"""Sums over every subtree of a tree that may be too large, too deep or too wide for one task.

Each round first compresses: every unary chain folds into the node below it, by joins that double
how far a chain node sees. Then it rakes: leaves add their totals to their parents and go. What is
left are nodes that still have several children, so the tree shrinks to its root in at most
logarithmically many rounds. The folded chains are re-expanded last, in reverse order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.work_tables import WorkTables


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, under their own names, the sums of ``values`` over the subtree of each node.

    ``tree`` has a distinct long ``id`` per node, its ``parent`` (null for the root) and whole
    numbers in ``values``; nulls count as 0. A subtree includes its top. An empty tree gives an
    empty result. Nodes that no root reaches are not supported.
    """
    tables = WorkTables(tree.sparkSession, "tree")
    # ``v`` is what a node holds itself or took over from raked children, ``up_v`` what the
    # chain nodes held that were folded away between the node and its parent.
    own = [F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values]
    none_above = [F.lit(0).cast("long").alias(f"up_{v}") for v in values]
    tree = tables.write(tree.select("id", "parent", *own, *none_above), "tree-0")
    done, chains, turn = [], [], 0
    while not tree.where("parent is not null").isEmpty():
        turn += 1
        family = tables.write(_with_children(tree, values), f"family-{turn}")
        folded = _folded_chains(family.where("parent is not null and children = 1"), values, tables, turn)
        shortened = tables.write(_without_chains(family, folded, values), f"shortened-{turn}")
        leaves = shortened.where("parent is not null and children = 0")
        done.append(leaves.select("id", *values))
        chains.append(folded)
        tree = tables.write(_raked(shortened, leaves, values), f"tree-{turn}")
        tables.remove(f"tree-{turn - 1}", f"family-{turn}")
    totals = tree.select("id", *values)
    for step in range(turn, 0, -1):
        totals = totals.unionByName(done[step - 1])
        below = totals.select(F.col("id").alias("end"), *[F.col(v).alias(f"end_{v}") for v in values])
        sums = [(F.col(v) + F.col(f"end_{v}")).alias(v) for v in values]
        expanded = totals.unionByName(chains[step - 1].join(below, "end").select("id", *sums))
        totals = tables.write(expanded, f"totals-{step}")
        tables.remove(f"totals-{step + 1}", f"tree-{step}", f"shortened-{step}", f"folded-{step}")
    return totals


def _with_children(tree: DataFrame, values: list[str]) -> DataFrame:
    """Add how many ``children`` each node has and, for a node with one, its id and ``up`` sums."""
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("children"),
        F.min("id").alias("child"),
        *[F.sum(f"up_{v}").alias(f"child_up_{v}") for v in values],
    )
    return tree.join(children, "id", "left").withColumn("children", F.coalesce("children", F.lit(0)))


def _folded_chains(chain: DataFrame, values: list[str], tables: WorkTables, turn: int) -> DataFrame:
    """For each chain node the first node below its chain (``end``) and the sums down to there.

    A node first sees its child. Each step it sees as far again as the node it sees does, until
    that one is no chain node. ``top`` marks the uppermost node of a chain.
    """
    above = chain.select(F.col("id").alias("parent"), F.lit(True).alias("inner"))
    links = chain.join(above, "parent", "left").select(
        "id",
        "parent",
        F.col("inner").isNull().alias("top"),
        F.col("child").alias("end"),
        F.lit(True).alias("moving"),
        *[(F.col(v) + F.col(f"child_up_{v}")).alias(v) for v in values],
        *[f"up_{v}" for v in values],
    )
    links, step = tables.write(links, f"links-{turn}-0"), 0
    while not links.where("moving").isEmpty():
        step += 1
        seen = links.select(
            F.col("id").alias("end"), F.col("end").alias("next"), *[F.col(v).alias(f"next_{v}") for v in values]
        )
        moved = links.where("moving").join(seen, "end", "left").select(
            "id",
            "parent",
            "top",
            F.coalesce("next", "end").alias("end"),
            F.col("next").isNotNull().alias("moving"),
            *[(F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values],
            *[f"up_{v}" for v in values],
        )
        links = tables.write(moved.unionByName(links.where("not moving")), f"links-{turn}-{step}")
        tables.remove(f"links-{turn}-{step - 1}")
    folded = tables.write(links.drop("moving"), f"folded-{turn}")
    tables.remove(f"links-{turn}-{step}")
    return folded


def _without_chains(family: DataFrame, folded: DataFrame, values: list[str]) -> DataFrame:
    """The nodes outside chains; one below a chain now hangs from the parent of the chain's top."""

    tops = folded.where("top").select(
        F.col("end").alias("id"),
        F.col("parent").alias("above"),
        *[(F.col(v) + F.col(f"up_{v}")).alias(f"chain_{v}") for v in values],
    )
    # A chain's sum covers all that was folded above its end, earlier and now.
    above = [F.coalesce(f"chain_{v}", f"up_{v}").alias(f"up_{v}") for v in values]
    return family.where("parent is null or children != 1").join(tops, "id", "left").select(
        "id", F.coalesce("above", "parent").alias("parent"), "children", *values, *above
    )


def _raked(shortened: DataFrame, leaves: DataFrame, values: list[str]) -> DataFrame:
    """The nodes with children, holding also what their leaves held."""
    given = leaves.groupBy(F.col("parent").alias("id")).agg(
        *[F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"leaf_{v}") for v in values]
    )
    kept = shortened.where("parent is null or children > 0").join(given, "id", "left")
    sums = [(F.col(v) + F.coalesce(f"leaf_{v}", F.lit(0))).alias(v) for v in values]
    return kept.select("id", "parent", *sums, *[f"up_{v}" for v in values])
