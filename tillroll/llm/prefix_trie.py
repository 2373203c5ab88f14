"""The trie of conversation beginnings: which turns conversations share, and what sharing saves.

Conversations that begin with the same turns share a path from the root. A node's subtree tells
how many different conversations grow from it and how many words need not be processed twice
if its turns are computed once for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tree_contraction import subtree_totals
from tillroll.work_tables import WorkTables

# A beginning is named by a polynomial over its turns' SHA-256 values, modulo this prime.
_PRIME = 2**127 - 1
_BASE = int.from_bytes(hashlib.sha256(b"conversation beginnings").digest()[:15], "big")
_ROOT = bytes(16)
_WORD = r"[^\x20\x09-\x0D]++"
# Ids of one node are joined to pieces of at most this many before they are hashed in order.
_IDS_PER_PIECE = 10_000


def _named(value: int) -> bytes:
    return value.to_bytes(16, "big")


def numbered_beginnings(turns: DataFrame, tables: WorkTables) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``node``, ``above`` and ``words`` of every turn.

    ``node`` names the conversation's beginning up to this turn and ``above`` the one before it.
    The turns are sorted in ranges, so a very long conversation spans several tasks. Each range
    numbers its turns by itself, and turns that go on from an earlier range are corrected by
    that range's last state, of which there is at most one per range.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32)))
    keys = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(32)).alias("begin"),
        digest.alias("digest"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("begin"), F.col("digest")]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, current, depth, state = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            depths, nodes, above = [], [], []
            for conv_id, turn_digest in zip(batch["conv_id"].to_pylist(), batch["digest"].to_pylist(), strict=True):
                if conv_id != current:
                    current, depth, state = conv_id, 0, 0
                above.append(_named(state))
                state = (state * _BASE + int.from_bytes(turn_digest, "big") + 1) % _PRIME
                depth += 1
                depths.append(depth)
                nodes.append(_named(state))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(batch.num_rows, part, np.int64)),
                    batch["conv_id"],
                    pa.array(depths, pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.array(above, pa.binary()),
                    batch["words"],
                ],
                ["part", "conv_id", "depth", "node", "above", "words"],
            )

    ranged = keys.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "words")
    schema = "part long, conv_id long, depth long, node binary, above binary, words long"
    numbered = tables.write(ranged.mapInArrow(chain, schema), "numbered")

    ranges = numbered.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    bounds = [(row["first"], row["last"]) for row in ranges.orderBy("part").collect()]
    divided = {last for (_, last), (first, _) in zip(bounds, bounds[1:], strict=False) if last == first}
    if not divided:
        return numbered.drop("part")
    last_turn = F.max(F.struct("depth", "node"))
    pieces = numbered.where(F.col("conv_id").isin(*divided)).groupBy("conv_id", "part").agg(last_turn.alias("last"))
    before: dict[tuple[int, int], tuple[int, int]] = {}
    current, depth, state = None, 0, 0
    for row in sorted(pieces.collect()):
        if row.conv_id != current:
            current, depth, state = row.conv_id, 0, 0
        before[row.conv_id, row.part] = depth, state
        state = (state * pow(_BASE, row["last"].depth, _PRIME) + int.from_bytes(row["last"].node, "big")) % _PRIME
        depth += row["last"].depth

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                turns_before, start = before.get((row["conv_id"], row["part"]), (0, 0))
                if turns_before:
                    for name, steps in (("node", row["depth"]), ("above", row["depth"] - 1)):
                        own = int.from_bytes(row[name], "big")
                        row[name] = _named((start * pow(_BASE, steps, _PRIME) + own) % _PRIME)
                    row["depth"] += turns_before
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    whole = numbered.where(~F.col("conv_id").isin(*divided))
    corrected = numbered.where(F.col("conv_id").isin(*divided)).mapInArrow(go_on, schema)
    return tables.write(whole.unionByName(corrected).drop("part"), "corrected")


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` values of each ``node``.

    One node may end very many conversations. Their ids are sorted in ranges and joined to pieces
    there; only the pieces of a node meet in one task, which hashes them one after the other.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(ids)) if i % _IDS_PER_PIECE == 0 or nodes[i] != nodes[i - 1]]
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([nodes[i] for i in starts], pa.binary()),
                    pa.array([ids[i] for i in starts], pa.int64()),
                    pa.array(pieces, pa.string()),
                ],
                ["node", "first_id", "ids"],
            )

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            found: list[tuple[bytes, str]] = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if node == current:
                    digest.update(b",")
                else:
                    if current is not None:
                        found.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_batch(found)
        if current is not None:
            yield _digest_batch([(current, digest.hexdigest())])

    pieces = (
        ends.select("node", "conv_id")
        .repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(join_ids, "node binary, first_id long, ids string")
    )
    by_node = pieces.repartition("node").sortWithinPartitions("node", "first_id").select("node", "ids")
    return by_node.mapInArrow(hash_pieces, "node binary, ends_sha256 string")


def _digest_batch(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, digests = [node for node, _ in found], [digest for _, digest in found]
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"]
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text`` and is ordered by ``turn`` with nulls first, equal
    turns by role and text. ``conversations`` lists the ``conv_id`` of every conversation, so that
    one without turns counts at the root. Null roles and texts are empty, rows without a
    ``conv_id`` are left out, repeated rows are turns of their own, other columns are ignored.
    Without conversations the result is empty.

    - ``conv_id``: the smallest conversation that begins so, and ``depth``, its number of turns;
      together they name the node, as ``parent_conv_id`` and ``depth - 1`` name its parent
    - ``n_convs``: conversations that begin so; ``n_children``: different next turns
    - ``n_leaves``: nodes without children in the subtree
    - ``saved_tokens``: words of the subtree's turns that are repeats of a shared beginning
    - ``ends_sha256``: digest of the conversations that end here, see :func:`ends_digests`
    """
    tables = WorkTables(turns.sparkSession, "prefix-trie")
    beginnings = numbered_beginnings(turns, tables)
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    everyone = everyone.unionByName(beginnings.select("conv_id")).distinct()
    smallest, members = F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    root = everyone.agg(smallest, members).where("n_convs > 0").select(
        F.lit(_ROOT).alias("node"),
        F.lit(None).cast("binary").alias("above"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"),
        "conv_id",
        "n_convs",
    )
    grown = beginnings.groupBy("node", "above", "depth", "words").agg(smallest, members)
    # Written once, so that every later step sees the same ids.
    nodes = tables.write(root.unionByName(grown).withColumn("id", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(
        F.col("node").alias("above"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    placed = nodes.join(parents, "above", "left").join(children, "node", "left")
    placed = tables.write(placed.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "placed")

    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    leaf = (F.col("n_children") == 0).cast("long").alias("n_leaves")
    totals = subtree_totals(placed.select("id", "parent", leaf, saved), ["n_leaves", "saved_tokens"])

    last = beginnings.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = everyone.join(last, "conv_id", "left").withColumn("node", F.coalesce("node", F.lit(_ROOT)))
    return (
        placed.join(totals, "id")
        .join(ends_digests(ends), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
