"""Near-duplicate documents by an exact set-similarity join on word shingles.

Texts with equal shingle sets form one node. Nodes that may be similar share a signature of
their prefix, the first tokens in an order of rare, frequent and uncounted shingles: a rare or uncounted one is
a signature by itself, frequent ones count in pairs within a few classes, for which the prefix is extended. So
many shingles are counted that only short sets need uncounted ones. Nodes
that share signatures meet at the smallest of them. There a size and parity filter drops most,
and exact overlaps decide about the rest. Large meetings are dealt out in pairs of blocks, and
each reports only as many links as connect its nodes, never all pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shingles import mix, shingle_sets, small_batches
from tillroll.session import work_dir

# Shingles in more than so many texts are frequent. Where those are more than the table that every
# task holds has room for, the number of texts is raised until they fit.
FREQUENT_FROM, FREQUENT_ROOM = 16, 200_000
# Frequent shingles are paired only within one of so many classes; large sets have one for so many tokens.
CLASSES, CLASS_TOKENS = 8, 64
# Nodes that are compared in one task, per block.
BLOCK_NODES = 768
# A table of up to so many ids (8 MB) may be broadcast after it has been counted.
BROADCAST_ROWS = 1_000_000
# Tokens that a task sums at once, and cells of the matrices that it multiplies.
COUNTED_TOKENS, MATRIX_CELLS = 1_000_000, 4_000_000


def largest_difference(size: int, percent: int) -> int:
    """Tokens that a set of ``size`` may lack in a set at least ``percent`` similar to it."""
    return size - -(-size * percent // 100)


def counted_share(percent: int) -> float:
    """Share of the hash range in which frequencies are counted: what prefixes need, and half more."""
    return min(1.0, 1.5 * (100 - percent) / 100 + 0.03)


def last_counted(percent: int) -> np.uint64:
    """Frequencies are counted for the tokens below this one."""
    return np.uint64(min(2**64 - 1, int(counted_share(percent) * (2**64 - 1))))


def class_counts(size: int, percent: int) -> set[int]:
    """Numbers of classes for a set of ``size``: any similar set has one of them in common with it.

    The number doubles with the size of the smaller set, so that pairs grow in proportion to it.
    """
    least = max(1, size - largest_difference(size, percent))
    return {max(CLASSES, (1 << k) // CLASS_TOKENS) for k in range(least.bit_length() - 1, size.bit_length())}


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set; any set at least ``percent`` similar shares one of them.

    In the prefix, a rare token counts 1 and a frequent one 1 from the second of its class on.
    The prefix ends once the count exceeds the tokens that a similar set may lack, so at least
    one rare token or two of one class are shared. Small sets use all tokens singly instead,
    and sets about as large as the largest small one do both.
    """
    size = len(tokens)
    spare = largest_difference(size, percent)
    place = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
    common = frequent[place] == tokens if len(frequent) else np.zeros(size, bool)
    small = -(-(CLASSES + 1) * 10_000 // percent**2) + 1
    found = []
    rank = common.astype(np.int8)
    rank[np.searchsorted(tokens, last_counted(percent)) :] = 2
    order = np.argsort(rank, kind="stable")
    if size <= small:
        found.append(tokens[order[: spare + 1]])
    for classes in class_counts(size, percent) if size * 100 >= small * percent else ():
        ordered, rare = tokens[order], rank[order] != 1
        kind = (ordered >> np.uint64(7)).astype(np.int64) % classes
        counts, paired = np.ones(size, bool), np.flatnonzero(~rare)
        counts[paired[np.unique(kind[paired], return_index=True)[1]]] = False
        end = int(np.searchsorted(np.cumsum(counts), spare + 1)) + 1
        ordered, rare, kind = ordered[:end], rare[:end], kind[:end]
        found.append(ordered[rare])
        for one in np.unique(kind[~rare]):
            members = np.sort(ordered[~rare & (kind == one)])
            left, right = np.triu_indices(len(members), 1)
            found.append(mix(members[left] * np.uint64(3) + mix(members[right])))
    return np.unique(np.concatenate(found))


def parity(tokens: np.ndarray) -> bytes:
    """One bit per token bucket: whether its number of tokens is odd. Buckets: a power of two, at
    least 64 and the set's size. Where two parities differ, so do the sets."""
    width = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens >> np.uint64(13)).astype(np.int64) & (width - 1), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def possible_partners(sizes: np.ndarray, parities: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to another one here, by size and parity alone."""
    possible = np.zeros(len(sizes), bool)
    by_width: dict[int, list[int]] = {}
    for at, bits in enumerate(parities):
        by_width.setdefault(len(bits), []).append(at)
    for width, rows in by_width.items():
        own = np.frombuffer(b"".join(parities[r] for r in rows), "<u8").reshape(len(rows), -1)
        rows = np.array(rows)
        groups = [(rows, own)]
        if wider := by_width.get(2 * width):
            other = np.frombuffer(b"".join(parities[r] for r in wider), "<u8").reshape(len(wider), -1)
            half = other.shape[1] // 2
            groups.append((np.array(wider), other[:, :half] ^ other[:, half:]))
        for others, matrix in groups:
            for at, row in enumerate(rows):
                differ = np.bitwise_count(matrix ^ own[at]).sum(axis=1, dtype=np.int64)
                both = sizes[others] + sizes[row]
                # Jaccard j of sizes a, b allows at most (a + b)(1 - j) / (1 + j) differences.
                fits = differ * (100 + percent) <= both * (100 - percent)
                fits &= others != row
                if fits.any():
                    possible[row] = True
                    possible[others[fits]] = True
    return possible


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs of at least ``percent`` similarity would."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    step = max(64, MATRIX_CELLS // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [first, first + step])
        part = np.zeros((len(sets), min(step, int(column[-1]) + 1 - first)), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        overlap += part @ part.T
    common = np.rint(overlap).astype(np.int64)
    linked = common * 100 >= (sizes[:, None] + sizes - common) * percent
    waiting, links = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], front = False, [root]
        while front:
            node = front.pop()
            reached = np.flatnonzero(linked[node] & waiting)
            waiting[reached] = False
            links.extend((root, int(r)) for r in reached)
            front.extend(reached.tolist())
    return links


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first ``keys`` columns, of batches sorted by them."""
    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for first, end in zip([0, *changes], [*changes, batch.num_rows], strict=True):
            key = tuple(c[first] for c in columns)
            if key != last and open_rows:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            last = key
            open_rows.append(batch.slice(first, end - first))
    if open_rows:
        yield pa.Table.from_batches(open_rows)


class _Join:
    """The steps of one join; every intermediate table is written to the shared folder."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.spark: SparkSession = docs.sparkSession
        self.docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        self.width, self.percent = width, percent
        self.folder = f"{work_dir(self.spark)}/near-duplicates-{uuid.uuid4().hex}"

    def stored(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def members(self) -> DataFrame:
        """``doc_id, size, node, parity`` of every document; the node is null for an empty set."""
        width = self.width

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                sets = list(shingle_sets(batch["text"], width))
                columns = [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([node_of(s) for s in sets], pa.int64()),
                    pa.array([parity(s) if len(s) else None for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "node", "parity"])

        return self.docs.mapInArrow(describe, "doc_id long, size long, node long, parity binary")

    def frequent(self) -> np.ndarray:
        """The frequent tokens, sorted. Every task sums its own counts before the shuffle.

        The threshold comes from a histogram whose steps are 12 % of the number of texts, so no
        task sorts or gathers all tokens.
        """
        width = self.width
        limit = last_counted(self.percent)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, size = [], 0

            def summed() -> pa.RecordBatch:
                tokens, texts = np.unique(np.concatenate(waiting), return_counts=True)
                return pa.RecordBatch.from_arrays(
                    [pa.array(tokens.view(np.int64)), pa.array(texts)], ["token", "texts"]
                )

            for batch in small_batches(batches):
                for tokens in shingle_sets(batch["text"], width):
                    waiting.append(tokens[: np.searchsorted(tokens, limit)])
                    size += len(waiting[-1])
                    if size > COUNTED_TOKENS:
                        yield summed()
                        waiting, size = [], 0
            if size:
                yield summed()

        counted = self.docs.select("text").mapInArrow(count, "token long, texts long")
        step = F.floor(F.log2("texts") * 6).cast("int")
        repeated = self.stored(
            counted.groupBy("token")
            .agg(F.sum("texts").alias("texts"))
            .where(F.col("texts") > FREQUENT_FROM)
            .select("token", step.alias("step")),
            "repeated",
        )
        lowest, room = None, FREQUENT_ROOM
        for row in repeated.groupBy("step").count().orderBy(F.desc("step")).collect():
            room -= row["count"]
            if room < 0:
                break
            lowest = row["step"]
        top = repeated.where(F.col("step") >= F.lit(lowest))
        tokens = top.select("token").toArrow()["token"].to_numpy()
        return np.sort(tokens.astype(np.int64).view(np.uint64))

    def meetings(self, frequent: np.ndarray) -> DataFrame:
        """``meeting, node``: nodes that share a signature meet at the smallest of them."""
        width, percent = self.width, self.percent
        known = self.spark.sparkContext.broadcast(frequent)

        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                sets = [s for s in shingle_sets(batch["text"], width) if len(s)]
                signed = [signatures(s, known.value, percent) for s in sets]
                if not signed:
                    continue
                nodes = np.repeat([node_of(s) for s in sets], [len(s) for s in signed])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signed).view(np.int64)), pa.array(nodes, pa.int64())],
                    ["signature", "node"],
                )

        signed = self.docs.where("doc_id is not null").select("text")
        signed = self.stored(signed.mapInArrow(sign, "signature long, node long"), "signatures")
        shared = (
            signed.groupBy("signature")
            .agg(F.min("node").alias("meeting"), F.max("node").alias("last"))
            .where("meeting < last")
            .select("signature", "meeting")
        )
        return signed.join(shared, "signature").select("meeting", "node").distinct()

    def dealt(self, meetings: DataFrame) -> DataFrame:
        """Add ``left, right``: a large meeting is dealt out as all pairs of its blocks."""
        large = (
            meetings.groupBy("meeting")
            .agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("blocks"))
            .where("blocks > 1")
        )
        block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
        others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != block)
        pairs = F.transform(
            others, lambda other: F.struct(F.least(block, other).alias("left"), F.greatest(block, other).alias("right"))
        )
        alone = F.array(F.struct(F.lit(0).alias("left"), F.lit(0).alias("right")))
        return meetings.join(large, "meeting", "left").select(
            "meeting", "node", F.inline(F.when(F.col("blocks") > 1, pairs).otherwise(alone))
        )

    def candidates(self, meetings: DataFrame, nodes: DataFrame) -> DataFrame:
        """Nodes that size and parity leave a possible partner in their part of a meeting."""
        percent = self.percent

        def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _groups(batches, 3):
                sizes = group["size"].to_numpy()
                possible = possible_partners(sizes, group["parity"].to_pylist(), percent)
                if possible.any():
                    kept = group.select(["meeting", "left", "right", "node"]).filter(pa.array(possible))
                    yield from kept.combine_chunks().to_batches()

        keys = ["meeting", "left", "right"]
        rows = self.dealt(meetings).join(nodes.select("node", "size", "parity"), "node")
        rows = rows.select(*keys, "node", "size", "parity").repartition(*keys).sortWithinPartitions(*keys)
        return rows.mapInArrow(prune, "meeting long, left int, right int, node long")

    def links(self, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
        """Links ``a, b`` that connect all similar candidates, from their exact overlaps."""
        width, percent = self.width, self.percent
        wanted = self.stored(
            candidates.select("node").distinct().join(nodes.select("node", "doc_id"), "node").select("doc_id"),
            "wanted",
        )
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                sets = list(shingle_sets(batch["text"], width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "tokens"],
                )

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _groups(batches, 3):
                names = group["node"].to_numpy()
                sets = [np.frombuffer(t.as_py(), np.uint64) for t in group["tokens"]]
                if found := spanning_links(sets, percent):
                    a, b = names[np.array(found).T]
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        texts = self.docs.join(wanted, "doc_id", "left_semi").select("text")
        sets = texts.mapInArrow(collect, "node long, tokens binary").dropDuplicates(["node"])
        keys = ["meeting", "left", "right"]
        rows = candidates.join(sets, "node").select(*keys, "node", "tokens")
        rows = rows.repartition(*keys).sortWithinPartitions(*keys)
        return rows.mapInArrow(compare, "a long, b long")


def node_of(tokens: np.ndarray) -> int | None:
    """A 64-bit name for a set of tokens; None for the empty set."""
    if not len(tokens):
        return None
    plain, mixed = (x.sum(dtype=np.uint64, keepdims=True) for x in (tokens, mix(tokens)))
    return int(mix(plain * np.uint64(31) + mixed).view(np.int64)[0])


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    One row per input row: ``doc_id``; ``n_shingles``, the number of distinct shingles of
    ``width`` words; and ``component_id``, the smallest ``doc_id`` reachable by links. Two texts link
    when their shingle sets' intersection is at least ``percent`` hundredths of the union. A null or
    wordless text has no shingles and no links. A row without ``doc_id`` takes no part in
    links and has a null component. Repeated rows are linked; other columns are ignored.
    """
    join = _Join(docs, width, percent)
    members = join.stored(join.members(), "members")
    nodes = join.stored(
        members.where("node is not null and doc_id is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("parity").alias("parity")),
        "nodes",
    )
    meetings = join.stored(join.meetings(join.frequent()), "meetings")
    candidates = join.stored(join.candidates(meetings, nodes), "candidates")
    links = join.links(candidates, nodes)
    reached = connected_components(links)
    named = nodes.select("node", "doc_id").join(reached, "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(smallest, "component").select("node", "component_id")
    known = nodes.select("node", "doc_id").join(linked, "node", "left")
    known = known.select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return members.join(known, "node", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def keep_one_of_each_component(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each component its smallest ``doc_id`` stays.

    All columns are kept. Rows without ``doc_id`` and texts without words stay.
    """
    spark = docs.sparkSession
    components = near_duplicate_components(docs, width, percent)
    path = f"{work_dir(spark)}/near-duplicate-ids-{uuid.uuid4().hex}"
    components.where("component_id < doc_id").select("doc_id").distinct().write.parquet(path)
    dropped = spark.read.parquet(path)
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, "doc_id", "left_anti")
