"""Token ids of a corpus as compact binary blocks with Elias-Fano document boundaries.

Documents are range-partitioned and sorted by ``doc_id``. Each task concatenates the ids of its
documents into blocks; a block holds the ids (two bytes each where the vocabulary allows), the
document ends and the document ids, both Elias-Fano coded. Blocks are rows of a Parquet table,
so Spark's commit protocol keeps exactly one copy of each when tasks are repeated.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import default_tokenizer_path
from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.token_ids import encoder_at
from tillroll.session import work_dir

# A block is closed once it holds so many ids; one longer document makes one longer block.
BLOCK_TOKENS = 2_000_000
_HEAD = struct.Struct("<4sBqQ")
_MAGIC = b"TIDS"
_BLOCK_SCHEMA = "part int, block int, start long, n_tokens long, data binary"


def pack_block(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One block from ascending document ids (nulls first) and the ids of each document."""
    nameless = doc_ids.count(None)
    named = np.array(doc_ids[nameless:], np.int64)
    first = int(named[0]) if len(named) else 0
    joined = np.concatenate(ids)
    width = 2 if not len(joined) or joined.max() < 2**16 else 4
    ends = EliasFano.encode(np.cumsum([len(x) for x in ids]))
    keys = EliasFano.encode(named - first)
    head = _HEAD.pack(_MAGIC, width, first, nameless)
    return head + ends.to_bytes() + keys.to_bytes() + joined.astype(f"<u{width}").tobytes()


class Block:
    """Read access to one block: document ids, boundaries, and the ids of any document."""

    def __init__(self, data: bytes):
        magic, width, self.first_doc, self.nameless = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token-id block")
        at = _HEAD.size
        self.ends, size = EliasFano.from_bytes(data[at:])
        at += size
        self.keys, size = EliasFano.from_bytes(data[at:])
        self.ids = np.frombuffer(data, f"<u{width}", offset=at + size)

    def __len__(self) -> int:
        return self.ends.count

    def doc_ids(self) -> pa.Array:
        named = self.keys.values().astype(np.int64) + self.first_doc
        return pa.concat_arrays([pa.nulls(self.nameless, pa.int64()), pa.array(named)])

    def bounds(self) -> np.ndarray:
        """Offsets of all documents, and the end of the last."""
        return np.concatenate([[0], self.ends.values().astype(np.int64)])

    def document(self, index: int) -> np.ndarray:
        """Ids of the document at ``index``, found by selection."""
        first = self.ends.select(index - 1) if index else 0
        return self.ids[first : self.ends.select(index)]


def write_token_store(
    docs: DataFrame, path: str, end_id: int = 0, tokenizer_path: str | None = None
) -> None:
    """Write the blocks of all documents to ``path``, in ascending ``doc_id`` order.

    Every text is encoded whole and followed by ``end_id``; a null or empty text is that id
    alone. Rows without ``doc_id`` come first. Repeated rows are kept side by side. Columns other than ``doc_id`` and ``text`` are
    ignored. An empty input writes an empty table.
    """
    tokenizer_path = tokenizer_path or default_tokenizer_path()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_at(tokenizer_path), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        block, start, size, keys, ids = 0, 0, 0, [], []

        def close() -> pa.RecordBatch:
            row = {"part": part, "block": block, "start": start, "n_tokens": size}
            columns = [pa.array([v], pa.int32()) for v in (part, block)]
            columns += [pa.array([v], pa.int64()) for v in (start, size)]
            columns.append(pa.array([pack_block(keys, ids)], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, [*row, "data"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                keys.append(doc_id)
                ids.append(np.frombuffer(encoder.encode(text.as_py()) + end, "<u4"))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield close()
                    block, start, size, keys, ids = block + 1, start + size, 0, [], []
        if keys:
            yield close()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(build, _BLOCK_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it in the whole store; the checksum is over
    the ids as little-endian unsigned 32-bit integers. Only one total per written partition
    passes through the driver.
    """
    blocks = spark.read.parquet(path)
    totals = sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    bases, base = {}, 0
    for part, size in totals:
        bases[part], base = base, base + size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, data in zip(*(batch[c] for c in batch.schema.names), strict=True):
                block = Block(data.as_py())
                bounds = block.bounds()
                ids = block.ids.astype("<u4")
                checks = [
                    zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)
                ]
                columns = [
                    block.doc_ids(),
                    bounds[:-1] + start.as_py() + bases[part.as_py()],
                    np.diff(bounds),
                    np.array(checks, np.int64),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.select("part", "start", "data").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_token_ids(docs: DataFrame, end_id: int = 0) -> DataFrame:
    """Write the token store of ``docs`` under the session's shared folder and read it back."""
    path = f"{work_dir(docs.sparkSession)}/token-store-{uuid.uuid4().hex}"
    write_token_store(docs, path, end_id)
    return read_token_store(docs.sparkSession, path)
