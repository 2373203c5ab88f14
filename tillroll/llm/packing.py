"""Pack documents into training sequences with balanced attention cost and no padding.

A sequence's cost grows with its tokens and with the square of each piece in it (attention
stays within a piece). Every task packs its own documents a group at a time: pieces are assigned in
descending length, each to the cheapest sequence that still has room, and cut where that
room ends. The sequences of a group hold its tokens exactly: as many full ones as fit, and
the rest in sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import default_tokenizer_path
from tillroll.llm.token_ids import REMEMBERED, encoder_at

SEQUENCE_TOKENS = 2048
# A group is packed once it holds so many tokens, whatever the size of the corpus.
GROUP_TOKENS = 4_000_000
# Cost of a piece of n tokens: n * TOKEN_COST + n * n * ATTENTION_COST.
TOKEN_COST, ATTENTION_COST = 1.0, 1 / 2048
_FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def piece_cost(length: int) -> float:
    """Estimated training cost of one piece: linear layers plus attention."""
    return length * TOKEN_COST + length * length * ATTENTION_COST


def sequence_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths that hold ``tokens`` exactly: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << k for k in range(rest.bit_length())[::-1] if rest >> k & 1]


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    Documents go in descending length, ties in their given order. Stretches of ``capacity``
    tokens fill a sequence alone; what is left goes to the cheapest sequence with room.
    """
    sizes = sequence_lengths(sum(lengths), capacity)
    order = sorted(range(len(lengths)), key=lambda d: (-lengths[d], d))
    pieces, sequence, rests = [], 0, []
    for document in order:
        whole = lengths[document] // capacity
        for k in range(whole):
            pieces.append((document, k * capacity, capacity, sequence, 0))
            sequence += 1
        if rest := lengths[document] - whole * capacity:
            rests.append((-rest, document, whole * capacity))
    open_sequences = [(0.0, -size, at, 0) for at, size in enumerate(sizes[sequence:], sequence)]
    heapify(open_sequences)
    for rest, document, start in sorted(rests):
        rest = -rest
        while rest:
            cost, size, at, filled = open_sequences[0]
            taken = min(rest, -size - filled)
            pieces.append((document, start, taken, at, filled))
            start, rest, filled = start + taken, rest - taken, filled + taken
            if filled == -size:
                heappop(open_sequences)
            else:
                heapreplace(open_sequences, (cost + piece_cost(taken), size, at, filled))
    return pieces


def pack_documents(
    docs: DataFrame,
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Pack every document of ``docs``; one row per piece.

    A document is the ids of its whole text followed by ``end_id``; a null or empty text is
    that id alone. Columns: ``doc_id``; ``start`` and ``length`` of the piece in its document;
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers; ``doc_tokens`` of the
    document; ``sequence_id``; and ``offset`` in the sequence, without gaps from 0. Repeated
    rows are packed as often as they occur; other columns are ignored. No shuffle. ``remembered``
    bounds the stretches of text that each worker keeps encoded, 200 bytes each.
    """
    tokenizer_path = tokenizer_path or default_tokenizer_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_at(tokenizer_path, remembered), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        keys, ids, size = [], [], 0

        def close() -> pa.RecordBatch:
            rows = [
                (keys[d], start, n, zlib.crc32(ids[d][4 * start : 4 * (start + n)]),
                 len(ids[d]) // 4, first + sequence, offset)
                for d, start, n, sequence, offset in assign([len(x) // 4 for x in ids], capacity)
            ]
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _FIELDS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                keys.append(doc_id)
                ids.append(encoder.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= GROUP_TOKENS:
                    yield close()
                    first += size // capacity + capacity.bit_length()
                    keys, ids, size = [], [], 0
        if keys:
            yield close()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, ", ".join(f"{name} long" for name in _FIELDS)
    )
