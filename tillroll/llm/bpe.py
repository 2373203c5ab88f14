"""Byte-level BPE: encode with a heap of merge ranks over a linked symbol list, and decode.

A tokenizer file in the ``tokenizers`` JSON format supplies the vocabulary, the ranked merges
and the added tokens. A text is cut into pieces (contractions, words, numbers, symbols, white
space) that merge independently, so each distinct stretch of text is merged once per worker
and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The published split pattern of this family of vocabularies.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Stretches of text that a worker remembers, some 200 to 350 bytes each.
MEMORY_ENTRIES = 600_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class StretchMemory(dict):
    """Remember what ``make`` returns for each stretch of text, within a bounded size.

    When half the entries are used, they become the older half; what is still asked for
    moves back, and the rest is forgotten at the next change.
    """

    def __init__(self, make: Callable, entries: int | None = None):
        super().__init__()
        self.make, self.older, self.entries = make, {}, entries or MEMORY_ENTRIES

    def age(self) -> None:
        """Let the entries become the older half once they fill their own."""
        if len(self) >= self.entries // 2:
            self.older = dict(self)
            self.clear()

    def learn(self, stretches: list[str], make_all: Callable) -> None:
        """Remember what ``make_all`` yields for those of ``stretches`` not known yet."""
        self.age()
        new = [s for s in set(stretches) if s not in self and s not in self.older]
        self.update(make_all(new))

    def __missing__(self, stretch: str):
        self.age()
        value = self.older.get(stretch)
        if value is None:
            value = self.make(stretch)
        self[stretch] = value
        return value


# Text splits safely before any run of white space: no piece has white space after other text.
# The separators U+001C to U+001F are white space to Python but symbols to the split pattern.
_STRETCHES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_SPACE_RUN = re.compile(r"\s\s")


def stretches(text: str) -> list[str]:
    """Cut a text into stretches whose tokens do not depend on their neighbours."""
    return _STRETCHES.findall(text)


class StretchTable:
    """What ``make`` returns for every stretch of a text, remembered by stretch.

    ``make_all``, if given, makes many words that follow a space at once: it takes them without
    the space and yields pairs of word and value, for as many of them as it can.
    """

    def __init__(self, make: Callable, entries: int | None = None, make_all: Callable | None = None):
        self.words = StretchMemory(lambda rest: make(" " + rest), entries)
        self.after_space = self.words.__getitem__
        self.plain = StretchMemory(make, entries).__getitem__
        self.make_all = make_all

    def of(self, text: str) -> list:
        """One value per stretch; a text with only single spaces inside splits fastest."""
        if not text[:1].isspace() and not text[-1:].isspace() and not _SPACE_RUN.search(text):
            first, *others = text.split(" ")
            if self.make_all:
                self.words.learn(others, self.make_all)
            return [self.plain(first), *map(self.after_space, others)] if text else []
        return list(map(self.plain, stretches(text)))


class BytePairTokenizer:
    """Encode and decode by the merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.alphabet = byte_alphabet()
        self.symbols = {byte: vocab[char] for char, byte in self.alphabet.items() if char in vocab}
        # Symbol pairs are packed into one integer; a merge is known by its rank.
        self.pair_of = [vocab[a] << 32 | vocab[b] for a, b in pairs]
        self.merged_of = [vocab[a + b] for a, b in pairs]
        self.rank_of = {pair: rank for rank, pair in enumerate(self.pair_of)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.bytes_of = {
            i: bytes(self.alphabet[c] for c in token)
            for token, i in vocab.items()
            if all(c in self.alphabet for c in token)
        } | {i: content.encode() for content, i in self.added.items()}
        self.pieces = regex.compile(PIECE_PATTERN)
        self.splitter = (
            regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
            if self.added
            else None
        )
        self.piece_ids = StretchMemory(self.merge)

    def merge(self, piece: str) -> tuple[int, ...]:
        """Merge one piece: lowest rank first, leftmost among equals.

        The heap holds rank and position packed into one integer. A merge changes the symbols
        around it, so an entry whose pair no longer stands at its position is stale: skip it.
        """
        ids = [self.symbols[b] for b in piece.encode()]
        size = len(ids)
        rank_of, pair_of = self.rank_of.get, self.pair_of
        heap = [
            rank << 32 | at
            for at in range(size - 1)
            if (rank := rank_of(ids[at] << 32 | ids[at + 1])) is not None
        ]
        heapify(heap)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        while heap:
            entry = heappop(heap)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            follower = after[at]
            if follower == size or ids[at] < 0 or ids[at] << 32 | ids[follower] != pair_of[rank]:
                continue
            ids[at] = merged = self.merged_of[rank]
            ids[follower] = -1
            after[at] = beyond = after[follower]
            if beyond < size:
                before[beyond] = at
                if (rank := rank_of(merged << 32 | ids[beyond])) is not None:
                    heappush(heap, rank << 32 | at)
            ahead = before[at]
            if ahead >= 0 and (rank := rank_of(ids[ahead] << 32 | merged)) is not None:
                heappush(heap, rank << 32 | ahead)
        return tuple([i for i in ids if i >= 0])

    def stretch_ids(self, stretch: str) -> list[int]:
        """Token ids of a stretch that holds no added token."""
        return [i for piece in self.pieces.findall(stretch) for i in self.piece_ids[piece]]

    def segments(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Split off added tokens: (text, None) or (added token, its id)."""
        parts = self.splitter.split(text) if self.splitter else [text]
        for part in parts:
            if part:
                yield part, self.added.get(part)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        ids: list[int] = []
        for part, added in self.segments(text):
            if added is None:
                for stretch in stretches(part):
                    ids.extend(self.stretch_ids(stretch))
            else:
                ids.append(added)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Concatenate the vocabulary's byte strings; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@cache
def tokenizer_at(path: str) -> BytePairTokenizer:
    """The tokenizer of a file, loaded once per worker."""
    return BytePairTokenizer(path)


def default_tokenizer_path() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Digests:
    """Digests of texts, from each stretch's ids as decimal text and its decoded bytes."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer_at(path)
        self.table = StretchTable(self.describe)

    def describe(self, stretch: str) -> tuple[str, bytes]:
        ids = self.tokenizer.stretch_ids(stretch)
        return ",".join(map(str, ids)), b"".join(map(self.tokenizer.bytes_of.__getitem__, ids))

    def of(self, text: str) -> tuple[int, str, str]:
        found: list[tuple[str, bytes]] = []
        for part, added in self.tokenizer.segments(text):
            found += self.table.of(part) if added is None else [(str(added), part.encode())]
        ids = ",".join([pair[0] for pair in found]).encode()
        decoded = b"".join([pair[1] for pair in found])
        return (
            ids.count(b",") + 1 if ids else 0,
            sha256(ids).hexdigest(),
            sha256(decoded.decode("utf-8", "replace").encode()).hexdigest(),
        )


@cache
def _digests_at(path: str) -> _Digests:
    return _Digests(path)


def round_trip_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every text; return the size and digests of both results.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256``. A null text counts as empty: 0 tokens and the digest of
    nothing. Repeated rows stay; other columns are ignored. No shuffle.
    """
    path = tokenizer_path or default_tokenizer_path()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _digests_at(path).of
        for batch in batches:
            rows = [of(text.as_py() or "") for text in batch["text"]]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.string()),
                    pa.array(columns[2], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text; a null text has no ids."""
    path = tokenizer_path or default_tokenizer_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(path)
        for batch in batches:
            ids = [tokenizer.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                ["doc_id", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``ids``; null or empty ids give an empty text."""
    path = tokenizer_path or default_tokenizer_path()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(path)
        for batch in batches:
            texts = [tokenizer.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
