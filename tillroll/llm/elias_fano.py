"""Elias-Fano coding of non-decreasing integers, with constant-time-like selection."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# One position in so many is stored to start a selection from.
SAMPLE_EVERY = 256
_HEAD = struct.Struct("<QQBQ")


@dataclass
class EliasFano:
    """``count`` integers from 0 up: low bits packed, high bits as gaps in a bit string.

    It takes about 2 + log2(largest / count) bits per value, against 64 in a plain table.
    """

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-decreasing, non-negative integers; an empty array is allowed."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        largest = int(values[-1]) if count else 0
        width = max(0, (largest // max(count, 1)).bit_length() - 1)
        low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(
            count,
            width,
            np.packbits(low_bits.astype(np.uint8).ravel(), bitorder="little"),
            np.packbits(high, bitorder="little"),
            ones[::SAMPLE_EVERY].astype("<u4"),
        )

    def _low(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_width, last * self.low_width
        bits = np.unpackbits(self.low[begin // 8 : (end + 7) // 8], bitorder="little")
        bits = bits[begin % 8 : begin % 8 + end - begin].reshape(last - first, self.low_width)
        return (bits.astype(np.uint64) << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )

    def select(self, index: int) -> int:
        """The value at ``index``, read from the nearest sample on."""
        start = int(self.samples[index // SAMPLE_EVERY])
        missing = index % SAMPLE_EVERY
        byte, skip = start // 8, start % 8
        while True:
            bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
            found = np.flatnonzero(bits[skip:])
            if missing < len(found):
                position = byte * 8 + skip + int(found[missing])
                high = position - index
                return high << self.low_width | int(self._low(index, index + 1)[0])
            missing -= len(found)
            byte, skip = byte + 64, 0

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.uint64)
        return (high << np.uint64(self.low_width)) | self._low(0, self.count)

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.count, len(self.low), self.low_width, len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, int]:
        """Read one structure from the front of ``data``; also return its length."""
        count, low_size, width, high_size = _HEAD.unpack_from(data)
        at = _HEAD.size
        low = np.frombuffer(data, np.uint8, low_size, at)
        high = np.frombuffer(data, np.uint8, high_size, at + low_size)
        samples = -(-count // SAMPLE_EVERY)
        at += low_size + high_size
        return cls(count, width, low, high, np.frombuffer(data, "<u4", samples, at)), at + samples * 4
