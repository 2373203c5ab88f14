"""Hashed word-shingle sets, computed a block of texts at a time straight from Arrow buffers.

Words are the runs between ASCII white space, with A-Z lower-cased. A shingle is ``width``
consecutive words; a text with fewer words has one shingle, the whole sequence, and a text
without words has none. Every shingle is represented by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; one longer text is still hashed whole.
BLOCK_BYTES = 1_000_000
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    """A value from 1 on per byte: 0 for white space, equal for both cases of a letter."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[list(WHITE_SPACE)] = 0
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), WHITE_SPACE)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# A random factor per place in a word; later places have theirs computed when they are met.
_FACTORS = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(_BASE))


def _factors(places: np.ndarray) -> np.ndarray:
    """The factor of each place, counted from 0."""
    if not len(places) or int(places.max()) < len(_FACTORS):
        return _FACTORS[places]
    return mix((places.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts; also return where each text's words begin.

    A hash sums the bytes' values, each times the random factor of its place. Two different
    words collide with a probability below 2**-55, whatever their length.
    """
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    # Bytes before the first word are white space, which adds nothing.
    data = data[starts[0] :]
    places = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(starts, append=starts[0] + len(data)))
    return mix(np.add.reduceat(_VALUES[data] * _factors(places), starts - starts[0])), bounds


def _block_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, bounds = _word_hashes(data, offsets)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = (rolled + words[k : k + len(rolled)]) * np.uint64(_BASE)
    rolled = mix(rolled)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= width:
            yield np.unique(rolled[first : last - width + 1])
        elif last == first:
            yield np.empty(0, np.uint64)
        else:
            whole = np.array([last - first], np.uint64)
            for at in range(first, last):
                whole = mix(whole ^ words[at : at + 1]) * np.uint64(3)
            yield mix(whole)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few sets are in memory at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingle hashes; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        block = offsets[first : last + 1]
        yield from _block_sets(data[block[0] : block[-1]], block - block[0], width)
        first = last
