"""Find stretches where a text repeats itself with a fixed period, and collapse them.

A run is a stretch of consecutive words that repeats with a smallest period, is long enough
and cannot be extended. Each text is searched by its own suffixes: the intervals of the LCP array,
merged from the deepest up, hold where equal word sequences occur. Two occurrences that go on
differently and follow different words are a maximal pair, and a pair whose distance is short
for its common length spans exactly one run. Nothing has to be extended or compared again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A run has at least this many words and repeats its period at least this often.
MIN_WORDS, MIN_REPEATS = 6, 4
# An interval whose suffixes follow several different words, and the word before a text's first.
_SEVERAL, _NO_WORD = -2, -1
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def shortest_match(min_words: int, min_repeats: int) -> int:
    """The fewest words that two occurrences must share to span a run of any period."""
    return min(max(min_words, min_repeats * p) - p for p in range(1, min_words + 1))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order and each suffix's rank, by doubling the sorted length."""
    count, width = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (count + 1)
        key[: count - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(count, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        width *= 2
        if rank[order[-1]] == count - 1 or width >= count:
            return order, rank


def common_lengths(words: list[int], order: list[int], rank: list[int]) -> np.ndarray:
    """How many words each suffix in order shares with the one before it; 0 for the first."""
    count, shared = len(words), 0
    lengths = np.zeros(count, np.int64)
    for at in range(count):
        if not (place := rank[at]):
            shared = 0
            continue
        other = order[place - 1]
        end = count - max(at, other)
        while shared < end and words[at + shared] == words[other + shared]:
            shared += 1
        lengths[place] = shared
        if shared:
            shared -= 1
    return lengths


def near_suffixes(order: np.ndarray, lengths: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """Places in ``order`` whose suffix has an equal start close enough to be part of a run.

    Suffixes that share ``shortest`` words form a group. One whose nearest neighbour in its group
    is farther away than its longest match allows is in no pair that spans a run.
    """
    group = np.cumsum(lengths < shortest)
    by_position = np.lexsort((order, group))
    gap = np.where(np.diff(group[by_position]) == 0, np.diff(order[by_position]), len(order))
    nearest = np.empty(len(order), np.int64)
    nearest[by_position] = np.minimum(np.append(gap, len(order)), np.insert(gap, 0, len(order)))
    longest = np.maximum(lengths, np.append(lengths[1:], 0))
    return np.flatnonzero(nearest * (repeats - 1) <= longest)


def find_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, smallest period)`` of every run of ``words``, by start, then period.

    ``min_repeats`` is 2 or more. Overlapping runs are all returned.
    """
    shortest = shortest_match(min_words, min_repeats)
    # Without a repeated sequence of the shortest length there is no run; most texts end here.
    sequences = max(len(words) - shortest + 1, 0)
    if len(set(zip(*(islice(words, k, None) for k in range(shortest)), strict=False))) == sequences:
        return []
    numbers: dict = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    order, rank = suffix_order(np.array(ids, np.int64))
    lengths = common_lengths(ids, order.tolist(), rank.tolist())
    near = near_suffixes(order, lengths, shortest, min_repeats)
    if len(near) < 2:
        return []
    # Two suffixes share as many words as the least similar neighbours between them.
    shared = np.minimum.reduceat(lengths[: near[-1] + 1], near[:-1] + 1)
    return _spanned_runs(ids, order[near].tolist(), shared.tolist(), shortest, min_words, min_repeats)


def _spanned_runs(
    ids: list[int], suffixes: list[int], shared: list[int], shortest: int, min_words: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Merge the intervals of equal starts from the deepest up and collect the runs they span.

    An interval is the sorted list of its positions with the word they all follow, its class.
    Two intervals of one class hold no maximal pair. Otherwise each position of the smaller one
    is paired with its nearest neighbours in the larger: the occurrences that span a run with its
    smallest period have no third one between them.
    """
    periods: dict[tuple[int, int], int] = {}

    def merge(left: tuple[list[int], int], right: tuple[list[int], int], depth: int) -> tuple[list[int], int]:
        (few, few_class), (many, many_class) = sorted((left, right), key=lambda interval: len(interval[0]))
        if depth >= shortest and (few_class != many_class or few_class == _SEVERAL):
            for at in few:
                place = bisect_left(many, at)
                for other in many[max(place - 1, 0) : place + 1]:
                    start, period = min(at, other), abs(at - other)
                    length = period + depth
                    if length < max(min_words, min_repeats * period):
                        continue
                    before = ids[start - 1] if start else _NO_WORD
                    if before != ids[start + period - 1]:
                        periods[start, length] = min(period, periods.get((start, length), period))
        if len(few) * 16 < len(many):
            for at in few:
                insort(many, at)
        else:
            many += few
            many.sort()
        return many, few_class if few_class == many_class else _SEVERAL

    def interval(at: int) -> tuple[list[int], int]:
        return [at], ids[at - 1] if at else _NO_WORD

    open_intervals, depths = [interval(suffixes[0])], []
    for at, depth in zip(suffixes[1:], shared, strict=True):
        while depths and depths[-1] >= depth:
            right = open_intervals.pop()
            open_intervals.append(merge(open_intervals.pop(), right, depths.pop()))
        if depth < shortest:
            # Nothing found so far shares enough words with what follows.
            open_intervals, depths = [interval(at)], []
        else:
            open_intervals.append(interval(at))
            depths.append(depth)
    while depths:
        right = open_intervals.pop()
        open_intervals.append(merge(open_intervals.pop(), right, depths.pop()))
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run contains after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of every row of ``docs``.

    Words are the stretches between ASCII white space. ``runs`` lists ``start`` (word number from
    0), ``length`` and ``period`` by start, then period. In ``collapsed``, each run keeps its first
    period only and words are joined by one space. A null text counts as empty, has no runs and
    collapses to an empty text; rows with a null or repeated ``doc_id`` are kept, and other
    columns are not read. Each text is worked on by itself, so nothing is shuffled.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                counts, found, kept = [], [], []
                for text in part.column(1).cast(pa.large_string()).cast(pa.large_binary()):
                    words = (text.as_py() or b"").split()
                    runs = find_runs(words, min_words, min_repeats)
                    counts.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                    kept.append(b" ".join(collapse(words, runs)))
                texts = pa.array(kept, pa.large_binary()).cast(pa.large_string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(found, _RUNS), texts],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {doc_id}, n_words long, runs {runs}, collapsed string"
    )
