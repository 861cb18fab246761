"""Runs of repeated wording: stretches of a text that say the same words over and over.

A run is a longest possible stretch of words in which words a fixed number
apart are equal. It has at least three periods and 24 words here, so it
contains an aligned block, a power of two in length, that occurs again one
period later, within the block's length or the one after it. For every block
the search therefore asks only for occurrences in that neighbouring window:
the block's occurrences are an interval of the suffix array, and a wavelet
tree over the array gives the first one at or after any position.

Occurrences that overlap by half a block or more form a progression, because
the block then repeats itself. A progression is crossed in one step: the run
is as long as the distance between the ends of the two repeating stretches.
Every distance found is a candidate period, and comparing the text with itself
at that distance gives the exact run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.rows import read_rows, write_rows

LEAST_PERIODS = 3
LEAST_WORDS = 24
#: Shortest block, as the exponent of two; runs of at least 24 words contain one with its next occurrence.
FIRST_LEVEL = 3
#: Texts are searched together up to this many words; a longer text is searched on its own.
GROUP_WORDS = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Repeats:
    """Which parts of a sequence of whole numbers are equal, for parts of any length.

    ``ranks[k]`` orders all positions by the 2**k numbers that start there;
    equal parts have the same rank, the place of the first of them in ``order``.
    """

    def __init__(self, numbers: np.ndarray):
        self.size = len(numbers)
        self.ranks: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []  # for a rank, the place after the last equal part
        keys, width = numbers.astype(np.int64), 1
        while True:
            self.order = keys.argsort(kind="stable")
            found = keys[self.order]
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            sizes = np.diff(np.append(starts, self.size))
            rank = np.full(self.size + 1, -1, np.int32)
            rank[self.order] = np.repeat(starts, sizes)
            end = np.zeros(self.size, np.int32)
            end[starts] = starts + sizes
            self.ranks.append(rank)
            self.ends.append(end)
            if len(starts) == self.size:
                return
            following = np.zeros(self.size, np.int64)
            following[: max(0, self.size - width)] = rank[width:-1] + 1
            keys = rank[:-1] * np.int64(self.size + 1) + following
            width *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from ``a`` on equal those from ``b`` on (a < b)."""
        start = a
        for level in reversed(range(len(self.ranks))):
            rank = self.ranks[level]
            step = (rank[a] == rank[b]) * (1 << level)
            a, b = a + step, b + step
        return a - start

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers before ``a`` equal those before ``b`` (a < b)."""
        start = a
        for level in reversed(range(len(self.ranks))):
            rank, width = self.ranks[level], 1 << level
            step = ((a >= width) & (rank[np.maximum(a - width, 0)] == rank[np.maximum(b - width, 0)])) * width
            a, b = a - step, b - step
        return start - a


class WaveletTree:
    """Finds the smallest value from a bound on in any interval of an array that holds 0 to n - 1 once each."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.zeros = []
        self.bits = max(1, (self.size - 1).bit_length())
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~one)).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each interval [low, high) its smallest value that is at least ``bound``, or n."""
        smaller = np.zeros(len(low), np.int64)
        a, b, capped = low, high, np.minimum(bound, self.size - 1)
        for level, zeros in enumerate(self.zeros):
            one = capped >> (self.bits - 1 - level) & 1 == 1
            zeros_a, zeros_b = zeros[a], zeros[b]
            smaller += np.where(one, zeros_b - zeros_a, 0)
            a = np.where(one, zeros[-1] + a - zeros_a, zeros_a)
            b = np.where(one, zeros[-1] + b - zeros_b, zeros_b)
        none = (smaller >= high - low) | (bound >= self.size)
        a, b, place, value = low, high, np.where(none, 0, smaller), np.zeros(len(low), np.int64)
        for level, zeros in enumerate(self.zeros):
            zeros_a, zeros_b = zeros[a], zeros[b]
            one = place >= zeros_b - zeros_a
            place = np.where(one, place - (zeros_b - zeros_a), place)
            value += one.astype(np.int64) << (self.bits - 1 - level)
            a = np.where(one, zeros[-1] + a - zeros_a, zeros_a)
            b = np.where(one, zeros[-1] + b - zeros_b, zeros_b)
        return np.where(none, self.size, value)


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in ``numbers``, by start, then period."""
    if len(numbers) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    text = Repeats(numbers)
    tree = WaveletTree(text.order)
    places, periods = [], []
    for level in range(FIRST_LEVEL, len(text.ranks)):
        width = 1 << level
        block = np.arange(0, text.size - width + 1, width)
        low = text.ranks[level][block]
        high = text.ends[level][low]
        at = block + (1 if level == FIRST_LEVEL else width)  # the first level covers all shorter periods too
        left = np.flatnonzero(high - low > 1)
        while len(left):
            block, low, high, at = block[left], low[left], high[left], at[left]
            found = tree.successor(low, high, at)
            left = found < np.minimum(block + 2 * width, text.size)
            block, low, high, found = block[left], low[left], high[left], found[left]
            places.append(block)
            periods.append(found - block)
            gap = tree.successor(low, high, found + 1) - found
            repeating = gap <= width // 2
            at = found + 1
            own, other, gap = block[repeating], found[repeating], gap[repeating]
            own_end, other_end = (start + gap + text.ahead(start, start + gap) for start in (own, other))
            places.append(own)
            periods.append(other_end - own_end)
            at[repeating] = other_end - width + 1
            left = np.arange(len(block))
    if not places:
        return np.zeros((0, 3), np.int64)
    pairs = np.stack([np.concatenate(places), np.concatenate(periods)], axis=1)
    place, period = np.unique(pairs[pairs[:, 1] > 0], axis=0).T
    start = place - text.back(place, place + period)
    length = place + period + text.ahead(place, place + period) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort([period, length, start])  # a multiple of a run's period gives the same stretch
    runs = np.stack([start, length, period], axis=1)[order]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _may_repeat(numbers: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text whether it says any 16 words twice, as every text with a run does."""
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * _MIX
    width = 1
    while width < LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS:
        mixed = (mixed[:-width] ^ mixed[:-width] >> np.uint64(31)) * _MIX + mixed[width:]
        width *= 2
        if not len(mixed):
            return np.zeros(texts, bool)
    inside = owner[: len(mixed)] == owner[width - 1 :]
    keys = owner[: len(mixed)][inside].astype(np.uint64) << np.uint64(44) | (mixed[inside] * _MIX) >> np.uint64(20)
    keys.sort()
    twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)
    return np.bincount(twice.astype(np.int64), minlength=texts) > 0


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    numbering: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    numbers = np.fromiter((numbering[word] for words in texts for word in words), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    chosen = np.flatnonzero(_may_repeat(numbers, owner, len(texts)))
    if not len(chosen):
        return runs
    # One sequence of all chosen texts; a number of its own ends each text, so no run crosses over.
    ends = np.cumsum(sizes)
    parts = [part for i, text in enumerate(chosen) for part in (numbers[ends[text] - sizes[text] : ends[text]], [len(numbering) + i])]
    starts = np.append(0, np.cumsum(sizes[chosen] + 1))
    found = find_runs(np.concatenate(parts))
    bounds = np.searchsorted(found[:, 0], starts)
    for i, text in enumerate(chosen):
        runs[text] = found[bounds[i] : bounds[i + 1]] - [starts[i], 0, 0]
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the ``runs`` of each text (start word, length, period) and ``collapsed``, the text with one period of each.

    Words are what white space separates. A text that is null or has no words
    has no runs and collapses to an empty one. Repeated rows are treated alike;
    other columns are ignored. A task holds one group of texts at a time, about
    100 bytes for each word of it.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    fields = [("doc_id", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        group: list[tuple[int, list[bytes]]] = []
        held = 0
        for doc_id, text in rows:
            words = (text or "").encode("utf-8").split()
            if group and held + len(words) >= GROUP_WORDS:
                yield from finish(group)
                group, held = [], 0
            group.append((doc_id, words))
            held += len(words) + 1
        yield from finish(group)

    def finish(group: list[tuple[int, list[bytes]]]) -> Iterator[tuple]:
        for (doc_id, words), runs in zip(group, runs_of_texts([words for _, words in group]), strict=True):
            listed = [dict(zip(("start", "length", "period"), values, strict=True)) for values in runs.tolist()]
            yield doc_id, listed, collapse(words, runs).decode("utf-8")

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        lambda batches: write_rows(search(read_rows(batches)), fields),
        "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """For each text the number of runs, the run with the most periods, and digests of all runs and of the collapsed text."""
    more = "r.length * best.period > best.length * r.period"
    strongest = f"reduce(runs, runs[0], (best, r) -> if({more}, r, best))"
    listed = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
    return (
        collapse_runs(docs)
        .select("*", F.expr(f"if(size(runs) > 0, {strongest}, null)").alias("strongest"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "strongest.start",
            "strongest.length",
            "strongest.period",
            F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
            F.sha2(F.expr(listed), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
