"""Repeated wording against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from reviewlens.llm import periodic_runs
from reviewlens.llm.periodic_runs import find_runs, run_summary, runs_of_texts


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every period tried at every place; multiples of a run's period come later and give the same stretch."""
    stretches: dict[tuple[int, int], int] = {}
    n = len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(24, 3 * period):
                stretches.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in stretches.items())


def periodic_text(pick: random.Random) -> list[int]:
    """Words from few kinds, with repeated pieces that themselves hold repeated pieces."""
    words: list[int] = []
    while len(words) < pick.choice([30, 120, 400]):
        piece = [pick.randint(0, pick.choice([1, 3, 50])) for _ in range(pick.randint(1, 40))]
        if pick.random() < 0.5:
            inner = piece[: pick.randint(1, 4)] * pick.randint(1, 12)
            piece = inner + piece
        words += (piece * pick.randint(1, 8))[: pick.randint(1, 200)]
    return words


def test_runs_equal_brute_force():
    pick = random.Random(7)
    for _ in range(400):
        words = periodic_text(pick)
        assert [tuple(run) for run in find_runs(np.array(words)).tolist()] == brute_force(words)


def test_known_words():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (fibonacci[-1], "a" * 500, "ab" * 300, "a" * 23, "a" * 24, "aab" * 8, ("a" * 30 + "b") * 5, "a" * 7 + "b" * 40 + "a" * 7):
        numbers = np.frombuffer(text.encode(), np.uint8)
        assert [tuple(run) for run in find_runs(numbers).tolist()] == brute_force(list(text))


def test_texts_searched_together_keep_their_own_runs():
    pick = random.Random(8)
    texts = [[b"%d" % word for word in periodic_text(pick)] for _ in range(60)] + [[], [b"a"], [b"a"] * 30, [b"a"] * 30]
    for words, runs in zip(texts, runs_of_texts(texts), strict=True):
        assert [tuple(run) for run in runs.tolist()] == brute_force(words)


@pytest.mark.parametrize("group", [50, 1 << 18])
def test_summary(spark, monkeypatch, group):
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", group)
    texts = [None, "", " \n", "one two three", "say it again " * 9 + "end", "é x " * 24, "ha " * 40 + "ho " * 40 + "hi hi", "x y " * 20_000]
    texts += [texts[4]]
    docs = spark.createDataFrame([(i, text, "other") for i, text in enumerate(texts)], "doc_id long, text string, runs string").repartition(1)
    found = {row.doc_id: row for row in run_summary(docs.union(docs.where("doc_id = 4"))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_force(words) if len(words) < 1000 else [(0, 40_000, 2)]
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        row = found[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(w for j, w in enumerate(words) if j not in gone)).hexdigest()
    assert run_summary(docs.limit(0)).count() == 0
