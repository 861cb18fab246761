"""Shared lines against a brute-force count. All texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from reviewlens.llm.line_dedup import drop_shared_lines

SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(docs: list[tuple[int | None, str | None]], least: int) -> list[tuple]:
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[ascii_lower(line.strip(SPACES))].add(doc_id)
    shared = {key for key, ids in holders.items() if key and len(ids) >= least}
    found = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if ascii_lower(line.strip(SPACES)) not in shared]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


@pytest.mark.parametrize("least", [2, 3])
def test_equals_brute_force(spark, least):
    menu = "Home | About"
    docs = [
        (1, f"{menu}\nfirst text\n\n"),
        (2, f"  {menu.upper()}\t\nsecond text\r\n\r\n\x0b"),
        (3, f"third\n{menu}\n{menu}\n{menu}"),
        (4, menu),
        (5, "only here\nonly here\nonly here"),
        (6, None),
        (7, ""),
        (8, "É\né\n Home | About"),
        (8, "another text of the same id\nÉ"),
        (9, "É \nsecond text"),
        (None, "é\nfirst text"),
        (None, "é\nfirst text"),
        (10, "\n".join([menu, *(f"line {i}" for i in range(5000)), menu])),
        (11, "a\n" * 4000),
        (12, "a"),
    ]
    found = drop_shared_lines(spark.createDataFrame([(*doc, "kept", 7) for doc in docs], "doc_id long, text string, position string, n_lines int"), least)
    assert found.columns == ["doc_id", "position", "text", "n_lines", "n_dropped"]
    rows = sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()), key=str)
    assert rows == sorted(brute_force(docs, least), key=str)


def test_short_lines_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(i, "ab\nlonger") for i in range(3)], "doc_id long, text string")
    assert {r.text for r in drop_shared_lines(docs, 3, least_chars=3).collect()} == {"ab"}
    assert drop_shared_lines(docs.limit(0)).count() == 0
