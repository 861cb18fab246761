"""The tree of shared first turns against a brute-force version. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from reviewlens.llm import conversation_trie
from reviewlens.llm.conversation_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(o) == len(other) + 1 and o[: len(other)] == other for o in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.append((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.mark.parametrize("turns_at_once", [3, 200_000])
def test_equals_brute_force(spark, monkeypatch, turns_at_once):
    monkeypatch.setattr(conversation_trie, "PEELED_TURNS", turns_at_once)
    monkeypatch.setattr(conversation_trie, "BLOCK_BITS", 2)
    pick = random.Random(3)
    said = [("user", "hi"), ("user", "hé日"), ("bot", "hi"), ("bot", ""), ("", "userhi")]
    conversations = {i * 3: [pick.choice(said) for _ in range(pick.randint(1, 5))] for i in range(60)}
    conversations |= {i: [("user", "copy"), ("bot", "same")] for i in range(1000, 1040)}
    conversations |= {7: [("user", "long")] * 300, 8: [("user", "long")] * 299 + [("bot", "end")], -5: [("bot", "hi")]}
    data = [(c, turn, role, text, "n", "d") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    pick.shuffle(data)
    empty = [901, 902]
    listed = spark.createDataFrame([(c,) for c in (*conversations, *empty)], "conv_id long")
    found = prefix_nodes(spark.createDataFrame(data, SCHEMA).repartition(5), listed)
    assert rows(found) == brute_force(conversations | {c: [] for c in empty})


def test_odd_rows(spark):
    data = [
        (1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (1, 3, "bot", "x"),
        (2, 1, "", "first"), (2, 2, "user", ""), (2, 9, "user", ""), (2, 10, "bot", "x"),
        (None, 1, "user", "nobody's"),
    ]
    found = prefix_nodes(spark.createDataFrame([(*row, "n", "d") for row in data], SCHEMA))
    same = [("", "first"), ("user", ""), ("user", ""), ("bot", "x")]
    assert rows(found) == brute_force({1: same, 2: same})
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
