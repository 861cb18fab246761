"""The tree of turns that conversations start with, as a cache of shared prefixes would hold it.

A node is a distinct sequence of first turns. The tree is found by peeling:
starting at the longest conversation, the conversations that end at a depth
join the nodes that are left from below, every node is recorded, loses its last
turn, and nodes that became equal are merged. Each task peels its share of the
conversations down to the root, however long they are, and one aggregation
merges the shares' nodes. So no depth needs a job of its own, and a turn that
very many conversations share leaves each task as one row.

Sums over subtrees need to know which nodes are the same in different shares.
Each node therefore belongs to its smallest member. A first peel finds these
owners; in the second one every conversation counts only what it owns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reviewlens.llm.rows import read_rows, write_rows
from reviewlens.plans.workspace import fresh_folder

KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)
#: Turns that a task peels at a time, unless one conversation has more.
PEELED_TURNS = 200_000
#: Conversation ids of one run of 2**16 are joined to text before they are hashed in order.
BLOCK_BITS = 16
UNOWNED = (1 << 31) - 1

_NODE = [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64())]
_COUNTS = ["n_convs", "n_ended", "n_children", "n_leaves", "saved_tokens"]
_NODE_SCHEMA = "node binary, parent binary, depth bigint, conv_id bigint, " + ", ".join(f"{name} bigint" for name in _COUNTS)


def peel(conversations: Iterable[tuple[int, bytes, np.ndarray, int, int]]) -> Iterator[tuple]:
    """Nodes of some conversations, deepest first, with the columns of ``_NODE`` and ``_COUNTS``.

    A conversation is its id, the keys of its nodes from depth 1 on, the
    characters of its turns, the depth from which it owns its nodes, and 1 if
    its last node is its own and has no children.
    """
    ending = defaultdict(list)
    for conv_id, path, sizes, owned_from, leaf in conversations:
        ending[len(sizes)].append((conv_id, owned_from, path, sizes, 1, 1, 0, leaf, 0))
    left: list[tuple] = []
    for depth in range(max(ending, default=-1), -1, -1):
        merged: dict[bytes, tuple] = {}
        for found in (*left, *ending.pop(depth, ())):
            path = found[2]
            node = path[(depth - 1) * KEY_BYTES : depth * KEY_BYTES] if depth else ROOT
            same = merged.get(node)
            if same is not None:  # the smaller conversation leads; counts add up
                found = min(found, same, key=itemgetter(0))[:4] + tuple(a + b for a, b in zip(found[4:], same[4:], strict=True))
            merged[node] = found
        left = []
        for node, (conv_id, owned_from, path, sizes, members, ended, children, leaves, saved) in merged.items():
            own = owned_from <= depth
            if depth:
                saved += (members - own) * int(sizes[depth - 1])
            parent = None if not depth else ROOT if depth == 1 else path[(depth - 2) * KEY_BYTES : (depth - 1) * KEY_BYTES]
            yield node, parent, depth, conv_id, members, ended, children, leaves, saved
            left.append((conv_id, owned_from, path, sizes, members, 0, int(own), leaves, saved))


def _peel_shares(rows: Iterator[tuple]) -> Iterator[tuple]:
    share, turns = [], 0
    for conv_id, path, sizes, owned_from, leaf in rows:
        share.append((conv_id, path, np.frombuffer(sizes, np.int32), owned_from, leaf))
        turns += len(path) // KEY_BYTES + 1
        if turns >= PEELED_TURNS:
            yield from peel(share)
            share, turns = [], 0
    yield from peel(share)


def _nodes(paths: DataFrame) -> DataFrame:
    """The nodes of all conversations, merged from those of the tasks' shares."""
    fields = _NODE + [(name, pa.int64()) for name in _COUNTS]
    return (
        paths.select("conv_id", "path", "sizes", "owned_from", "leaf")
        .mapInArrow(lambda batches: write_rows(_peel_shares(read_rows(batches)), fields), _NODE_SCHEMA)
        .groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in _COUNTS))
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the keys of its nodes and its turns' sizes, as packed numbers."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), said.alias("said"), F.char_length(text).alias("size")
    )
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(listed, allowMissingColumns=True)

    def chain(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            key, keys, sizes = ROOT, bytearray(), []
            for _, said, size in own:
                if said is not None:
                    key = xxh3_128_digest(key + said.encode("ascii"))
                    keys += key
                    sizes.append(size)
            yield conv_id, bytes(keys), np.array(sizes, np.int32).tobytes(), key

    fields = [("conv_id", pa.int64()), ("path", pa.binary()), ("sizes", pa.binary()), ("last", pa.binary())]
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said")
        .select("conv_id", "said", "size")
        .mapInArrow(lambda batches: write_rows(chain(read_rows(batches)), fields), "conv_id bigint, path binary, sizes binary, last binary")
    )


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in blocks by many tasks; the one task that hashes a node
    reads the blocks in order and holds one at a time.
    """

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, blocks in groupby(rows, itemgetter(0)):
            state = hashlib.sha256(next(blocks)[1].encode("ascii"))
            for _, ids in blocks:
                state.update(b"," + ids.encode("ascii"))
            yield node, state.hexdigest()

    blocks = paths.groupBy("last", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return (
        blocks.repartition("last")
        .sortWithinPartitions("last", "block")
        .select("last", "ids")
        .mapInArrow(lambda batches: write_rows(digest(read_rows(batches)), [("last", pa.binary()), ("ends", pa.string())]), "last binary, ends string")
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root of depth 0 on.

    ``turns`` has conv_id, turn, role and text. A conversation's rows count in
    the order of ``turn``, null first; rows with equal ``turn`` are put in an
    order that depends only on what they say, and each is a turn of its own. A
    null role or text is an empty one, rows without a conv_id are left out, and
    other columns are ignored. ``conversations`` can list conv_ids that count
    even if they have no turns. Without any conversation there are no nodes.

    conv_id is the smallest conversation that starts with the node's turns, and
    names the node together with depth; parent_conv_id is the parent's conv_id.
    n_convs counts such conversations, n_children and n_leaves the nodes below.
    saved_tokens counts the characters that need no second reading if every node
    of the subtree is read once. ends_sha256 digests the conv_ids that end here.
    """
    spark = turns.sparkSession
    folder = fresh_folder(spark, "conversation-paths")
    _paths(turns, conversations).write.parquet(folder)
    paths = spark.read.parquet(folder)
    owners = (
        _nodes(paths.withColumns({"owned_from": F.lit(UNOWNED), "leaf": F.lit(0)}))
        .groupBy("conv_id")
        .agg(F.min("depth").cast("int").alias("owned_from"), F.max((F.col("n_ended") == F.col("n_convs")).cast("int")).alias("leaf"))
    )
    folder = fresh_folder(spark, "conversation-nodes")
    _nodes(paths.join(owners, "conv_id", "left").fillna({"owned_from": UNOWNED, "leaf": 0})).write.parquet(folder)
    nodes = spark.read.parquet(folder)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(_ends(paths).withColumnRenamed("last", "node"), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
