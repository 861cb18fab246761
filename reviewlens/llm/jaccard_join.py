"""Exact n-gram Jaccard join with PartEnum signatures.

Similar sets of about equal size differ in a bounded number of elements. The
elements are dealt to groups of three parts by hash, so many groups that some
group of two similar sets differs in one element at most, and then two of its
three parts are equal. Every pair of parts is a signature, and similar sets
share at least one. Sets that share a signature meet and are compared exactly:
first with one of them, the leader, and with all others only if that leaves
them apart. Near copies of one text share many signatures, each with other
members of their group. These are one meeting, named after the smallest shingles
that most sets with the signature have, so a set is in few meetings however
large its group is.

Texts with equal sets are one set throughout, so copies cost no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reviewlens.llm.id_filter import rows_with
from reviewlens.llm.rows import read_rows, write_rows
from reviewlens.operators.components import connected_components
from reviewlens.operators.skew import join_in_slices
from reviewlens.plans.workspace import fresh_folder, written
from reviewlens.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
#: Below this the parts of a set become too small to tell sets apart.
LEAST_PERCENT = 75
#: Smallest shingles of a set that name its meetings.
NAMING_SHINGLES = 4
#: Sizes in one band differ by at most this factor.
BAND = 1.4
#: Sets and shingles in one block; a task compares at most two blocks.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run. A-Z count as a-z."""
    found = (text or "").encode("utf-8").lower().split()
    runs = [xxh3_64_intdigest(b" ".join(found[i : i + words])) for i in range(max(len(found) - words + 1, min(1, len(found))))]
    return np.unique(np.array(runs, np.uint64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def most_differences(size: int, percent: int) -> int:
    """Elements in which two similar sets of at most ``size`` elements can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def bands(size: int, percent: int) -> Iterator[int]:
    """Upper sizes of the bands where a set of ``size`` elements can meet a similar set that is no smaller."""
    largest, upper = size * 100 // percent, 1
    while True:
        following = max(upper + 1, int(upper * BAND))
        if upper >= size:
            yield upper
            if upper >= largest:
                return
        upper = following


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signatures of one set; two different sets that are similar share one.

    Equal parts prove nothing if both are empty. Some groups are spare for
    that, and a set with more such groups than spare ones is dealt again.
    """
    found = []
    for upper in bands(len(shingles), percent):
        differences = most_differences(upper, percent)
        if not differences:
            continue
        groups = differences // 2 + 1
        smallest = upper / BAND * percent / 100
        spare = int(1.5 * groups * 3 * np.exp(-2 / 3 * smallest / groups))
        groups += spare
        deal = 0
        while True:
            tag = np.uint64(upper << 16 | deal)
            mixed = _mix(shingles + _mix(np.array([tag]))[0])
            part = ((mixed >> np.uint64(32)) * np.uint64(3 * groups) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(3 * groups, np.uint64)
            np.add.at(sums, part, _mix(mixed))
            sizes = np.bincount(part, minlength=3 * groups).reshape(-1, 3)
            filled = sizes + np.roll(sizes, 1, axis=1) > 0
            pairs = sums.reshape(-1, 3) + np.roll(sums.reshape(-1, 3), 1, axis=1)
            names = np.arange(3 * groups, dtype=np.uint64).reshape(-1, 3)
            found.append(_mix(pairs + _mix(names + (tag << np.uint64(32))))[filled])
            if (~filled.all(axis=1)).sum() <= spare:
                break
            deal += 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the number of the first set that it is connected with by exact similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = element.argsort(kind="stable")
    owner, element = owner[order], element[order]
    step = 2048
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        low, high = np.searchsorted(element, (start, start + step))
        held = np.zeros((len(sets), step), np.float32)
        held[owner[low:high], element[low:high] - start] = 1
        common += held @ held.T
    similar = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(similar, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(similar, first, len(sets)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _as_numbers(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The last column's bytes as lists of 64-bit integers."""
    *others, packed = batch.columns
    _, offsets, data = packed.buffers()
    ends = pa.array(np.frombuffer(offsets, np.int32, len(batch) + 1) // 8)
    values = pa.array(np.frombuffer(data or b"", np.int64, ends[-1].as_py()))
    return pa.RecordBatch.from_arrays([*others, pa.ListArray.from_arrays(ends, values)], batch.schema.names)


def _meetings(signed: DataFrame) -> DataFrame:
    """set_id and leader of the sets that share a signature, without the leaders themselves.

    ``signed`` has a row for each signature of a set, with the set's ``name``.
    All sets with a signature go to the meeting of their most frequent name,
    and a set of that name leads it.
    """
    same = Window.partitionBy("signature")
    lowest, highest = F.min("set_id").over(same), F.max("set_id").over(same)
    shared = signed.select("*", (lowest != highest).alias("shared")).where("shared")
    counted = shared.withColumn("n", F.count("*").over(Window.partitionBy("signature", "name")))
    meeting = F.max_by("name", F.struct("n", "name")).over(same).alias("meeting")
    met = written(counted.select("set_id", "name", meeting).distinct(), "shingle-meetings")
    leaders = met.where("name = meeting").groupBy("meeting").agg(F.min("set_id").alias("leader"))
    return join_in_slices(met, leaders, "meeting", "set_id").where("set_id != leader").select("set_id", "leader")


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two texts are linked if their sets of word n-grams have a Jaccard
    similarity of at least ``percent`` percent; component_id is the smallest
    doc_id that links lead to. A text that is null or has no words has no
    shingles and no links. Repeated rows are copies of each other; other
    columns are ignored.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"similarities below {LEAST_PERCENT} percent need other signatures")
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    fields = [("doc_id", pa.int64()), ("set_id", pa.int64()), ("n_shingles", pa.int64())]

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = shingle_set(text, words)
            yield doc_id, _set_id(shingles) if len(shingles) else None, len(shingles)

    described = fresh_folder(spark, "shingle-sets")
    docs.mapInArrow(
        lambda batches: write_rows(describe(read_rows(batches)), fields), "doc_id bigint, set_id bigint, n_shingles bigint"
    ).write.parquet(described)
    sets = spark.read.parquet(described)
    firsts = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.min("n_shingles").alias("size"))

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: set[int] = set()  # a copy met in the same task needs no signatures of its own
        for (text,) in rows:
            shingles = shingle_set(text, words)
            set_id = _set_id(shingles)
            if len(shingles) and set_id not in seen:
                seen.add(set_id)
                yield set_id, _set_id(shingles[:NAMING_SHINGLES]), signatures(shingles, percent).tobytes()

    packed = [("set_id", pa.int64()), ("name", pa.int64()), ("signatures", pa.binary())]
    signed = (
        docs.select("text")
        .mapInArrow(
            lambda batches: map(_as_numbers, write_rows(sign(read_rows(batches)), packed)),
            "set_id bigint, name bigint, signatures array<bigint>",
        )
        .select("set_id", "name", F.explode("signatures").alias("signature"))
    )
    links = _verify(docs, _meetings(signed), firsts, words, percent)
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    named = firsts.join(groups, "set_id")
    names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    grouped = named.join(names, "component").select("set_id", "component_id")
    components = firsts.join(grouped, "set_id", "left").select("set_id", F.coalesce("component_id", "first_doc").alias("component_id"))
    return sets.join(components, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _verify(docs: DataFrame, meetings: DataFrame, firsts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever is similar among the sets that meet at a leader.

    A large group is dealt to blocks, and the leader goes to each of them. That
    alone connects near copies of one text, so their cost grows with their
    number. Only strangers, sets that a block does not connect with the leader,
    are then compared with the other blocks. The texts themselves travel to the
    blocks: their shingles would take several times the space.
    """
    members = meetings.unionByName(meetings.select(F.col("leader").alias("set_id"), "leader").distinct())
    members = written(members.join(firsts, "set_id"), "sets-that-meet")

    def compare(group: pa.Table) -> pa.Table:
        leader, sets = group["leader"][0].as_py(), {}
        for set_id, text in zip(group["set_id"], group["text"], strict=True):
            if set_id.as_py() not in sets:
                shingles = shingle_set(text.as_py(), words)
                if _set_id(shingles) == set_id.as_py():  # another text may have the same doc_id
                    sets[set_id.as_py()] = shingles
        ids = np.array(list(sets), np.int64)
        first = linked(list(sets.values()), percent)
        joined = first != np.arange(len(ids))
        has_others = leader in ids and group["blocks"][0].as_py() > 1
        strangers = ids[first != first[np.argmax(ids == leader)]] if has_others else ids[:0]
        a, b = np.concatenate((ids[joined], strangers)), pa.array(ids[first[joined]])
        return pa.table({"a": a, "b": pa.concat_arrays([b, pa.nulls(len(strangers), b.type)]), "leader": np.full(len(a), leader)})

    def compared(sets: DataFrame) -> DataFrame:
        """Links within each leader, block and part of ``sets``; strangers have a null as b."""
        wanted = written(sets.drop("size").withColumnRenamed("first_doc", "doc_id"), "sets-to-compare")
        grouped = rows_with(docs, wanted).groupBy("leader", "block", "part")
        return written(grouped.applyInArrow(compare, "a bigint, b bigint, leader bigint"), "set-links")

    def dealt(sets: DataFrame, number: str) -> DataFrame:
        """Leaders of ``sets`` and the number of blocks that their sets need."""
        needed = F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
        return sets.groupBy("leader").agg(F.ceil(needed).cast("int").alias(number))

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    in_blocks = written(join_in_slices(members, dealt(members, "blocks"), "leader", "set_id"), "sets-in-blocks")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    at_home = in_blocks.where("set_id != leader").withColumn("block", own)
    links = compared(at_home.unionByName(in_blocks.where("set_id = leader").withColumn("block", each("blocks"))).withColumn("part", F.lit(0)))
    strangers = links.where("b is null").select(F.col("a").alias("set_id"), "leader")
    links = links.where("b is not null").select("a", "b")
    if strangers.isEmpty():
        return links
    strangers = written(in_blocks.join(strangers, ["set_id", "leader"]), "strangers")
    parts = dealt(strangers, "parts")
    part = F.pmod(F.xxhash64("set_id", F.lit("part")), F.col("parts")).cast("int")
    visiting = join_in_slices(strangers, parts, "leader", "set_id").withColumn("part", part)
    visited = join_in_slices(at_home, parts, "leader", "set_id").withColumn("part", each("parts"))
    rest = compared(visiting.withColumn("block", each("blocks")).unionByName(visited).drop("parts").distinct())
    return links.unionByName(rest.where("b is not null").select("a", "b"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical texts in the ``documents`` table."""
    return similar_groups(read_table(spark, data_dir, "documents"))
