"""Byte-level BPE encoding and decoding of whole documents.

Merging works on a rank queue: every merge rank has a bucket of positions in
the linked list of current tokens, and a two-level bitmap says which buckets
hold anything. The next merge is the lowest set bit, so a pre-token of n bytes
costs O(n log n) at worst, where rescanning all pairs after each merge costs
O(n^2). Entries whose pair has changed since they were queued are skipped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.rows import read_rows, write_rows
from reviewlens.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pre-tokens whose ids a worker remembers, and the longest one it remembers.
CACHED_PIECES = 400_000
CACHED_LENGTH = 48
#: Characters of text that are encoded together.
TOGETHER = 4_000_000

_WORD_SHIFT = 8
_BITS = [1 << i for i in range(1 << _WORD_SHIFT)]


def rank_file(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks, which are also the token ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """Which pairs of tokens join into which token, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs, self.merged = np.append(table[:, 0], np.iinfo(np.int64).max), np.append(table[:, 1], -1)
        self.barrier = max(ranks.values(), default=-1) + 1
        self.byte_ids = np.array([ranks.get(bytes([b]), self.barrier) for b in range(256)], np.int64)
        # A token inside a lower-ranked one can lead to that one before the next pair of its own rank is due.
        self.singly = {
            ranks[token[i:j]]
            for token, rank in ranks.items()
            for i in range(len(token) - 1)
            for j in range(i + 2, len(token) + 1)
            if ranks.get(token[i:j], -1) > rank
        }

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or -1 where the pair is no merge."""
        keys = left << 32 | right
        at = self.pairs.searchsorted(keys)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)


class RankQueue:
    """Positions by merge rank; the lowest rank in use is found through a two-level bitmap."""

    def __init__(self, size: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((size >> _WORD_SHIFT) + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Queue each position under its rank; -1 is no rank."""
        known = ranks >= 0
        ranks, positions = ranks[known], positions[known]
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        cuts = [*(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        start = 0
        for end in cuts:
            rank = int(ranks[start])
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[start:end]]
                word = rank >> _WORD_SHIFT
                self.words[word] |= _BITS[rank & 255]
                self.summary |= 1 << word
            else:
                bucket.append(positions[start:end])
            start = end

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and its positions, ascending."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = (word << _WORD_SHIFT) + (bits & -bits).bit_length() - 1
        self.words[word] = bits & bits - 1
        if not self.words[word]:
            self.summary &= self.summary - 1
        bucket = self.buckets.pop(rank)
        positions = np.sort(np.concatenate(bucket))
        return rank, positions[np.append(True, positions[1:] != positions[:-1])]


def merge(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Packed ids of each pre-token: always join its lowest-ranked pair, leftmost first.

    Pre-tokens do not touch each other, so one queue serves them all and joins
    every pair of the lowest rank at once. A barrier keeps neighbours apart.
    """
    if not pieces:
        return []
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    sizes = np.array([len(piece) + 1 for piece in pieces], np.int64)
    ends = np.cumsum(sizes) - 1
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    token = merges.byte_ids[data]
    token[ends] = merges.barrier
    token = np.append(token, merges.barrier)  # also stands before the first position, as -1
    n = len(data)
    after = np.arange(1, n + 2, dtype=np.int32)
    after[-1] = n
    before = np.arange(-1, n, dtype=np.int32)
    queued = np.append(merges.ranks_of(token[:-1], token[1:]), -1)
    alive = np.ones(n, bool)
    queue = RankQueue(merges.barrier)
    queue.push(queued[:-1], np.arange(n, dtype=np.int32))
    while queue.summary:
        rank, at = queue.pop()
        at = at[queued[at] == rank]
        if not len(at):
            continue
        if rank in merges.singly:
            first = np.diff(piece[at], prepend=-1) > 0
            later = at[~first]
            if len(later):
                queue.push(np.full(len(later), rank), later)
            at = at[first]
        middle = after[at]
        touching = middle[:-1] == at[1:]
        if touching.any():  # in a run of equal tokens every second pair is used up by the one before it
            index = np.arange(len(at))
            run_start = np.maximum.accumulate(np.where(np.append(False, touching), 0, index))
            keep = (index - run_start) % 2 == 0
            at, middle = at[keep], middle[keep]
        end = after[middle]
        token[at] = rank
        after[at] = end
        before[end] = at
        queued[middle] = -1
        alive[middle] = False
        changed = np.concatenate((at, before[at]))
        ranks = merges.ranks_of(token[changed], token[after[changed]])
        queued[changed] = ranks
        queue.push(ranks, changed)
    ids = token[:n][alive].astype("<u4")
    stops = np.cumsum(alive)[ends].tolist()
    packed, start = [], 0
    raw = ids.tobytes()
    for stop in stops:
        packed.append(raw[4 * start : 4 * (stop - 1)])
        start = stop
    return packed


class Encoder(dict):
    """Encodes texts to packed little-endian 32-bit ids; remembers the ids of short pre-tokens."""

    def __init__(self, merges: Merges, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.merges = merges
        self.split = regex.compile(pattern).findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        split = [self.split(text) for text in texts]
        if len(self) > CACHED_PIECES:
            self.clear()
        new = list(set().union(*split).difference(self))
        encoded = [piece.encode("utf-8") for piece in new]
        self.update(zip(new, merge(encoded, self.merges), strict=True))
        texts_ids = [b"".join([self[piece] for piece in pieces]) for pieces in split]
        for piece in new:
            if len(piece) > CACHED_LENGTH:
                del self[piece]
        return texts_ids


def encode_rows(rows: Iterable[tuple[object, str | None]], encoder: Encoder) -> Iterator[tuple[object, bytes]]:
    """Keys with the ids of their texts; texts are encoded together until they reach ``TOGETHER`` characters."""
    keys: list[object] = []
    texts: list[str] = []
    size = 0
    for key, text in rows:
        keys.append(key)
        texts.append(text or "")
        size += len(texts[-1]) + 1
        if size >= TOGETHER:
            yield from zip(keys, encoder.encode(texts), strict=True)
            keys, texts, size = [], [], 0
    if keys:
        yield from zip(keys, encoder.encode(texts), strict=True)


def vocabulary(ranks: dict[bytes, int]) -> list[bytes]:
    """Token bytes by id; ids that the vocabulary leaves free are empty."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``token_ids`` of every row: the ids of its whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens (empty, not null). Other columns are
    ignored, and repeated rows are encoded each time. The vocabulary is read
    once where the job is started and sent to the executors.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(ranks_path)))
    fields = [(key, _arrow_type(docs, key)), ("token_ids", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_rows(encode_rows(read_rows(batches), Encoder(merges.value, pattern)), fields)

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids binary")


def decode(encoded: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """The rows of ``encode`` with ``text_bytes``, the UTF-8 bytes that their ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    fields = [(key, _arrow_type(encoded, key)), ("token_ids", pa.binary()), ("text_bytes", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks.value)
        rows = ((k, ids, b"".join([tokens[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])) for k, ids in read_rows(batches))
        return write_rows(rows, fields)

    return encoded.select(key, "token_ids").mapInArrow(
        run, f"`{key}` {encoded.schema[key].dataType.simpleString()}, token_ids binary, text_bytes binary"
    )


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document its token count, the digest of its ids and the digest of the text decoded from them."""
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document of the ``documents`` table."""
    return token_digests(read_table(spark, data_dir, "documents"), rank_file())
