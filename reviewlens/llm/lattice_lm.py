"""Language-model scores of documents from a lattice of subwords.

The vocabulary of an existing subword tokenizer is taken as it is. The
probability of each piece is its share of the training text when that is cut
by the tokenizer. A word's probability is the sum over all ways to cut it into
pieces, found by a forward recursion in log space, and a document's is the
product over its words and its end. A word of the training text is also a piece
of its own: its count, less a discount, is one more path through its lattice,
and the discounts are what the paths over subwords share. Pieces never span
words, so every distinct word of the corpus is scored once, wherever it occurs.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.folds import fold
from reviewlens.llm.hash_rows import HashRows
from reviewlens.llm.rows import read_rows
from reviewlens.plans.workspace import fresh_folder
from reviewlens.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: Added to every piece's count, so that unused pieces keep a small probability.
PIECE_PRIOR = 0.1
#: Taken off every training word's count in favour of subword paths.
DISCOUNT = 0.6
#: A word with at least this share of all words is looked up in place; there can be no more than 1 / share such words.
FREQUENT_SHARE = 1 / 100_000
#: Words that a task counts before it passes the counts on, and rows that it passes on together.
TOGETHER = 2_000_000
ROWS_TOGETHER = 200_000
#: Longest word that is scored together with others.
SHORT_WORD = 48
_BASE = np.uint64(0x100000001B3)


def piece_file(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def _hashes(points: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of each row, starting with the empty one."""
    hashes = np.zeros((points.shape[0], points.shape[1] + 1), np.uint64)
    for i in range(points.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * _BASE + points[:, i] + np.uint64(1)
    return hashes


def _points(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


@dataclass
class PieceModel:
    """Natural-log probabilities of pieces, of one byte of a character outside the vocabulary, and of the end of a text."""

    scores: dict[str, float]
    byte: float
    end: float

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=1)
        pieces = list(self.scores)
        lengths = np.array([len(piece) for piece in pieces], int)
        keys = _hashes(_points(pieces, self.longest))[np.arange(len(pieces)), lengths] if pieces else np.zeros(0, np.uint64)
        self.rows = HashRows(keys)
        self.values = np.append(np.array([self.scores[piece] for piece in pieces], float), -np.inf)

    def word(self, word: str) -> float:
        """Log-probability of one word over all its segmentations."""
        text = WORD_START + word
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = [
                forward[start] + self.scores[piece]
                for start in range(max(0, end - self.longest), end)
                if (piece := text[start:end]) in self.scores
            ]
            if text[end - 1] not in self.scores:
                paths.append(forward[end - 1] + self.byte * len(text[end - 1].encode("utf-8")))
            top = max(paths)
            forward.append(top + log(sum([exp(path - top) for path in paths])))
        return forward[-1]

    def words(self, words: list[str]) -> np.ndarray:
        """The same for many words; short ones go through the recursion side by side."""
        result = np.zeros(len(words))
        lengths = np.array([len(word) for word in words], int)
        for low in range(0, SHORT_WORD, 8):
            at = np.flatnonzero((lengths > low) & (lengths <= low + 8))
            if len(at):
                result[at] = self._together([WORD_START + words[i] for i in at], lengths[at] + 1)
        for i in np.flatnonzero(lengths > SHORT_WORD):
            result[i] = self.word(words[i])
        return result

    def _together(self, texts: list[str], lengths: np.ndarray) -> np.ndarray:
        width = int(lengths.max())
        points = _points(texts, width)
        hashes = _hashes(points)
        size = 1 + (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)
        forward = np.full((len(texts), width + 1), -np.inf)
        forward[:, 0] = 0.0
        for end in range(1, width + 1):
            power = np.uint64(1)
            for length in range(1, min(end, self.longest) + 1):
                power = power * _BASE
                score = self.values[self.rows.find(hashes[:, end] - hashes[:, end - length] * power)]
                if length == 1:
                    score = np.where(np.isinf(score), self.byte * size[:, end - 1], score)
                forward[:, end] = np.logaddexp(forward[:, end], forward[:, end - length] + score)
        return forward[np.arange(len(texts)), lengths]


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8 with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """Words of texts (held_out, text) with their count in training (c) and in all (n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = (Counter(), Counter()), 0
        for held_out, text in read_rows(batches):
            words = split_words(text)
            counts[held_out].update(words)
            size += len(words)
            if size >= TOGETHER:
                yield from tables(counts)
                counts, size = (Counter(), Counter()), 0
        yield from tables(counts)

    def tables(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for held_out, found in enumerate(counts):
            words, n = pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())
            yield pa.RecordBatch.from_arrays([words, pa.array([0] * len(n), pa.int64()) if held_out else n, n], ["word", "c", "n"])

    return texts.mapInArrow(count, "word string, c bigint, n bigint").groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n"))


def count_pieces(words: DataFrame, vocabulary: bytes) -> dict[int, int]:
    """How often the tokenizer uses each piece in words (word, c), by piece id; as many rows as the vocabulary has come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        totals = np.zeros(tokenizer.get_piece_size())
        for batch in batches:
            ids = tokenizer.encode(batch.column(0).to_pylist(), num_threads=1)
            weights = np.repeat(batch.column(1).to_numpy(), [len(word) for word in ids])
            totals += np.bincount(np.fromiter((i for word in ids for i in word), int, len(weights)), weights, len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].astype(np.int64))], ["piece", "n"])

    rows = words.mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    return {row.piece: row.n for row in rows}


def fit(words: DataFrame, texts: int, vocabulary: bytes) -> PieceModel:
    """Piece probabilities from the training words (word, c) of ``texts`` texts."""
    counts = count_pieces(words, vocabulary)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    pieces = {i: tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()) if not tokenizer.is_control(i) and not tokenizer.is_unknown(i)}
    total = log(sum(counts.get(i, 0) for i in pieces) + texts + PIECE_PRIOR * (len(pieces) + 1))
    spelled = [i for i in pieces if tokenizer.is_byte(i)]
    byte = log(sum(counts.get(i, 0) for i in spelled) + PIECE_PRIOR * max(1, len(spelled))) - log(max(1, len(spelled))) - total
    scores = {piece: log(counts.get(i, 0) + PIECE_PRIOR) - total for i, piece in pieces.items() if not tokenizer.is_byte(i)}
    return PieceModel(scores, byte, log(texts + PIECE_PRIOR) - total)


def _sum_frequent(batches: Iterator[pa.RecordBatch], frequent: dict[bytes, tuple], end: tuple) -> Iterator[pa.RecordBatch]:
    """A row for each word that is not ``frequent``, and one per text with the sums of its other words and its end.

    The row of sums has a name in place of the word that no word can have.
    """
    names = ["doc_id", "held_out", "word", "tokens", "known_sum", "base_sum", "score_sum"]
    types = [pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    columns: list[list] = [[] for _ in names]

    def table() -> pa.RecordBatch:
        arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, names)

    for doc_id, held_out, text in read_rows(batches):
        words = split_words(text)
        rare = [word for word in words if word not in frequent]
        known, base, score = (sum(values) for values in zip(end, *[frequent[word] for word in words if word in frequent], strict=True))
        n, nothing = len(rare), [None] * len(rare)
        row = ([doc_id] * n, [held_out] * n, rare, [1] * n, nothing, nothing, nothing)
        sums = (doc_id, held_out, b"\n%d" % (doc_id or 0), len(words) - n + 1, known, base, score)
        for column, values, value in zip(columns, row, sums, strict=True):
            column.extend(values)
            column.append(value)
        if len(columns[0]) >= ROWS_TOGETHER:
            yield table()
            columns = [[] for _ in names]
    yield table()


def score_documents(docs: DataFrame, held_out: Column, vocabulary_path: str) -> DataFrame:
    """Score every row's whole text with models of the rows that are not ``held_out``.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (a smoothed word-count model)
    and score (the subword model), both log10 probabilities of the text. A
    null or empty text has only its end. Rows that share a doc_id are scored
    as one text with several ends. Other columns are ignored.

    Word counts cover all rows. They go to the shared folder, as two tables
    with a row for each distinct word. Frequent words are looked up by
    in the tasks, as their share of the text bounds their number; the others by a join.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), "text")
    counted = fresh_folder(spark, "word-counts")
    count_words(texts.select("held_out", "text")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    totals = counts.agg(F.sum("c"), F.sum("n"), F.count(F.when(F.col("c") > 0, 1))).first()
    train_words, all_words, distinct = (value or 0 for value in totals)
    train_texts = texts.where("not held_out").count()
    with open(vocabulary_path, "rb") as file:
        model = fit(counts.where("c > 0").select("word", "c"), train_texts, file.read())
    shared = spark.sparkContext.broadcast((model.scores, model.byte, model.end))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(*shared.value)
        for batch in batches:
            scores = pieces.words(batch.column(0).to_pylist()) / log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], ["word", "c", "n", "score"])

    scored = fresh_folder(spark, "word-scores")
    counts.mapInArrow(score_words, "word string, c bigint, n bigint, score double").write.parquet(scored)
    tokens = train_words + train_texts
    kinds = distinct + (train_texts > 0)
    base = F.log10((F.col("c") + 0.1) / F.lit(tokens + 0.1 * (kinds + 1)))
    subwords = DISCOUNT * distinct / tokens if distinct else 1.0
    whole = F.log10((F.col("c") - DISCOUNT) / F.lit(max(1, tokens)) + subwords * F.pow(F.lit(10.0), "score"))
    score = F.when(F.col("c") > 0, whole).otherwise(F.col("score") + log10(subwords)).alias("score")
    values = spark.read.parquet(scored).select("word", "n", (F.col("c") > 0).cast("long").alias("known"), base.alias("base"), score)
    often = F.col("n") >= all_words * FREQUENT_SHARE
    end = (
        int(train_texts > 0),
        log10((train_texts + 0.1) / (tokens + 0.1 * (kinds + 1))),
        log10(train_texts / tokens) if train_texts else model.end / log(10),
    )
    frequent = values.where(often).select("word", "known", "base", "score").collect()
    looked_up = spark.sparkContext.broadcast({row.word.encode("utf-8"): tuple(row[1:]) for row in frequent})
    parts = texts.mapInArrow(
        lambda batches: _sum_frequent(batches, looked_up.value, end),
        "doc_id bigint, held_out boolean, word string, tokens bigint, known_sum bigint, base_sum double, score_sum double",
    )
    return (
        parts.join(values.where(~often).drop("n"), "word", "left")
        .groupBy("doc_id", "held_out")
        .agg(F.sum("tokens").alias("tokens"), *[F.sum(F.coalesce(name, f"{name}_sum")).alias(name) for name in ("known", "base", "score")])
        .select(
            "doc_id",
            "held_out",
            F.col("tokens").alias("n_tokens"),
            F.col("known").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.col("base").alias("base_score"),
            "score",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; one fold in ten is held out from training."""
    return score_documents(read_table(spark, data_dir, "documents"), fold(10) == 0, piece_file())
