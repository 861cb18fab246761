"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes long. A byte
that followed a context in training costs its share of that context's counts;
any other byte costs an escape and is looked up after the next shorter
context, down to a flat code. The counts are frozen after training, so a
text's code length is the sum of its bytes' costs, and the language with the
shortest code wins. Trees are stored as one hash table from byte strings to a
row of costs, one for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.folds import fold, sample_per_class
from reviewlens.llm.hash_rows import HashRows
from reviewlens.llm.rows import keep_texts, read_rows, write_rows
from reviewlens.sources.tables import read_table

ORDER = 4
#: Most training documents of one language (on average; the sample is drawn by hash).
TRAINING_DOCS = 800
UNDETERMINED = "und"

_PAD = b"\n" * ORDER
_BLOCK = 1 << 19
_TOGETHER = 4 << 20


def _tag(order: int) -> np.uint64:
    return np.uint64(order + 1 << 56)


def _strings(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte after the padding: it and the ``order`` bytes before it, as one number."""
    packed = np.full(len(data) - ORDER, _tag(order), np.uint64)
    for back in range(order + 1):
        packed |= data[ORDER - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return packed


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(_PAD + text.lower().encode("utf-8"), np.uint8)


@dataclass
class LanguageModel:
    """Frozen context trees of all languages."""

    languages: list[str]
    rows: HashRows
    cost: np.ndarray  # bits of a string's last byte after the bytes before it, by row and language
    escape: np.ndarray  # bits of leaving the string as a context
    unseen: np.ndarray  # bits of a byte that no training text of the language has

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree takes for the whole text."""
        data = _bytes(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(data) - ORDER, _BLOCK):
            total += self._block(data[start : start + _BLOCK + ORDER])
        return total

    def identify(self, text: str | None) -> tuple[str, float, float | None]:
        """Language, score and bits per byte of a text."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        score = 1.0 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum()
        return self.languages[best], float(score), float(bits[best] / len(text.lower().encode("utf-8")))

    def _block(self, data: np.ndarray) -> np.ndarray:
        strings = _strings(data, ORDER)
        total = np.zeros(len(self.languages))
        for order in range(ORDER, -1, -1):
            rows = self.rows.find(strings)
            total += self.cost.take(rows[rows >= 0], axis=0).sum(axis=0, dtype=np.float64)
            strings = strings[rows < 0]
            if not len(strings):
                return total
            if order:
                context = self.rows.find((strings & _tag(order) - np.uint64(1)) >> np.uint64(8) | _tag(order - 1))
                total += self.escape.take(context[context >= 0], axis=0).sum(axis=0, dtype=np.float64)
                strings = strings & np.uint64((1 << 8 * order) - 1) | _tag(order - 1)
        return total + len(strings) * self.unseen


def build_model(languages: list[str], strings: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Turn counts of packed byte strings of every order into costs (escape method C: as likely as a context has different successors)."""
    keys, row = np.unique(strings, return_inverse=True)
    seen = np.zeros((len(keys), len(languages)))
    seen[row, language] = counts
    cost, escape = np.zeros(seen.shape, np.float32), np.zeros(seen.shape, np.float32)
    orders = (keys >> np.uint64(56)).astype(int) - 1
    unseen = np.full(len(languages), 8.0)
    for order in range(ORDER + 1):
        at = np.flatnonzero(orders == order)
        if not len(at):
            continue
        contexts, of = np.unique((keys[at] & _tag(order) - np.uint64(1)) >> np.uint64(8), return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, of, seen[at])
        np.add.at(kinds, of, seen[at] > 0)
        leave = np.log2((total + kinds) / np.maximum(kinds, 1), where=total > 0, out=np.zeros_like(total))
        if order:
            shorter = cost[np.searchsorted(keys, keys[at] & np.uint64((1 << 8 * order) - 1) | _tag(order - 1))]
            parents = contexts | _tag(order - 1)
            place = np.minimum(np.searchsorted(keys, parents), len(keys) - 1)
            known = keys[place] == parents
            escape[place[known]] = leave[known]
        else:
            unseen = unseen + leave[0]
            shorter = np.full((len(at), len(languages)), 8.0)
        direct = np.log2((total + kinds)[of] / np.maximum(seen[at], 1), where=seen[at] > 0, out=np.zeros_like(seen[at]))
        cost[at] = np.where(seen[at] > 0, direct, leave[of] + shorter)
    return LanguageModel(languages, HashRows(keys), cost, escape, unseen)


def fit(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Train on ``text`` and ``lang`` of ``labelled``; rows without either play no part.

    Byte strings are counted where the documents are. Only the counts of the
    bounded sample come to the driver.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    sample = sample_per_class(known, "lang", "text", docs_per_language).select("lang", "text")

    schema = pa.schema([("lang", pa.string()), ("string", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[np.ndarray]] = {}
        size = 0
        for lang, text in read_rows(batches):
            data = _bytes(text)
            pending.setdefault(lang, []).append(data)
            size += len(data)
            if size >= _TOGETHER:
                yield from tables(pending)
                pending, size = {}, 0
        yield from tables(pending)

    def tables(pending: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in pending.items():
            for order in range(ORDER + 1):
                strings, n = np.unique(np.concatenate([_strings(data, order) for data in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(strings.astype(np.int64)), pa.array(n)], schema=schema)

    counts = (
        sample.mapInArrow(count, "lang string, string bigint, n bigint").groupBy("lang", "string").agg(F.sum("n").alias("n")).toArrow()
    )
    names = np.array(counts["lang"].to_pylist(), object)
    languages = sorted(set(names))
    index = {name: i for i, name in enumerate(languages)}
    return build_model(languages, counts["string"].to_numpy().astype(np.uint64), np.array([index[n] for n in names], int), counts["n"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and bits_per_byte of every row's whole text.

    ``score`` is the winner's share of the probability that all languages give
    the text; ties go to the first language by name. Texts that are null or
    have no letter are ``und`` with score 0 and no code length, as is every
    text if there was nothing to learn from. Repeated rows get the same answer;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())]

    def predict(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, *shared.value.identify(text)) for doc_id, text in rows)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        lambda batches: write_rows(predict(read_rows(batches)), fields),
        "doc_id bigint, lang_pred string, score double, bits_per_byte double",
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` in one of the model's languages, with all their columns.

    Texts without letters go, and texts that no language's tree codes shorter
    than their plain bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(text: str | None) -> bool:
        _, _, bits_per_byte = shared.value.identify(text)
        return bits_per_byte is not None and bits_per_byte < 8

    return keep_texts(docs, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = identify(docs, fit(docs.where(fold(4) != 2)))
    return predicted.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")
