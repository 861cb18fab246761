"""Toxicity scores from two class-conditional Kneser-Ney language models.

Toxic and ordinary training texts each give a word-pair model. Both back off
from discounted pair counts to the number of different words that a word follows
in the class, and from there to the same counts over both classes, so a rare
expression that says nothing about the class weighs the same on both sides.
Between pairs and words stands what both classes together know of a pair: its
count, shared out as the words alone suggest. Every pair has a weight of its own,
and the more often it was seen, the further it can move from its words.
Words too rare to judge count as their stem (their first letters), which catches
inflected and compound forms, and failing that as one rare word. A text's score is its mean
log-likelihood ratio per word, mapped to a probability on training texts that
the counts did not see. The median ratio of the text's usual words is taken off
first: it only tells how common the text's language and subject are in the
two classes. Words that clearly belong to one class have no part in it, so a
text of nothing but toxic words keeps its whole ratio.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from math import exp
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.folds import fold, sample_per_class
from reviewlens.llm.rows import keep_texts, read_rows, write_rows
from reviewlens.plans.workspace import checkpoint_root
from reviewlens.sources.tables import read_table

#: Most training documents of a class (on average; the sample is drawn by hash).
TRAINING_DOCS = 1500
#: A text is called toxic from this probability on.
THRESHOLD = 0.3
DISCOUNT = 0.75
#: A word or stem is known from this many different words before it in the training texts on.
LEAST_WORDS = 40
STEM = 4
#: Times that every pair is taken to have been seen in a class, just as its words suggest, besides its own count.
EXPECTED_PAIRS = 20
#: Neutral words that every text is taken to have besides its own, so that a few words alone prove little.
NEUTRAL_WORDS = 10
#: From this log-likelihood ratio on, either way, a word clearly belongs to one class.
CLEAR_RATIO = 2.5
START = ""
RARE = "\0"

_WORDS = re.compile(r"[^\W\d_]+")


def known_form(word: str, known: Container[str]) -> str:
    """The word itself, its stem or ``RARE``, whichever is known first."""
    if word in known:
        return word
    stem = word[:STEM] + "~"
    return stem if stem in known else RARE


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) of words, and what each pair adds to its second word's."""

    number: dict[str, int]  # of each known form
    word: np.ndarray  # ratio by number
    pairs: np.ndarray  # known pairs (first number * forms + second) in ascending order, and a last one that no text has
    pair: np.ndarray  # ratio that each of them adds
    slope: float
    offset: float

    def ratio(self, text: str | None) -> float:
        """Mean log-likelihood ratio per word, above the median of the usual words; 0 for a text without words."""
        words = _WORDS.findall((text or "").lower())
        if not words:
            return 0.0
        number = self.number
        forms = np.array([number[START], *(number[w] if w in number else number[known_form(w, number)] for w in words)])
        keys = forms[:-1] * len(number) + forms[1:]
        place = np.searchsorted(self.pairs, keys)
        ratios = self.word[forms[1:]] + np.where(self.pairs[place] == keys, self.pair[place], 0.0)
        usual = np.sort(ratios[np.abs(ratios) < CLEAR_RATIO])
        baseline = usual[len(usual) // 2] if len(usual) else 0.0
        return float((ratios.sum() - len(ratios) * baseline) / (len(ratios) + NEUTRAL_WORDS))

    def probability(self, text: str | None) -> float:
        return 1.0 / (1.0 + exp(-max(-700.0, min(700.0, self.slope * self.ratio(text) + self.offset))))


def build_model(pairs: list[tuple[int, str, str, int]]) -> ToxicityModel:
    """Uncalibrated model from counts of (class, word before, word)."""
    spread: dict[str, int] = defaultdict(int)
    for _, _, word, _ in pairs:
        spread[word] += 1
    stems: dict[str, int] = defaultdict(int)
    for word, n in spread.items():
        if n < LEAST_WORDS:
            stems[word[:STEM] + "~"] += n
    common = {START, RARE, *(form for forms in (spread, stems) for form, n in forms.items() if n >= LEAST_WORDS)}
    number = {form: i for i, form in enumerate(sorted(common))}
    size = len(number)
    counts: list[dict[int, int]] = [defaultdict(int), defaultdict(int)]
    follows = [[0] * size, [0] * size]  # different words before a word, by class
    for label, before, word, n in pairs:
        form = number[known_form(word, number)]
        follows[label][form] += 1
        counts[label][number[known_form(before, number)] * size + form] += n

    spread_by_class = np.array(follows, float)
    shared = spread_by_class.sum(axis=0)
    shared[number[RARE]] += 1
    shared_total, forms = shared.sum() + 1, size - 1  # no word is START
    base = np.maximum(shared - DISCOUNT, 0) / shared_total + (DISCOUNT * forms + 1) / shared_total / (forms + 1)
    sums = np.maximum(1, spread_by_class.sum(axis=1, keepdims=True))
    seen = (spread_by_class > 0).sum(axis=1, keepdims=True)
    of_word = np.maximum(spread_by_class - DISCOUNT, 0) / sums + np.where(seen, DISCOUNT * seen / sums, 1.0) * base

    keys = [np.fromiter(c.keys(), np.int64, len(c)) for c in counts]
    known = np.unique(np.concatenate(keys))
    before, word = known // size, known % size
    found, likely = np.zeros((2, len(known))), np.zeros((2, len(known)))
    for label in (0, 1):
        times = np.fromiter(counts[label].values(), float, len(counts[label]))
        found[label, np.searchsorted(known, keys[label])] = times - DISCOUNT
        likely[label] = np.bincount(keys[label] // size, times, size)[before] * of_word[label, word]
    expected = found.sum(axis=0) * likely / likely.sum(axis=0)
    ordinary, toxic = np.log((found + EXPECTED_PAIRS) / (expected + EXPECTED_PAIRS))
    return ToxicityModel(
        number, np.log(of_word[1] / of_word[0]), np.append(known, np.iinfo(np.int64).max), np.append(toxic - ordinary, 0.0), 1.0, 0.0
    )


def calibrate(ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ratio to probability, by Newton's method with a slight pull to 0."""
    if not len(ratios):
        return 1.0, 0.0
    scale = max(float(np.std(ratios)), 1e-9)
    x = np.stack((ratios / scale, np.ones(len(ratios))))
    beta = np.zeros(2)
    weights = weights / weights.mean()
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-np.clip(beta @ x, -30, 30)))
        gradient = x @ (weights * (labels - p)) - 0.1 * beta
        curvature = (x * (weights * p * (1 - p))) @ x.T + 0.1 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(beta[0] / scale), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, docs_per_class: int = TRAINING_DOCS) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as toxic (1) or ordinary (0).

    A third of the bounded sample is kept out of the counts to fit the
    probabilities. What comes to the driver is bounded by the sample.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    marked = labels.where("toxic in (0, 1)").selectExpr("doc_id", "cast(toxic as int) toxic")
    picked = sample_per_class(marked, "toxic", "doc_id", docs_per_class)
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = sample.withColumn("counted", F.pmod(F.xxhash64("text"), F.lit(3)) > 0).checkpoint()
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    pairs = (
        sample.where("counted")
        .select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit(START)), "words").alias("before"), F.col("words").alias("word"))).alias("p"))
        .where("p.word is not null")
        .groupBy("toxic", "p.before", "p.word")
        .count()
    )
    rows = (row for batch in pairs.toArrow().to_batches() for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    model = build_model([(toxic, intern(before), intern(word), n) for toxic, before, word, n in rows])
    shared = spark.sparkContext.broadcast(model)
    fields = [("ratio", pa.float64()), ("toxic", pa.int32()), ("share", pa.float64())]
    rest = (
        sample.where("not counted")
        .select("text", "toxic", "share")
        .mapInArrow(
            lambda batches: write_rows(((shared.value.ratio(text), *row) for text, *row in read_rows(batches)), fields),
            "ratio double, toxic int, share double",
        )
        .toArrow()
    )
    ratios, toxic, share = (column.to_numpy() for column in rest.columns)
    model.slope, model.offset = calibrate(ratios, toxic, 1.0 / share)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every row's whole text: the probability that it would be labelled toxic.

    A text that is null or has no words gets the score of a ratio of 0.
    Repeated rows get the same score; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [("doc_id", pa.int64()), ("score", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probability = shared.value.probability
        return write_rows(((doc_id, probability(text)) for doc_id, text in read_rows(batches)), fields)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda text: shared.value.probability(text) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; one fold in four is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold(4) != 2)
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
