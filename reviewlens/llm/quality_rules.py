"""Document quality by a learned decision list over text statistics.

The statistics and the verdict are Spark expressions. The rules between them
are learned by sequential covering on a bounded sample of labelled documents:
a rule for low quality grows by the threshold that gains most, is pruned on
documents that it was not grown on, and is kept if it is precise there; what
it covers is set aside and the next rule is sought.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.folds import sample_per_class
from reviewlens.sources.tables import read_table

#: Most labelled documents of each quality that rules are learned from (on average).
TRAINING_DOCS = 4000
#: A rule must be right this often on the documents kept for pruning, on at least so many of them.
PRECISION = 0.95
SUPPORT = 5
CONDITIONS = 4
RULES = 12
CUTS = 32

WINDOW = 8
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
FEATURES = ("n_words", "word_length", "symbol_share", "duplicate_line_share", "repeat_share", "upper_share", "digit_share")


@dataclass(frozen=True)
class Condition:
    """One threshold on a statistic."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


def _without(text: str, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(positions: str) -> Column:
    """Words under the windows at ``positions``, each word counted once."""
    return F.aggregate(
        F.transform(positions, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col(positions), i + 1) - p, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every row's whole text, by doc_id.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words in windows of eight words that
    occur at least twice) and the shares that rules use. A null text counts as
    empty; shares of nothing are 0. Repeated rows are measured each time.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumns(
        {
            "words": F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACE, "") != ""),
            "word_chars": F.length(_without("text", SPACE)).cast("long"),
            "n_symbols": (F.length("text") - F.length(_without("text", SYMBOLS))).cast("long"),
            "n_upper": F.length(F.regexp_replace("text", r"\P{Lu}+", "")),
            "n_digits": F.length("text") - F.length(_without("text", "0123456789")),
        }
    ).drop("text")
    windows = words.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.when(
            F.size("words") > WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
        ).alias("windows"),
    ).drop("words", "lines")
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    same = F.filter(
        "ordered",
        lambda w, i: (w["h"] == F.get(F.col("ordered"), i + 1)["h"]) | ((i > 0) & (w["h"] == F.get(F.col("ordered"), i - 1)["h"])),
    )
    positions = ordered.withColumn("positions", F.sort_array(F.transform(same, lambda w: w["i"]))).drop("ordered")
    counted = positions.withColumn("n_repeat_words", F.coalesce(_repeated_words("positions"), F.lit(0)).cast("long"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_digits", "word_chars").alias("digit_share"),
    )


def _covered(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _grow(values: dict[str, np.ndarray], low: np.ndarray) -> list[Condition]:
    """Add the condition with the largest information gain until only low quality is covered."""
    rule: list[Condition] = []
    held = np.ones(len(low), bool)
    while len(rule) < CONDITIONS and (held & ~low).any():
        before = np.log2(low[held].mean()) if (held & low).any() else 0.0
        best, gain = None, 1e-9
        for feature in FEATURES:
            for cut in np.unique(np.quantile(values[feature][held & low], np.linspace(0, 1, CUTS))) if (held & low).any() else ():
                for above in (True, False):
                    condition = Condition(feature, above, float(np.nextafter(cut, -np.inf) if above else cut))
                    now = held & condition.holds(values)
                    hits = (now & low).sum()
                    if hits and (value := hits * (np.log2(hits / now.sum()) - before)) > gain:
                        best, gain = condition, value
        if best is None:
            break
        rule.append(best)
        held &= best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray, pruning: np.ndarray) -> list[list[Condition]]:
    """Ordered rules for low quality. ``pruning`` marks the rows that rules are pruned and judged on."""
    rules: list[list[Condition]] = []
    left = np.ones(len(low), bool)
    while len(rules) < RULES:
        grow, prune = left & ~pruning, left & pruning
        if not (grow & low).any() or not (prune & low).any():
            break
        rule = _grow({f: v[grow] for f, v in values.items()}, low[grow])
        kept = {f: v[prune] for f, v in values.items()}
        best, worth, right = [], -1.0, 0.0
        for length in range(len(rule), 0, -1):
            held = _covered(rule[:length], kept, prune.sum())
            hits, total = (held & low[prune]).sum(), held.sum()
            if total >= SUPPORT and (2 * hits - total) / total > worth:
                best, worth, right = rule[:length], (2 * hits - total) / total, hits / total
        if right < PRECISION:
            break
        rules.append(best)
        left &= ~_covered(best, values, len(low))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: false from the first rule that holds, else true."""
    column = F.lit(True)
    for rule in reversed(rules):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column()
        column = F.when(held, F.lit(False)).otherwise(column)
    return column


def fit(docs: DataFrame, labels: DataFrame, docs_per_class: int = TRAINING_DOCS) -> list[list[Condition]]:
    """Learn rules from the documents that ``labels`` marks as good (quality 1) or low (0).

    Only the statistics of the bounded sample come to the driver. Without
    labels of both kinds there are no rules, and every document is kept.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality")
    picked = sample_per_class(marked, "quality", "doc_id", docs_per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "quality")), "doc_id")
    rows = (
        text_statistics(sample.select(F.struct("doc_id", "quality").alias("doc_id"), "text"))
        .select("doc_id.quality", (F.pmod(F.xxhash64("doc_id.doc_id"), F.lit(3)) == 0).alias("pruning"), *FEATURES)
        .collect()
    )
    values = {feature: np.array([row[feature] for row in rows], float) for feature in FEATURES}
    return learn_rules(values, np.array([row["quality"] == 0 for row in rows], bool), np.array([row["pruning"] for row in rows], bool))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, the fixed minimum and the learned verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    rules = fit(docs, read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        text_statistics(docs)
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & verdict(rules)).alias("kept"),
        )
    )
