"""Clean a text corpus for language-model training and turn it into tokens.

Every stage works on what the stage before it kept. Its result is written to
the shared folder and read back, so a lost executor costs one stage's tasks,
not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import byte_bpe, decontamination, jaccard_join, language_id, toxicity
from reviewlens.llm.folds import fold
from reviewlens.llm.id_filter import rows_without
from reviewlens.plans.workspace import fresh_folder, written
from reviewlens.sources.tables import read_table

#: Near duplicates share this percentage of their runs of five words.
DUPLICATE_WORDS = 5
DUPLICATE_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, by a model of the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").where(fold(4) != 2)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language_id.drop_unidentified(docs, language_id.fit(docs.where(fold(4) != 2)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows that share an id stay together."""
    groups = jaccard_join.similar_groups(docs, DUPLICATE_WORDS, DUPLICATE_PERCENT)
    return rows_without(docs, written(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return rows_without(docs, written(leaks.select("doc_id").distinct(), "benchmark-leaks"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document's whole text, packed as little-endian 32-bit integers, and their number."""
    encoded = byte_bpe.encode(docs, byte_bpe.rank_file())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages and return the last one's rows."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
