"""Benchmark decontamination: find test items inside documents.

Items are short and documents long, so their similarity is near zero even
when a document holds a whole item; what counts is containment, the share of
the item's shingles that the document has. Every item keeps a MinHash sketch
of its smallest shingle hashes. Its length depends on the item's size: a
document with the required share of n shingles lacks at most n - ceil(share * n)
of them, so it must hold at least one of any one more. Documents are scanned
whole for sketch values, and each hit is verified on the shingles' words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.id_filter import rows_with
from reviewlens.plans.workspace import written
from reviewlens.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Items whose sketches are sent to the executors together; more items take more passes over the documents.
ITEMS_PER_PASS = 20_000
WORD = r"[\p{L}\p{N}]+"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _per_shingle(words: str, of: callable) -> Column:
    """``of`` each run of ``SHINGLE_WORDS`` words; a shorter text is one run, one without words has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    runs = F.transform(starts, lambda start: of(F.slice(words, start, SHINGLE_WORDS)))
    return F.when(F.size(words) > 0, runs)


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per sketch value: item_id and hash."""
    hashes = F.sort_array(F.array_distinct(_per_shingle("words", F.xxhash64)))
    least = F.ceil(F.size("hashes") * F.lit(containment)).cast("int")
    return (
        items.select("item_id", _words("text").alias("words"))
        .select("item_id", hashes.alias("hashes"))
        .where("hashes is not null")
        .select("item_id", F.explode(F.slice("hashes", 1, F.size("hashes") - least + 1)).alias("hash"))
    )


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Every document and item with at least ``containment`` of the item's shingles in the document.

    Columns: doc_id, item_id, n_shingles (of the item) and containment. Words
    are runs of letters and digits in lower case. An item of fewer than five
    words is found only as a whole document. Null and empty texts match
    nothing; repeated rows give one result; other columns are ignored.

    The scan for sketch values carries only ids and hashes. The texts of the
    documents it finds are read again, once for each item, to compare words.
    """
    items = items.select("item_id", "text").where("text is not null")
    docs = docs.select("doc_id", "text")
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    scanned = docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode(_per_shingle("words", F.xxhash64)).alias("hash"))
    hits = None
    for number in range(passes):
        block = item_sketches(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), containment)
        found = scanned.join(F.broadcast(block), "hash").select("doc_id", "item_id")
        hits = found if hits is None else hits.unionByName(found)
    candidates = written(hits.distinct(), "contained-items")
    shingles = F.array_distinct(_per_shingle("words", lambda run: F.array_join(run, " ")))
    own = items.select("item_id", _words("text").alias("words")).select("item_id", shingles.alias("shingles"))
    compared = rows_with(docs, candidates).join(own, "item_id").select("doc_id", "item_id", "shingles", _words("text").alias("words"))
    common = F.size(F.array_intersect("shingles", _per_shingle("words", lambda run: F.array_join(run, " "))))
    return (
        compared.select("doc_id", "item_id", F.size("shingles").cast("int").alias("n_shingles"), (common / F.size("shingles")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.max("containment").alias("containment"))
        .where(F.col("containment") >= containment)  # only here: a filter further down would take the words apart anew for every shingle
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
