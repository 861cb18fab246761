"""Removal of lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.workspace import fresh_folder
from reviewlens.sources.tables import read_table

LEAST_DOCUMENTS = 10
LEAST_CHARS = 1
_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), _UPPER, _UPPER.lower())


def drop_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without the lines that at least ``least_documents`` documents hold, with n_lines (before) and n_dropped.

    Lines whose key has fewer than ``least_chars`` characters always stay. A
    null text is one empty line. Rows with the same doc_id count as one
    document, and so do all rows without one; every row is cleaned and keeps
    its other columns (but for any named n_lines or n_dropped, which are replaced).

    Lines are hashed once, to 128 bits, and written as such, so what is shuffled for counting is small.
    Counts collapse inside each task first. The shared lines are written out
    before they are looked up, so that adaptive execution sees their size and
    splits the rows of a line that is everywhere.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = F.struct(F.col("doc_id").alias("_doc"), F.xxhash64(text).alias("_text"))
    key = line_key(F.col("line"))
    folder = fresh_folder(spark, "line-hashes")
    (
        docs.select(keyed.alias("_row"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
        .select("_row.*", "position", F.when(F.char_length(key) >= least_chars, F.unhex(F.md5(key))).alias("hash"))
        .where("hash is not null")
        .write.parquet(folder)
    )
    lines = spark.read.parquet(folder)
    shared = fresh_folder(spark, "shared-lines")
    (
        lines.select("hash", "_doc")
        .distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .select("hash", F.lit(True).alias("shared"))
        .write.parquet(shared)
    )
    dropped = (
        lines.join(spark.read.parquet(shared), "hash")
        .groupBy("_doc", "_text")
        .agg(F.sort_array(F.collect_set("position")).alias("_dropped"))
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(F.transform(positions, lambda i: F.get("_lines", i)))
    others = [name for name in docs.columns if name not in ("text", "n_lines", "n_dropped")]
    return (
        docs.select(*others, F.split(text, "\n").alias("_lines"), F.xxhash64(text).alias("_hash"))
        .join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_text")), "left")
        .select(
            *others,
            F.array_join(kept, "\n").alias("text"),
            F.size("_lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of the ``documents`` table and digests of the texts without shared lines."""
    cleaned = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
