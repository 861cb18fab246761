"""Duplicate and copied reviews.

Exact duplicates are rows equal in all eleven clean columns. Duplicate
removal and counting are hash aggregates on the whole row, with map-side
partial aggregation, so repeated rows collapse before the shuffle.

Copied texts are grouped by the exact body. Bodies can be tens of
thousands of characters, so the job first finds candidate bodies by a
64-bit hash of the text over narrow (hash, review id) rows, and only the
rows of candidate bodies -- the copied ones -- travel with their text to
the exact grouping. A hash collision can only add candidates; the final
grouping is on the text itself, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.breakdowns import word_count
from reviewlens.operators.components import connected_components
from reviewlens.operators.skew import join_in_slices
from reviewlens.schema import CLEAN_COLUMNS
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE


def _count() -> Column:
    return F.count(F.lit(1))


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct clean row (all eleven columns, nulls equal)."""
    return reviews.select(*CLEAN_COLUMNS).distinct()


def _versions(reviews: DataFrame) -> DataFrame:
    """Distinct clean rows with how often each occurs."""
    return reviews.groupBy(*CLEAN_COLUMNS).agg(_count().alias("copies"))


def duplicate_summary(reviews: DataFrame) -> DataFrame:
    """clean_rows, distinct_rows, duplicate_rows, distinct_review_ids, conflicting_ids."""
    per_id = _versions(reviews).groupBy("review_id").agg(
        F.sum("copies").alias("rows"), _count().alias("versions")
    )
    return per_id.agg(
        F.sum("rows").cast("long").alias("clean_rows"),
        F.sum("versions").cast("long").alias("distinct_rows"),
        F.count("review_id").alias("distinct_review_ids"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_ids"),
    ).select(
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.coalesce("clean_rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).alias("duplicate_rows"),
        "distinct_review_ids",
        "conflicting_ids",
    )


def conflicting_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids in two or more clean rows, with row and distinct-version counts."""
    return (
        _versions(reviews)
        .groupBy("review_id")
        .agg(F.sum("copies").cast("long").alias("row_count"), _count().alias("version_count"))
        .where(F.col("row_count") >= 2)
    )


def copied_review_texts(reviews_with_body: DataFrame) -> DataFrame:
    """Bodies held by two or more distinct review ids, with id and product counts.

    Ids and products of a body are counted on distinct pairs, and the join is
    dealt in slices, so a text copied very often is shared by several tasks.
    """
    bodies = reviews_with_body.where(F.col("review_body").isNotNull()).withColumn(
        "body_hash", F.xxhash64("review_body")
    )
    candidates = (
        bodies.select("body_hash", "review_id")
        .groupBy("body_hash")
        .agg(F.count_distinct("review_id").alias("ids"))
        .where(F.col("ids") >= 2)
        .select("body_hash")
    )
    return (
        join_in_slices(bodies, candidates, "body_hash", "review_id", "left_semi")
        .groupBy("review_body")
        .agg(
            F.count_distinct("review_id").alias("review_count"),
            F.count_distinct("product_id").alias("product_count"),
        )
        .where(F.col("review_count") >= 2)
    )


def copied_text_rings(reviews_with_body: DataFrame, min_words: int = 25) -> DataFrame:
    """Customers tied together by posting the same texts, directly or through others.

    Texts of fewer than ``min_words`` words agree by chance and are left out.
    Each text links its posters to the smallest of them, so a text posted
    very often costs one link per poster, and texts travel as digests.
    """
    posts = (
        reviews_with_body.where(F.col("customer_id").isNotNull() & (word_count(F.col("review_body")) >= min_words))
        .select("customer_id", F.sha2("review_body", 256).alias("text"))
        .distinct()
    )
    shared = posts.groupBy("text").agg(F.min("customer_id").alias("first"), _count().alias("posters")).where("posters > 1")
    copied = join_in_slices(posts, shared, "text", "customer_id")
    rings = connected_components(copied.select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    sizes = rings.groupBy("component").agg(_count().alias("ring_size"))
    texts = copied.groupBy(F.col("customer_id").alias("node")).agg(_count().alias("copied_texts"))
    return (
        join_in_slices(rings, sizes, "component", "node")
        .join(texts, "node")
        .select(F.col("node").alias("customer_id"), F.col("component").alias("ring_id"), "ring_size", "copied_texts")
    )


# The same query restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
_ELEVEN = ", ".join(CLEAN_COLUMNS)

DEDUP_REVIEWS_SQL = CLEAN_ROWS_CTE + f"SELECT DISTINCT {_ELEVEN} FROM clean"
DUPLICATE_SUMMARY_SQL = CLEAN_ROWS_CTE + f""",
versions AS (SELECT review_id, COUNT(*) AS copies FROM clean GROUP BY {_ELEVEN}),
per_id AS (SELECT review_id, SUM(copies) AS n_rows, COUNT(*) AS n_versions FROM versions GROUP BY review_id)
SELECT CAST(COALESCE(SUM(n_rows), 0) AS BIGINT) AS clean_rows, CAST(COALESCE(SUM(n_versions), 0) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(SUM(n_rows), 0) - COALESCE(SUM(n_versions), 0) AS BIGINT) AS duplicate_rows,
       CAST(COUNT(review_id) AS BIGINT) AS distinct_review_ids,
       CAST(COUNT(*) FILTER (WHERE n_versions >= 2) AS BIGINT) AS conflicting_ids
FROM per_id"""
CONFLICTING_REVIEW_IDS_SQL = CLEAN_ROWS_CTE + f""",
versions AS (SELECT {_ELEVEN}, COUNT(*) AS copies FROM clean GROUP BY {_ELEVEN})
SELECT review_id, CAST(SUM(copies) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS version_count
FROM versions GROUP BY review_id HAVING SUM(copies) >= 2"""
COPIED_REVIEW_TEXTS_SQL = CLEAN_ROWS_CTE + """
SELECT review_body, CAST(COUNT(DISTINCT review_id) AS BIGINT) AS review_count,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count
FROM clean WHERE review_body IS NOT NULL GROUP BY review_body HAVING COUNT(DISTINCT review_id) >= 2"""
