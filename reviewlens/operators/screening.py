"""Screening of reviews for repeats, superseded opinions and copied texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.sql_text import half_up
from reviewlens.llm.id_filter import rows_with, rows_without
from reviewlens.operators.breakdowns import word_count
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE
from reviewlens.plans.workspace import written

MIN_WORDS = 25
STATUSES = ("repeated", "superseded", "copied", "kept")


def review_statuses(reviews: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``line_no``, ``product_id``, ``star_rating`` and ``status`` of every clean review (with line_no and review_body).

    The first that fits counts: ``repeated`` if a later line has the same
    review_id; ``superseded`` if the customer reviewed the product again later;
    ``copied`` if the text has at least ``min_words`` words and another
    customer posted it first; ``kept``. Texts travel as digests. Each test
    looks only at keys that several reviews share, so that most reviews stay
    where they are.
    """
    text = F.when(word_count(F.col("review_body")) >= min_words, F.unhex(F.sha2("review_body", 256)))
    opinion = F.when(F.col("customer_id").isNotNull(), F.struct("customer_id", "product_id"))
    rows = written(
        reviews.select(
            "line_no", "review_id", "customer_id", "product_id", "star_rating",
            F.struct("review_date", "line_no").alias("place"), opinion.alias("opinion"), text.alias("text"),
        ),
        "reviews-to-screen",
    )

    def shared(reviews: DataFrame, key: str, value: Column) -> DataFrame:
        """``key`` and ``value`` of every key that several reviews have."""
        several = reviews.where(F.col(key).isNotNull()).groupBy(key).agg(value, F.count("*").alias("n")).where("n > 1")
        return written(several.drop("n"), f"shared-{key}")

    def found(reviews: DataFrame, ids: DataFrame, key: str, test: Column, status: str) -> DataFrame:
        marked = rows_with(reviews, ids, key).where(test)
        return marked.select("line_no", "product_id", "star_rating", F.lit(status).alias("status"))

    last = shared(rows, "review_id", F.max("line_no").alias("last_line"))
    repeated = written(found(rows, last, "review_id", F.col("line_no") < F.col("last_line"), "repeated"), "repeated-reviews")
    single = written(rows_without(rows, repeated.select("line_no"), "line_no"), "reviews-not-repeated")
    newest = shared(single, "opinion", F.max("place").alias("newest"))
    first = shared(rows, "text", F.min(F.struct("place", "customer_id")).alias("first"))
    superseded = found(single, newest, "opinion", F.col("place") < F.col("newest"), "superseded")
    copied = found(single, first, "text", ~F.col("customer_id").eqNullSafe(F.col("first.customer_id")), "copied")
    superseded = written(superseded, "superseded-reviews")
    copied = rows_without(copied, superseded.select("line_no"), "line_no")
    aside = written(repeated.unionByName(superseded).unionByName(copied), "reviews-set-aside")
    kept = rows_without(rows.select("line_no", "product_id", "star_rating"), aside.select("line_no"), "line_no")
    return aside.unionByName(kept.withColumn("status", F.lit("kept")))


def screened_product_ratings(statuses: DataFrame) -> DataFrame:
    """Per product, how many reviews have each status, and the mean rating of all and of the kept ones."""
    return statuses.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        *(F.count_if(F.col("status") == status).alias(f"{status}_count") for status in STATUSES),
        F.round(F.avg("star_rating"), 2).alias("average_rating"),
        F.round(F.avg(F.when(F.col("status") == "kept", F.col("star_rating"))), 2).alias("screened_rating"),
    )


# The same query restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
SCREENED_PRODUCT_RATINGS_SQL = CLEAN_ROWS_CTE + f""",
marked AS (SELECT *, line_no < MAX(line_no) OVER (PARTITION BY review_id) AS repeated FROM clean),
placed AS (
  SELECT *, MAX(CASE WHEN NOT repeated THEN (review_date, line_no) END) OVER (PARTITION BY customer_id, product_id) AS newest,
         first_value(customer_id) OVER (PARTITION BY review_body ORDER BY review_date, line_no) AS poster
  FROM marked),
judged AS (
  SELECT product_id, star_rating,
         CASE WHEN repeated THEN 'repeated'
              WHEN customer_id IS NOT NULL AND (review_date, line_no) < newest THEN 'superseded'
              WHEN len(regexp_extract_all(COALESCE(review_body, ''), '\\S+')) >= {MIN_WORDS} AND poster IS DISTINCT FROM customer_id THEN 'copied'
              ELSE 'kept' END AS status
  FROM placed)
SELECT product_id, COUNT(*) AS review_count, {", ".join(f"COUNT(*) FILTER (status = '{status}') AS {status}_count" for status in STATUSES)},
       {half_up("AVG(star_rating)", 2)} AS average_rating, {half_up("AVG(star_rating) FILTER (status = 'kept')", 2)} AS screened_rating
FROM judged GROUP BY product_id"""
