"""What sets groups of reviews apart: complaint words, and verified against unverified reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sql_text import half_up
from reviewlens.operators.breakdowns import LENGTH_BUCKETS, length_bucket, word_count
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE


def complaint_words(reviews_with_body: DataFrame, k: int = 20) -> DataFrame:
    """Per product category, the ``k`` words most typical of negative reviews.

    A word's score is the share of negative reviews that hold it less the
    share of positive ones. Counts collapse inside each task before the
    shuffle, and each task keeps only its ``k`` best words of a category
    before they are ranked together.
    """
    told = reviews_with_body.where(F.col("sentiment_label").isin("Negative", "Positive")).select(
        "product_category",
        (F.col("sentiment_label") == "Negative").alias("negative"),
        F.regexp_replace(F.lower(F.coalesce("review_body", F.lit(""))), "<br />", " ").alias("body"),
    )
    counts = (F.count_if("negative"), F.count_if(~F.col("negative")))
    totals = told.groupBy(F.col("product_category").alias("category")).agg(counts[0].alias("negatives"), counts[1].alias("positives"))
    words = F.explode(F.array_distinct(F.regexp_extract_all("body", F.lit(r"\p{L}+"), 0))).alias("word")
    found = (
        told.select("product_category", "negative", words)
        .groupBy("product_category", "word")
        .agg(counts[0].alias("negative_count"), counts[1].alias("positive_count"))
        .join(totals, F.col("product_category").eqNullSafe(F.col("category")))
    )

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    score = F.round(share("negative_count", "negatives") - share("positive_count", "positives"), 6)
    best = Window.partitionBy("product_category").orderBy(F.desc("score"), "word")
    return (
        found.select("product_category", "word", "negative_count", "positive_count", score.alias("score"))
        .where("score > 0")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k)
        .drop("place")
    )


def verified_gap_adjusted(reviews_with_body: DataFrame) -> DataFrame:
    """Verified less unverified mean rating and helpfulness: overall, and among alike reviews.

    Reviews are alike if they agree in product, year and length. Each group
    of alike reviews with both flags weighs as much as its verified reviews.
    """
    verified = F.col("verified_purchase") == "Y"

    def measure(name: str, value: Column, unit: int) -> Column:
        return F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value"), F.lit(unit).alias("unit"))

    ratio = F.round(F.col("helpfulness_ratio") * 1000)  # whole thousandths sum exactly
    measures = F.inline(F.array(measure("rating", F.col("star_rating"), 1), measure("helpfulness", ratio, 1000)))
    groups = (
        reviews_with_body.where(F.col("verified_purchase").isin("Y", "N"))
        .select(
            verified.alias("verified"),
            "product_id",
            F.year("review_date").alias("year"),
            length_bucket(word_count(F.col("review_body"))).alias("length"),
            measures,
        )
        .groupBy("measure", "unit", "product_id", "year", "length")
        .agg(
            F.count(F.when(F.col("verified"), F.col("value"))).alias("y"),
            F.count(F.when(~F.col("verified"), F.col("value"))).alias("n"),
            F.sum(F.when(F.col("verified"), F.col("value"))).alias("y_sum"),
            F.sum(F.when(~F.col("verified"), F.col("value"))).alias("n_sum"),
        )
    )
    both = (F.col("y") > 0) & (F.col("n") > 0)
    gap = F.try_divide("y_sum", "y") - F.try_divide("n_sum", "n")
    raw = F.try_divide(F.sum("y_sum"), F.sum("y")) - F.try_divide(F.sum("n_sum"), F.sum("n"))
    compared = F.coalesce(F.sum(F.when(both, F.col("y"))), F.lit(0))
    found = groups.groupBy("measure", "unit").agg(
        raw.alias("raw"), F.sum(F.when(both, gap * F.col("y"))).alias("weighted"), compared.alias("compared_rows")
    )
    names = reviews_with_body.sparkSession.createDataFrame([("rating",), ("helpfulness",)], "measure string")
    return names.join(found, "measure", "left").select(
        "measure",
        F.round(F.col("raw") / F.col("unit"), 6).alias("raw_gap"),
        F.round(F.try_divide("weighted", "compared_rows") / F.col("unit"), 6).alias("adjusted_gap"),
        F.coalesce("compared_rows", F.lit(0)).alias("compared_rows"),
    )


# The same queries restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
COMPLAINT_WORDS_SQL = CLEAN_ROWS_CTE + f""",
told AS (SELECT product_category, sentiment_label = 'Negative' AS negative,
                replace(lower(COALESCE(review_body, '')), '<br />', ' ') AS body
         FROM clean WHERE sentiment_label <> 'Neutral'),
totals AS (SELECT product_category, COUNT(*) FILTER (negative) AS n, COUNT(*) FILTER (NOT negative) AS p FROM told GROUP BY ALL),
words AS (SELECT product_category, negative, unnest(list_distinct(regexp_extract_all(body, '\\p{{L}}+'))) AS word FROM told),
counts AS (SELECT product_category, word, COUNT(*) FILTER (negative) AS nc, COUNT(*) FILTER (NOT negative) AS pc FROM words GROUP BY ALL),
scored AS (SELECT c.product_category, word, nc AS negative_count, pc AS positive_count,
                  {half_up("(COALESCE(nc / NULLIF(n, 0), 0) - COALESCE(pc / NULLIF(p, 0), 0))", 6)} AS score
           FROM counts c JOIN totals t ON c.product_category IS NOT DISTINCT FROM t.product_category)
SELECT * FROM scored WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY score DESC, word) <= 20"""
_LENGTH = " ".join(f"WHEN words >= {low} THEN '{label}'" for label, low in reversed(LENGTH_BUCKETS))
VERIFIED_GAP_ADJUSTED_SQL = CLEAN_ROWS_CTE + f""",
sized AS (SELECT *, len(regexp_extract_all(COALESCE(review_body, ''), '\\S+')) AS words FROM clean WHERE verified_purchase IN ('Y', 'N')),
long AS (
  SELECT 'rating' AS measure, CAST(star_rating AS DOUBLE) AS v, * FROM sized
  UNION ALL SELECT 'helpfulness', helpfulness_ratio, * FROM sized),
alike AS (
  SELECT measure, AVG(v) FILTER (verified_purchase = 'Y') - AVG(v) FILTER (verified_purchase = 'N') AS gap,
         COUNT(v) FILTER (verified_purchase = 'Y') AS y
  FROM long GROUP BY measure, product_id, year(review_date), CASE {_LENGTH} END),
adjusted AS (SELECT measure, SUM(gap * y) / SUM(y) AS gap, SUM(y) AS y FROM alike WHERE gap IS NOT NULL GROUP BY measure),
overall AS (SELECT measure, AVG(v) FILTER (verified_purchase = 'Y') - AVG(v) FILTER (verified_purchase = 'N') AS gap FROM long GROUP BY measure)
SELECT o.measure, {half_up("o.gap", 6)} AS raw_gap, {half_up("a.gap", 6)} AS adjusted_gap, CAST(COALESCE(a.y, 0) AS BIGINT) AS compared_rows
FROM overall o LEFT JOIN adjusted a USING (measure)"""
