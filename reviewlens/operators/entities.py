"""Per-product, per-family and per-customer reports.

These group by keys with many values (products, customers), so the
shuffle carries one partial row per key and task. Exact distinct counts
inside a group (products per customer, titles per product) are planned by
Catalyst as a two-level aggregate, which first removes duplicates
map-side; a product holding a tenth of all rows still reaches the final
aggregate as few partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.skew import join_in_slices
from reviewlens.functions.stats import mean_of_ratios, rounded_mean
from reviewlens.functions.sql_text import half_up, ratio_mean
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE


def _count() -> Column:
    return F.count(F.lit(1))


def product_summary(reviews: DataFrame) -> DataFrame:
    """Every product: rows, mean rating, helpful votes, helpfulness, dates, titles."""
    return reviews.groupBy("product_id").agg(
        _count().alias("review_count"),
        rounded_mean("star_rating", 2).alias("average_rating"),
        F.sum("helpful_votes").cast("long").alias("total_helpful_votes"),
        mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        F.count_distinct("product_title").alias("title_count"),
    )


def product_title_variants(reviews: DataFrame) -> DataFrame:
    """Products reviewed under two or more distinct non-null titles."""
    return (
        reviews.groupBy("product_id")
        .agg(F.count_distinct("product_title").alias("title_count"), _count().alias("review_count"))
        .where(F.col("title_count") >= 2)
    )


def product_parent_summary(reviews_with_parent: DataFrame) -> DataFrame:
    """Per product family: distinct products, rows, mean rating."""
    return (
        reviews_with_parent.where(F.col("product_parent").isNotNull())
        .groupBy("product_parent")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            _count().alias("review_count"),
            rounded_mean("star_rating", 2).alias("average_rating"),
        )
    )


def monthly_new_products(reviews: DataFrame) -> DataFrame:
    """Products per month of their first clean review."""
    first = reviews.groupBy("product_id").agg(F.min("review_date").alias("first_review"))
    return (
        first.groupBy(F.date_format("first_review", "yyyy-MM").alias("year_month"))
        .agg(_count().alias("new_products"))
        .orderBy("year_month")
    )


def top_rated_products(reviews: DataFrame, k: int = 20, min_reviews: int = 20) -> DataFrame:
    """The ``k`` best-rated products with at least ``min_reviews`` rows."""
    return (
        reviews.groupBy("product_id")
        .agg(_count().alias("review_count"), F.avg("star_rating").alias("mean_rating"))
        .where(F.col("review_count") >= min_reviews)
        .orderBy(F.desc("mean_rating"), F.desc("review_count"), F.asc("product_id"))
        .limit(k)
        .select("product_id", "review_count", F.round("mean_rating", 2).alias("average_rating"))
    )


def customer_activity(reviews: DataFrame) -> DataFrame:
    """Every reviewer: rows, products, mean rating, verified rows, active period."""
    return (
        reviews.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _count().alias("review_count"),
            F.count_distinct("product_id").alias("product_count"),
            rounded_mean("star_rating", 2).alias("average_rating"),
            F.count_if(F.col("verified_purchase") == "Y").alias("verified_count"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
        )
    )


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most clean rows."""
    return (
        reviews.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_count().alias("review_count"), rounded_mean("star_rating", 2).alias("average_rating"))
        .orderBy(F.desc("review_count"), F.asc("customer_id"))
        .limit(k)
    )


def repeat_product_reviews(reviews: DataFrame) -> DataFrame:
    """(customer, product) pairs reviewed under two or more review ids."""
    return (
        reviews.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count_distinct("review_id").alias("review_count"))
        .where(F.col("review_count") >= 2)
    )


def reviewer_rating_bias(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """How far each frequent reviewer rates from the consensus on the same products.

    consensus_rating is the mean, over the reviewer's rows, of each
    product's mean rating over all clean rows; rating_bias is the mean of
    (rating - product mean), so positive values mark generous reviewers.
    Product means are a table of one row per product joined to the rows in
    slices, so a heavily reviewed product is shared by several tasks.
    """
    product_means = reviews.groupBy("product_id").agg(F.avg("star_rating").alias("product_mean"))
    rated = reviews.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id", "star_rating")
    joined = join_in_slices(rated, product_means, "product_id", "customer_id")
    return (
        joined.groupBy("customer_id")
        .agg(
            _count().alias("review_count"),
            F.avg("star_rating").alias("mean_rating"),
            F.avg("product_mean").alias("consensus"),
            F.avg(F.col("star_rating") - F.col("product_mean")).alias("bias"),
        )
        .where(F.col("review_count") >= min_reviews)
        .select(
            "customer_id",
            "review_count",
            F.round("mean_rating", 2).alias("average_rating"),
            F.round("consensus", 2).alias("consensus_rating"),
            F.round("bias", 3).alias("rating_bias"),
        )
    )


def product_rating_drift(reviews: DataFrame, min_reviews: int = 20, window_months: int = 12) -> DataFrame:
    """Mean rating in a product's first and last ``window_months`` of reviews.

    The early window holds rows dated before first_review plus the window,
    the late window rows dated after last_review minus the window (they
    overlap for products reviewed over a short span). rating_change is
    late minus early, from the unrounded means. Ratings are summed per
    product and day first, so the join sees no product more often than
    there are days.
    """
    daily = reviews.groupBy("product_id", "review_date").agg(_count().alias("n"), F.sum("star_rating").alias("stars"))
    spans = (
        daily.groupBy("product_id")
        .agg(F.sum("n").alias("review_count"), F.min("review_date").alias("first_review"), F.max("review_date").alias("last_review"))
        .where(F.col("review_count") >= min_reviews)
    )
    joined = daily.join(spans, "product_id")
    early = F.col("review_date") < F.add_months("first_review", window_months)
    late = F.col("review_date") > F.add_months("last_review", -window_months)
    grouped = joined.groupBy("product_id", "review_count", "first_review", "last_review").agg(
        (F.sum(F.when(early, F.col("stars"))) / F.sum(F.when(early, F.col("n")))).alias("early_mean"),
        (F.sum(F.when(late, F.col("stars"))) / F.sum(F.when(late, F.col("n")))).alias("late_mean"),
    )
    return grouped.select(
        "product_id",
        "review_count",
        "first_review",
        "last_review",
        F.round("early_mean", 2).alias("early_rating"),
        F.round("late_mean", 2).alias("late_rating"),
        F.round(F.col("late_mean") - F.col("early_mean"), 2).alias("rating_change"),
    )


# The same query restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
_RATING = half_up("AVG(star_rating)", 2)

PRODUCT_SUMMARY_SQL = CLEAN_ROWS_CTE + f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS review_count, {_RATING} AS average_rating,
       CAST(SUM(helpful_votes) AS BIGINT) AS total_helpful_votes, {ratio_mean()} AS average_helpfulness,
       MIN(review_date) AS first_review, MAX(review_date) AS last_review,
       CAST(COUNT(DISTINCT product_title) AS BIGINT) AS title_count
FROM clean GROUP BY product_id"""
PRODUCT_TITLE_VARIANTS_SQL = CLEAN_ROWS_CTE + """
SELECT product_id, CAST(COUNT(DISTINCT product_title) AS BIGINT) AS title_count, CAST(COUNT(*) AS BIGINT) AS review_count
FROM clean GROUP BY product_id HAVING COUNT(DISTINCT product_title) >= 2"""
PRODUCT_PARENT_SUMMARY_SQL = CLEAN_ROWS_CTE + f"""
SELECT product_parent, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count,
       CAST(COUNT(*) AS BIGINT) AS review_count, {_RATING} AS average_rating
FROM clean WHERE product_parent IS NOT NULL GROUP BY product_parent"""
MONTHLY_NEW_PRODUCTS_SQL = CLEAN_ROWS_CTE + """
SELECT strftime(first_review, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS new_products
FROM (SELECT product_id, MIN(review_date) AS first_review FROM clean GROUP BY product_id) GROUP BY 1"""
TOP_RATED_PRODUCTS_SQL = CLEAN_ROWS_CTE + f"""
SELECT product_id, review_count, {half_up("mean_rating", 2)} AS average_rating FROM (
  SELECT product_id, CAST(COUNT(*) AS BIGINT) AS review_count, AVG(star_rating) AS mean_rating
  FROM clean GROUP BY product_id HAVING COUNT(*) >= 20)
ORDER BY mean_rating DESC, review_count DESC, product_id ASC LIMIT 20"""
CUSTOMER_ACTIVITY_SQL = CLEAN_ROWS_CTE + f"""
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS review_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count,
       {_RATING} AS average_rating, CAST(COUNT(*) FILTER (WHERE verified_purchase = 'Y') AS BIGINT) AS verified_count,
       MIN(review_date) AS first_review, MAX(review_date) AS last_review
FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id"""
TOP_REVIEWERS_SQL = CLEAN_ROWS_CTE + f"""
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS review_count, {_RATING} AS average_rating
FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY review_count DESC, customer_id ASC LIMIT 20"""
REPEAT_PRODUCT_REVIEWS_SQL = CLEAN_ROWS_CTE + """
SELECT customer_id, product_id, CAST(COUNT(DISTINCT review_id) AS BIGINT) AS review_count
FROM clean WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT review_id) >= 2"""

REVIEWER_RATING_BIAS_SQL = CLEAN_ROWS_CTE + f""",
product_means AS (SELECT product_id, AVG(star_rating) AS product_mean FROM clean GROUP BY product_id),
per_customer AS (
  SELECT customer_id, COUNT(*) AS n, AVG(star_rating) AS mean_rating, AVG(product_mean) AS consensus,
         AVG(star_rating - product_mean) AS bias
  FROM clean JOIN product_means USING (product_id) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(n AS BIGINT) AS review_count, {half_up("mean_rating", 2)} AS average_rating,
       {half_up("consensus", 2)} AS consensus_rating, {half_up("bias", 3)} AS rating_bias
FROM per_customer WHERE n >= 5"""
PRODUCT_RATING_DRIFT_SQL = CLEAN_ROWS_CTE + f""",
spans AS (SELECT product_id, COUNT(*) AS n, MIN(review_date) AS first_review, MAX(review_date) AS last_review
          FROM clean GROUP BY product_id HAVING COUNT(*) >= 20),
windows AS (
  SELECT product_id, n, first_review, last_review,
         AVG(CASE WHEN review_date < first_review + INTERVAL 12 MONTH THEN star_rating END) AS early_mean,
         AVG(CASE WHEN review_date > last_review - INTERVAL 12 MONTH THEN star_rating END) AS late_mean
  FROM clean JOIN spans USING (product_id) GROUP BY ALL)
SELECT product_id, CAST(n AS BIGINT) AS review_count, first_review, last_review,
       {half_up("early_mean", 2)} AS early_rating, {half_up("late_mean", 2)} AS late_rating,
       {half_up("late_mean - early_mean", 2)} AS rating_change
FROM windows"""
