"""The review reports over the clean review table.

Each report is a lazy aggregate: Spark computes partial aggregates in
every task and shuffles only one small row per group and task, so a key
holding a large share of the rows (one product, one month) costs no more
than any other. Shares divide by a total taken with a window over the
already-aggregated rows, which are at most a few thousand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.stats import mean_of_ratios, positive_percent, rounded_mean, share_percent
from reviewlens.functions.sql_text import half_up, ratio_mean
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE, clean_reviews, is_valid, typed_source
from reviewlens.operators.sampling import REVIEW_BUCKET_CTE, hash_sample, head_sample


def _count():
    return F.count(F.lit(1))


def _year_month(column: str = "review_date"):
    return F.date_format(F.col(column), "yyyy-MM")


def quality_summary(raw: DataFrame) -> DataFrame:
    """raw_count, valid_count and removed_count in one pass over the source."""
    typed = typed_source(raw, keep=())
    return typed.agg(_count().alias("raw_count"), F.count_if(is_valid()).alias("valid_count")).select(
        "raw_count", "valid_count", (F.col("raw_count") - F.col("valid_count")).alias("removed_count")
    )


def dataset_overview(reviews: DataFrame) -> DataFrame:
    """Count, exact distinct customers and products, date range, mean rating."""
    return reviews.agg(
        _count().alias("total_reviews"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.min("review_date").alias("earliest_review"),
        F.max("review_date").alias("latest_review"),
        rounded_mean("star_rating", 2).alias("overall_average_rating"),
    )


def _with_share(grouped: DataFrame, count_col: str, name: str = "percentage", within: list[str] | None = None) -> DataFrame:
    window = Window.partitionBy(*(within or []))
    return grouped.withColumn(name, share_percent(F.col(count_col), F.sum(count_col).over(window)))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Rows and share of all rows per star rating, rating ascending."""
    grouped = reviews.groupBy("star_rating").agg(_count().alias("count"))
    return _with_share(grouped, "count").orderBy("star_rating")


def sentiment_summary(reviews: DataFrame) -> DataFrame:
    """Rows and share per sentiment label, ordered Positive, Neutral, Negative."""
    grouped = reviews.groupBy("sentiment_label").agg(_count().alias("count"))
    rank = (
        F.when(F.col("sentiment_label") == "Positive", 0)
        .when(F.col("sentiment_label") == "Neutral", 1)
        .otherwise(2)
    )
    return _with_share(grouped, "count").orderBy(rank)


def verified_purchase_analysis(reviews: DataFrame) -> DataFrame:
    """Volume, mean rating, mean helpfulness and positive share per flag."""
    return (
        reviews.groupBy("verified_purchase")
        .agg(
            _count().alias("review_count"),
            rounded_mean("star_rating", 2).alias("average_rating"),
            mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
            positive_percent("star_rating", 2).alias("positive_review_percent"),
        )
        .orderBy(F.asc_nulls_first("verified_purchase"))
    )


def helpfulness_by_rating(reviews: DataFrame, min_votes: int = 10) -> DataFrame:
    """Per rating: rows with at least ``min_votes`` votes and their mean helpfulness."""
    return (
        reviews.where(F.col("total_votes") >= min_votes)
        .groupBy("star_rating")
        .agg(_count().alias("review_count"), mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"))
        .orderBy("star_rating")
    )


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    """Rows and mean rating per calendar month that has reviews."""
    return (
        reviews.groupBy(_year_month().alias("year_month"))
        .agg(_count().alias("review_count"), rounded_mean("star_rating", 2).alias("average_rating"))
        .orderBy("year_month")
    )


def _product_groups(reviews: DataFrame, count_name: str) -> DataFrame:
    return reviews.groupBy("product_id", "product_title").agg(
        _count().alias(count_name),
        rounded_mean("star_rating", 2).alias("average_rating"),
        F.sum("helpful_votes").cast("long").alias("total_helpful_votes"),
        mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
    )


def _ranked(groups: DataFrame, count_name: str, k: int, min_reviews: int) -> DataFrame:
    return (
        groups.where(F.col(count_name) >= min_reviews)
        .orderBy(F.desc(count_name), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_title"))
        .limit(k)
    )


def top_products(reviews: DataFrame, k: int = 20, min_reviews: int = 20, modulus: int = 7) -> DataFrame:
    """The ``k`` largest (product id, title) groups of the hash sample.

    Counts are of sampled rows, not scaled up. ``modulus=1`` ranks the
    whole table. Ties go by product id, then title, null first.
    """
    sample = reviews if modulus == 1 else hash_sample(reviews, modulus=modulus)
    return _ranked(_product_groups(sample, "sample_review_count"), "sample_review_count", k, min_reviews)


def top_products_full(reviews: DataFrame, k: int = 20, min_reviews: int = 20) -> DataFrame:
    """The ``k`` most reviewed (product id, title) groups over all rows."""
    return _ranked(_product_groups(reviews, "review_count"), "review_count", k, min_reviews)


VERIFIED_SUMMARY_SQL_TEXT = """
SELECT verified_purchase,
       COUNT(*) AS review_count,
       ROUND(AVG(star_rating), 2) AS average_rating,
       ROUND(CASE WHEN COUNT(helpfulness_ratio) > 0
                  THEN SUM(CAST(ROUND(helpfulness_ratio * 1000) AS BIGINT)) / (COUNT(helpfulness_ratio) * 1000.0D)
             END, 3) AS average_helpfulness
FROM {view}
GROUP BY verified_purchase
ORDER BY verified_purchase ASC NULLS FIRST
"""


def register_reviews(reviews: DataFrame, name: str = "reviews") -> None:
    """Register the clean table as a session-scoped view named ``name``."""
    reviews.createOrReplaceTempView(name)


def sql_verified_summary(spark: SparkSession, name: str = "reviews") -> DataFrame:
    """The verified-purchase summary (without positive share) in Spark SQL."""
    return spark.sql(VERIFIED_SUMMARY_SQL_TEXT.format(view=name))


def rating_counts_of_head(head: DataFrame) -> DataFrame:
    """Clean rows per rating of an already-cut head sample."""
    return clean_reviews(head).groupBy("star_rating").agg(_count().alias("review_count")).orderBy("star_rating")


def verified_means_of_head(head: DataFrame) -> DataFrame:
    """Rows and unrounded means per non-null flag of an already-cut head sample."""
    cleaned = clean_reviews(head, scale=None)
    return (
        cleaned.where(F.col("verified_purchase").isNotNull())
        .groupBy("verified_purchase")
        .agg(
            _count().alias("review_count"),
            F.avg("star_rating").alias("average_rating"),
            F.avg("helpfulness_ratio").alias("average_helpfulness"),
        )
        .orderBy("verified_purchase")
    )


def head_rollup(head: DataFrame) -> DataFrame:
    """Per (rating, verified flag) of the cleaned head sample: rows and the sums behind its means.

    Its size is bounded by ratings times flags, so both head reports can be
    derived from it after a single pass over the sample.
    """
    cleaned = clean_reviews(head, scale=None)
    return cleaned.groupBy("star_rating", "verified_purchase").agg(
        _count().alias("n"),
        F.sum(F.col("star_rating").cast("long")).alias("rating_sum"),
        F.count("helpfulness_ratio").alias("ratio_n"),
        F.sum("helpfulness_ratio").alias("ratio_sum"),
    )


def rating_counts_from_head_rollup(rollup: DataFrame) -> DataFrame:
    """The head rating distribution from :func:`head_rollup`."""
    return rollup.groupBy("star_rating").agg(F.sum("n").alias("review_count")).orderBy("star_rating")


def verified_means_from_head_rollup(rollup: DataFrame) -> DataFrame:
    """The head verified analysis (unrounded means) from :func:`head_rollup`."""
    grouped = (
        rollup.where(F.col("verified_purchase").isNotNull())
        .groupBy("verified_purchase")
        .agg(
            F.sum("n").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("ratio_n").alias("ratio_n"),
            F.sum("ratio_sum").alias("ratio_sum"),
        )
    )
    return grouped.select(
        "verified_purchase",
        "review_count",
        (F.col("rating_sum") / F.col("review_count")).alias("average_rating"),
        F.when(F.col("ratio_n") > 0, F.col("ratio_sum") / F.col("ratio_n")).alias("average_helpfulness"),
    ).orderBy("verified_purchase")


def head_rating_distribution(raw: DataFrame, n: int = 100_000, order_by: str = "line_no") -> DataFrame:
    """Clean rows per rating within the first ``n`` source records."""
    return rating_counts_of_head(head_sample(raw, n, order_by))


def head_verified_analysis(raw: DataFrame, n: int = 100_000, order_by: str = "line_no") -> DataFrame:
    """Within the first ``n`` records: rows and unrounded means per non-null flag."""
    return verified_means_of_head(head_sample(raw, n, order_by))


# The same query restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
_POSITIVE = half_up("COUNT(*) FILTER (WHERE star_rating >= 4) / COUNT(*) * 100", 2)
_RATING = half_up("AVG(star_rating)", 2)

DATASET_OVERVIEW_SQL = CLEAN_ROWS_CTE + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_reviews,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS unique_products,
       MIN(review_date) AS earliest_review, MAX(review_date) AS latest_review,
       {_RATING} AS overall_average_rating
FROM clean"""
RATING_DISTRIBUTION_SQL = CLEAN_ROWS_CTE + f"""
SELECT star_rating, CAST(COUNT(*) AS BIGINT) AS count,
       {half_up("COUNT(*) / (SELECT COUNT(*) FROM clean) * 100", 2)} AS percentage
FROM clean GROUP BY star_rating ORDER BY star_rating"""
SENTIMENT_SUMMARY_SQL = CLEAN_ROWS_CTE + f"""
SELECT sentiment_label, CAST(COUNT(*) AS BIGINT) AS count,
       {half_up("COUNT(*) / (SELECT COUNT(*) FROM clean) * 100", 2)} AS percentage
FROM clean GROUP BY sentiment_label"""
VERIFIED_PURCHASE_ANALYSIS_SQL = CLEAN_ROWS_CTE + f"""
SELECT verified_purchase, CAST(COUNT(*) AS BIGINT) AS review_count, {_RATING} AS average_rating,
       {ratio_mean()} AS average_helpfulness, {_POSITIVE} AS positive_review_percent
FROM clean GROUP BY verified_purchase"""
SQL_VERIFIED_SUMMARY_SQL = CLEAN_ROWS_CTE + f"""
SELECT verified_purchase, CAST(COUNT(*) AS BIGINT) AS review_count, {_RATING} AS average_rating,
       {ratio_mean()} AS average_helpfulness
FROM clean GROUP BY verified_purchase"""
HELPFULNESS_BY_RATING_SQL = CLEAN_ROWS_CTE + f"""
SELECT star_rating, CAST(COUNT(*) AS BIGINT) AS review_count, {ratio_mean()} AS average_helpfulness
FROM clean WHERE total_votes >= 10 GROUP BY star_rating"""
MONTHLY_REVIEW_TREND_SQL = CLEAN_ROWS_CTE + f"""
SELECT strftime(review_date, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS review_count,
       {_RATING} AS average_rating
FROM clean GROUP BY 1"""


def _top_products_sql(source: str, count_name: str) -> str:
    return f"""
SELECT product_id, product_title, CAST(COUNT(*) AS BIGINT) AS {count_name}, {_RATING} AS average_rating,
       CAST(SUM(helpful_votes) AS BIGINT) AS total_helpful_votes, {ratio_mean()} AS average_helpfulness
FROM {source} GROUP BY product_id, product_title HAVING COUNT(*) >= 20
ORDER BY {count_name} DESC, product_id ASC NULLS FIRST, product_title ASC NULLS FIRST LIMIT 20"""


TOP_PRODUCTS_SAMPLE_SQL = (
    CLEAN_ROWS_CTE + REVIEW_BUCKET_CTE + _top_products_sql("(SELECT * FROM bucketed WHERE bucket = 0)", "sample_review_count")
)
TOP_PRODUCTS_FULL_SQL = CLEAN_ROWS_CTE + _top_products_sql("clean", "review_count")

_HEAD_CLEAN = "(SELECT * FROM clean WHERE line_no IN (SELECT line_no FROM review_rows ORDER BY line_no LIMIT 100000))"
HEAD_RATING_DISTRIBUTION_SQL = CLEAN_ROWS_CTE + f"""
SELECT star_rating, CAST(COUNT(*) AS BIGINT) AS review_count FROM {_HEAD_CLEAN} GROUP BY star_rating"""
HEAD_VERIFIED_ANALYSIS_SQL = CLEAN_ROWS_CTE + f"""
SELECT verified_purchase, CAST(COUNT(*) AS BIGINT) AS review_count, AVG(star_rating) AS average_rating,
       AVG(CASE WHEN total_votes > 0 THEN CAST(helpful_votes AS DOUBLE) / total_votes END) AS average_helpfulness
FROM {_HEAD_CLEAN} WHERE verified_purchase IS NOT NULL GROUP BY verified_purchase"""
QUALITY_SUMMARY_SQL = CLEAN_ROWS_CTE + """
SELECT CAST((SELECT COUNT(*) FROM review_rows) AS BIGINT) AS raw_count,
       CAST((SELECT COUNT(*) FROM clean) AS BIGINT) AS valid_count,
       CAST((SELECT COUNT(*) FROM review_rows) - (SELECT COUNT(*) FROM clean) AS BIGINT) AS removed_count"""
