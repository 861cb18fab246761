"""Reports that cross the review table along a second dimension.

Year, month, verified flag, rating, vine flag, category, review length and
review age. All are grouped aggregates over the clean rows (optionally with
one extra raw column kept), so each shuffles one partial row per group and
task. Shares within a group divide by a window sum over the aggregated
rows, partitioned by the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.stats import mean_of_ratios, positive_percent, rounded_mean, share_percent
from reviewlens.functions.sql_text import half_up, ratio_mean
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE


def _count() -> Column:
    return F.count(F.lit(1))


def _share_within(grouped: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    return grouped.withColumn("percentage", share_percent(F.col("review_count"), F.sum("review_count").over(window)))


def year_month(column: str = "review_date") -> Column:
    return F.date_format(F.col(column), "yyyy-MM")


def yearly_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Rows per (year, rating) and the rating's share of the year."""
    grouped = reviews.groupBy(F.year("review_date").alias("review_year"), "star_rating").agg(
        _count().alias("review_count")
    )
    return _share_within(grouped, ["review_year"]).orderBy("review_year", "star_rating")


def verified_rating_crosstab(reviews: DataFrame) -> DataFrame:
    """Rows per (flag, rating) and the rating's share within the flag."""
    grouped = reviews.groupBy("verified_purchase", "star_rating").agg(_count().alias("review_count"))
    return _share_within(grouped, ["verified_purchase"]).orderBy(
        F.asc_nulls_first("verified_purchase"), "star_rating"
    )


def monthly_sentiment_trend(reviews: DataFrame) -> DataFrame:
    """Rows per (month, sentiment label) and the label's share of the month."""
    grouped = reviews.groupBy(year_month().alias("year_month"), "sentiment_label").agg(
        _count().alias("review_count")
    )
    return _share_within(grouped, ["year_month"]).orderBy("year_month", "sentiment_label")


def monthly_trend_by_verified(reviews: DataFrame) -> DataFrame:
    """Rows and mean rating per (month, verified flag)."""
    return (
        reviews.groupBy(year_month().alias("year_month"), "verified_purchase")
        .agg(_count().alias("review_count"), rounded_mean("star_rating", 2).alias("average_rating"))
        .orderBy("year_month", F.asc_nulls_first("verified_purchase"))
    )


def helpfulness_by_verified_and_rating(reviews: DataFrame, min_votes: int = 10) -> DataFrame:
    """Mean helpfulness of well-voted rows per (verified flag, rating)."""
    return (
        reviews.where(F.col("total_votes") >= min_votes)
        .groupBy("verified_purchase", "star_rating")
        .agg(_count().alias("review_count"), mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"))
        .orderBy(F.asc_nulls_first("verified_purchase"), "star_rating")
    )


def vote_weighted_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per rating: pooled helpful/total votes against the mean per-review ratio."""
    grouped = reviews.groupBy("star_rating").agg(
        _count().alias("review_count"),
        F.sum("helpful_votes").cast("long").alias("helpful_votes"),
        F.sum("total_votes").cast("long").alias("total_votes"),
        mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
    )
    pooled = F.when(F.col("total_votes") > 0, F.round(F.col("helpful_votes") / F.col("total_votes"), 3))
    return grouped.select(
        "star_rating", "review_count", "helpful_votes", "total_votes",
        pooled.alias("pooled_helpfulness"), "average_helpfulness",
    ).orderBy("star_rating")


# Review-length buckets in words: (label, smallest word count), ascending.
LENGTH_BUCKETS: tuple[tuple[str, int], ...] = (
    ("0", 0),
    ("1-24", 1),
    ("25-49", 25),
    ("50-99", 50),
    ("100-249", 100),
    ("250+", 250),
)


def word_count(text: Column) -> Column:
    """Maximal runs of non-white-space characters; 0 for null or empty text."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0))


def length_bucket(words: Column) -> Column:
    expr = None
    for label, low in reversed(LENGTH_BUCKETS):
        expr = F.when(words >= low, F.lit(label)) if expr is None else expr.when(words >= low, F.lit(label))
    return expr


def helpfulness_by_review_length(reviews_with_body: DataFrame) -> DataFrame:
    """Per length bucket: rows, rows with votes and mean helpfulness."""
    rank = F.array_position(F.array(*[F.lit(label) for label, _ in LENGTH_BUCKETS]), F.col("length_bucket"))
    return (
        reviews_with_body.groupBy(length_bucket(word_count(F.col("review_body"))).alias("length_bucket"))
        .agg(
            _count().alias("review_count"),
            F.count_if(F.col("total_votes") > 0).alias("voted_count"),
            mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
        )
        .orderBy(rank)
    )


def whole_years(start: Column, end: Column) -> Column:
    """Largest y with start + y years on or before end (29 Feb + 1 year is 28 Feb)."""
    years = F.year(end) - F.year(start)
    return F.when(F.add_months(start, years * 12) > end, years - 1).otherwise(years)


def helpfulness_by_review_age(reviews: DataFrame) -> DataFrame:
    """Per whole years before the latest review: rows, mean votes, mean helpfulness."""
    latest = reviews.select(F.max("review_date")).scalar()
    aged = reviews.withColumn("age_years", whole_years(F.col("review_date"), latest).cast("int"))
    return (
        aged.groupBy("age_years")
        .agg(
            _count().alias("review_count"),
            rounded_mean("total_votes", 2).alias("average_total_votes"),
            mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
        )
        .orderBy("age_years")
    )


def _segment_summary(reviews: DataFrame, key: str) -> DataFrame:
    return (
        reviews.groupBy(key)
        .agg(
            _count().alias("review_count"),
            rounded_mean("star_rating", 2).alias("average_rating"),
            mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
            positive_percent("star_rating", 2).alias("positive_review_percent"),
        )
        .orderBy(F.asc_nulls_first(key))
    )


def vine_review_analysis(reviews_with_vine: DataFrame) -> DataFrame:
    """Invited-programme reviews against the rest: volume, rating, helpfulness, positive share."""
    return _segment_summary(reviews_with_vine, "vine")


def category_summary(reviews_with_category: DataFrame) -> DataFrame:
    """Per product category: rows, distinct products, mean rating, positive share."""
    return (
        reviews_with_category.groupBy("product_category")
        .agg(
            _count().alias("review_count"),
            F.count_distinct("product_id").alias("product_count"),
            rounded_mean("star_rating", 2).alias("average_rating"),
            positive_percent("star_rating", 2).alias("positive_review_percent"),
        )
        .orderBy(F.asc_nulls_first("product_category"))
    )


# The same query restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
_RATING = half_up("AVG(star_rating)", 2)
_POSITIVE = half_up("COUNT(*) FILTER (WHERE star_rating >= 4) / COUNT(*) * 100", 2)
_MONTH = "strftime(review_date, '%Y-%m')"


YEARLY_RATING_DISTRIBUTION_SQL = CLEAN_ROWS_CTE + f""",
grouped AS (SELECT CAST(year(review_date) AS INTEGER) AS review_year, star_rating, CAST(COUNT(*) AS BIGINT) AS review_count
            FROM clean GROUP BY 1, 2)
SELECT review_year, star_rating, review_count,
       {half_up("review_count / SUM(review_count) OVER (PARTITION BY review_year) * 100", 2)} AS percentage
FROM grouped"""
VERIFIED_RATING_CROSSTAB_SQL = CLEAN_ROWS_CTE + f""",
grouped AS (SELECT verified_purchase, star_rating, CAST(COUNT(*) AS BIGINT) AS review_count FROM clean GROUP BY 1, 2)
SELECT verified_purchase, star_rating, review_count,
       {half_up("review_count / SUM(review_count) OVER (PARTITION BY verified_purchase) * 100", 2)} AS percentage
FROM grouped"""
MONTHLY_SENTIMENT_TREND_SQL = CLEAN_ROWS_CTE + f""",
grouped AS (SELECT {_MONTH} AS year_month, sentiment_label, CAST(COUNT(*) AS BIGINT) AS review_count
            FROM clean GROUP BY 1, 2)
SELECT year_month, sentiment_label, review_count,
       {half_up("review_count / SUM(review_count) OVER (PARTITION BY year_month) * 100", 2)} AS percentage
FROM grouped"""
MONTHLY_TREND_BY_VERIFIED_SQL = CLEAN_ROWS_CTE + f"""
SELECT {_MONTH} AS year_month, verified_purchase, CAST(COUNT(*) AS BIGINT) AS review_count, {_RATING} AS average_rating
FROM clean GROUP BY 1, 2"""
HELPFULNESS_BY_VERIFIED_AND_RATING_SQL = CLEAN_ROWS_CTE + f"""
SELECT verified_purchase, star_rating, CAST(COUNT(*) AS BIGINT) AS review_count, {ratio_mean()} AS average_helpfulness
FROM clean WHERE total_votes >= 10 GROUP BY 1, 2"""
VOTE_WEIGHTED_HELPFULNESS_SQL = CLEAN_ROWS_CTE + f"""
SELECT star_rating, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(SUM(helpful_votes) AS BIGINT) AS helpful_votes, CAST(SUM(total_votes) AS BIGINT) AS total_votes,
       CASE WHEN SUM(total_votes) > 0 THEN {half_up("CAST(SUM(helpful_votes) AS DOUBLE) / SUM(total_votes)", 3)} END
         AS pooled_helpfulness,
       {ratio_mean()} AS average_helpfulness
FROM clean GROUP BY star_rating"""
HELPFULNESS_BY_REVIEW_LENGTH_SQL = CLEAN_ROWS_CTE + f""",
sized AS (SELECT *, COALESCE(len(regexp_extract_all(review_body, '\\S+')), 0) AS words FROM clean)
SELECT CASE WHEN words >= 250 THEN '250+' WHEN words >= 100 THEN '100-249' WHEN words >= 50 THEN '50-99'
            WHEN words >= 25 THEN '25-49' WHEN words >= 1 THEN '1-24' ELSE '0' END AS length_bucket,
       CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(*) FILTER (WHERE total_votes > 0) AS BIGINT) AS voted_count,
       {ratio_mean()} AS average_helpfulness
FROM sized GROUP BY 1"""
HELPFULNESS_BY_REVIEW_AGE_SQL = CLEAN_ROWS_CTE + f""",
latest AS (SELECT MAX(review_date) AS d FROM clean),
aged AS (
  SELECT clean.*, CAST(CASE WHEN review_date + to_years(CAST(year(d) - year(review_date) AS INTEGER)) > d
                            THEN year(d) - year(review_date) - 1 ELSE year(d) - year(review_date) END AS INTEGER)
                  AS age_years
  FROM clean, latest)
SELECT age_years, CAST(COUNT(*) AS BIGINT) AS review_count, {half_up("AVG(total_votes)", 2)} AS average_total_votes,
       {ratio_mean()} AS average_helpfulness
FROM aged GROUP BY age_years"""
VINE_REVIEW_ANALYSIS_SQL = CLEAN_ROWS_CTE + f"""
SELECT vine, CAST(COUNT(*) AS BIGINT) AS review_count, {_RATING} AS average_rating,
       {ratio_mean()} AS average_helpfulness, {_POSITIVE} AS positive_review_percent
FROM clean GROUP BY vine"""
CATEGORY_SUMMARY_SQL = CLEAN_ROWS_CTE + f"""
SELECT product_category, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count, {_RATING} AS average_rating,
       {_POSITIVE} AS positive_review_percent
FROM clean GROUP BY product_category"""
