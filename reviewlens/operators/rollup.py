"""Several reports from one pass: a rollup of the clean table.

The rating distribution, sentiment summary, verified-purchase analysis,
its SQL form, helpfulness by rating and the monthly trend are all sums
over the same keys. One aggregate per (rating, verified flag, month,
well-voted) holds the row count, the rating sum, the count of positive
rows and the helpfulness sums (ratios as whole thousandths). Every report
then derives from this small table with the same arithmetic as its own
definition -- sums are exact integers, each mean is one division -- so the
values equal those of the report computed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.stats import share_percent


def report_rollup(reviews: DataFrame, min_votes: int = 10) -> DataFrame:
    """Sums per (star_rating, verified_purchase, year_month, well_voted)."""
    ratio = F.col("helpfulness_ratio")
    return reviews.groupBy(
        "star_rating",
        "verified_purchase",
        F.date_format("review_date", "yyyy-MM").alias("year_month"),
        (F.col("total_votes") >= min_votes).alias("well_voted"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("star_rating").cast("long")).alias("rating_sum"),
        F.count(ratio).alias("ratio_n"),
        F.sum(F.round(ratio * 1000).cast("long")).alias("ratio_thousandths"),
    )


def _mean(total: str, count: str, places: int):
    return F.round(F.when(F.col(count) > 0, F.col(total) / F.col(count)), places)


def _ratio_mean(places: int = 3):
    return F.round(
        F.when(F.col("ratio_n") > 0, F.col("ratio_thousandths") / (F.col("ratio_n") * F.lit(1000.0))), places
    )


def _totals(rollup: DataFrame, *keys) -> DataFrame:
    return rollup.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("ratio_n").alias("ratio_n"),
        F.sum("ratio_thousandths").alias("ratio_thousandths"),
        F.sum(F.when(F.col("star_rating") >= 4, F.col("n")).otherwise(0)).alias("positive_n"),
    )


def rating_distribution(rollup: DataFrame) -> DataFrame:
    grouped = _totals(rollup, "star_rating")
    return grouped.select(
        "star_rating",
        F.col("n").alias("count"),
        share_percent(F.col("n"), F.sum("n").over(Window.partitionBy())).alias("percentage"),
    ).orderBy("star_rating")


def sentiment_summary(rollup: DataFrame) -> DataFrame:
    label = (
        F.when(F.col("star_rating") >= 4, F.lit("Positive"))
        .when(F.col("star_rating") == 3, F.lit("Neutral"))
        .otherwise(F.lit("Negative"))
    )
    grouped = _totals(rollup.withColumn("sentiment_label", label), "sentiment_label")
    rank = F.when(F.col("sentiment_label") == "Positive", 0).when(F.col("sentiment_label") == "Neutral", 1).otherwise(2)
    return grouped.select(
        "sentiment_label",
        F.col("n").alias("count"),
        share_percent(F.col("n"), F.sum("n").over(Window.partitionBy())).alias("percentage"),
    ).orderBy(rank)


def verified_purchase_analysis(rollup: DataFrame) -> DataFrame:
    grouped = _totals(rollup, "verified_purchase")
    return grouped.select(
        "verified_purchase",
        F.col("n").alias("review_count"),
        _mean("rating_sum", "n", 2).alias("average_rating"),
        _ratio_mean(3).alias("average_helpfulness"),
        F.round(F.col("positive_n") / F.col("n") * 100, 2).alias("positive_review_percent"),
    ).orderBy(F.asc_nulls_first("verified_purchase"))


def sql_verified_summary(spark: SparkSession, rollup_view: str) -> DataFrame:
    """The verified summary answered in SQL over a registered rollup view."""
    return spark.sql(
        f"""
        SELECT verified_purchase,
               SUM(n) AS review_count,
               ROUND(SUM(rating_sum) / SUM(n), 2) AS average_rating,
               ROUND(CASE WHEN SUM(ratio_n) > 0
                          THEN SUM(ratio_thousandths) / (SUM(ratio_n) * 1000.0D) END, 3) AS average_helpfulness
        FROM {rollup_view}
        GROUP BY verified_purchase
        ORDER BY verified_purchase ASC NULLS FIRST
        """
    )


def helpfulness_by_rating(rollup: DataFrame) -> DataFrame:
    grouped = _totals(rollup.where(F.col("well_voted")), "star_rating")
    return grouped.select(
        "star_rating", F.col("n").alias("review_count"), _ratio_mean(3).alias("average_helpfulness")
    ).orderBy("star_rating")


def monthly_review_trend(rollup: DataFrame) -> DataFrame:
    grouped = _totals(rollup, "year_month")
    return grouped.select(
        "year_month", F.col("n").alias("review_count"), _mean("rating_sum", "n", 2).alias("average_rating")
    ).orderBy("year_month")
