"""Bounded-memory estimates for data too large for exact answers.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation well inside the promised 5%.
* Quantiles use Spark's mergeable percentile sketch; the returned values
  are taken from the data and their rank error is at most 1/accuracy of
  the group.
* Heavy products use the frequent-items sketch of ``approx_top_k``, one
  pass, fixed-size state per task, merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.stats import rounded_mean

# Relative standard deviation for HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile sketches (rank error <= n / accuracy).
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; its count error is a few
# ten-thousandths of the row count.
TOP_K_TRACKED = 10_000


def _count() -> Column:
    return F.count(F.lit(1))


def approx_dataset_overview(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The dataset overview with HyperLogLog distinct customers and products."""
    return reviews.agg(
        _count().alias("total_reviews"),
        F.approx_count_distinct("customer_id", rsd).alias("unique_customers"),
        F.approx_count_distinct("product_id", rsd).alias("unique_products"),
        F.min("review_date").alias("earliest_review"),
        F.max("review_date").alias("latest_review"),
        rounded_mean("star_rating", 2).alias("overall_average_rating"),
    )


def approx_monthly_reviewers(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct reviewers per month."""
    return (
        reviews.groupBy(F.date_format("review_date", "yyyy-MM").alias("year_month"))
        .agg(_count().alias("review_count"), F.approx_count_distinct("customer_id", rsd).alias("approx_reviewers"))
        .orderBy("year_month")
    )


def approx_vote_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per rating, among reviews with votes: count, median and 90th percentile of total votes."""
    quantiles = F.percentile_approx("total_votes", [0.5, 0.9], accuracy)
    return (
        reviews.where(F.col("total_votes") > 0)
        .groupBy("star_rating")
        .agg(_count().alias("voted_count"), quantiles.alias("q"))
        .select(
            "star_rating",
            "voted_count",
            F.col("q")[0].cast("int").alias("p50_total_votes"),
            F.col("q")[1].cast("int").alias("p90_total_votes"),
        )
        .orderBy("star_rating")
    )


def approx_top_products(reviews: DataFrame, support: float = 0.01, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Products holding at least ``support`` of all rows, with estimated counts.

    Reports items whose estimate reaches three quarters of the support; the
    sketch's error (well under a quarter of the support for the tracked
    size) keeps every product at or above the support in, and every
    product below half of it out.
    """
    k = int(2 / support) + 1
    summary = reviews.agg(
        _count().alias("n"),
        F.expr(f"approx_top_k(product_id, {k}, {tracked})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("item"))
        .select(F.col("item.item").alias("product_id"), F.col("item.count").cast("long").alias("estimated_count"), "n")
        .where(F.col("product_id").isNotNull() & (F.col("estimated_count") >= F.col("n") * (0.75 * support)))
        .select("product_id", "estimated_count")
    )
