"""Reports kept current over the stream of clean feed records.

Each report is a streaming aggregation over the clean-record folder that
the ingest appends to. Spark keeps the per-group state (counts and sums)
in its state store, checkpointed with the query, so a restart resumes
from the last committed batch. The monthly trend, rating counts and
verified summary keep every group open -- a review dated years before its
delivery still updates its month -- and rewrite their small result table
on every trigger. The daily count has a lateness bound: records dated
more than the bound before their delivery are left out, and a day is
closed -- its count final -- once the latest review day seen is more than
the bound past it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.stats import mean_of_ratios, rounded_mean
from reviewlens.streaming.feed_ingest import IngestPaths, clean_record_schema


def clean_record_stream(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The clean records of an ingest, as a stream."""
    return spark.readStream.schema(clean_record_schema()).parquet(paths.clean)


def monthly_trend(records: DataFrame) -> DataFrame:
    return records.groupBy(F.date_format("review_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("review_count"), rounded_mean("star_rating", 2).alias("average_rating")
    )


def rating_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("star_rating").agg(F.count(F.lit(1)).alias("review_count"))


def verified_summary(records: DataFrame) -> DataFrame:
    return records.groupBy("verified_purchase").agg(
        F.count(F.lit(1)).alias("review_count"),
        rounded_mean("star_rating", 2).alias("average_rating"),
        mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
    )


RUNNING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_trend": monthly_trend,
    "rating_counts": rating_counts,
    "verified_summary": verified_summary,
}


def run_running_report(
    spark: SparkSession, paths: IngestPaths, build: Callable[[DataFrame], DataFrame], result_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Bring a running report up to date with every clean record so far; its current rows.

    Complete output mode rewrites the (small) result on each trigger, so the
    table always holds the report over all records seen.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    query = (
        build(clean_record_stream(spark, paths))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(result_dir)


def daily_counts(records: DataFrame, lateness_days: int = 180) -> DataFrame:
    """Reviews per review day, among records within the lateness bound.

    A record dated more than ``lateness_days`` before its own delivery is
    past the bound and left out, so once the stream has moved more than the
    bound past a day, no later record can change that day's count. The
    state is one row per calendar day.
    """
    in_bound = records.where(F.col("review_date") >= F.date_sub(F.to_date("delivered_at"), lateness_days))
    return in_bound.groupBy(F.col("review_date").alias("review_day")).agg(F.count(F.lit(1)).alias("review_count"))


def with_closed_days(days: DataFrame, lateness_days: int = 180) -> DataFrame:
    """Mark the days the stream has moved past: more than the bound before the latest day seen."""
    latest = F.max("review_day").over(Window.partitionBy())
    return days.withColumn("closed", F.col("review_day") < F.date_sub(latest, lateness_days))


def run_daily_counts(
    spark: SparkSession, paths: IngestPaths, result_dir: str, checkpoint_dir: str, lateness_days: int = 180,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Bring the daily counts up to date; every day so far with its count and whether it is closed.

    Each trigger rewrites the result (one row per day, a few thousand rows
    for decades of reviews) with the closed flag as of that trigger.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        with_closed_days(batch, lateness_days).write.mode("overwrite").parquet(result_dir)

    records = (
        spark.readStream.schema(clean_record_schema())
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(paths.clean)
    )
    query = (
        daily_counts(records, lateness_days)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(result_dir)
