"""Matches delivered reviews with the first votes they are seen to receive, from two streams.

Reviews and vote observations arrive in any order, and either can come first.
Both streams are joined into one, and an aggregation keeps what is known of
each review in Spark's state store: its deliveries and its distinct usable
observations. A late observation can therefore still become a review's first.
Each batch writes the reviews that it touched; the latest batch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.streaming.feed_ingest import IngestPaths
from reviewlens.streaming.running_reports import clean_record_stream

MAX_DAYS = 90
OBSERVATION_SCHEMA = "review_id string, captured_at timestamp_ntz, helpful_votes int, total_votes int"


def first_votes(records: DataFrame, observations: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Each record with the earliest votes observed from its delivery to ``max_days`` days later.

    Observations without votes do not count. Of simultaneous ones the one with
    more votes, then more helpful votes, wins. Records without a match have nulls.
    """
    delivered = records.select("review_id", F.struct("feed_file", "line_no", "delivered_at").alias("record"))
    usable = observations.where("helpful_votes is not null and total_votes > 0").select(
        "review_id", F.struct("captured_at", (-F.col("total_votes")).alias("fewer"), (-F.col("helpful_votes")).alias("less_helpful")).alias("seen")
    )
    in_time = f"s.captured_at >= record.delivered_at and s.captured_at <= record.delivered_at + interval {max_days} days"
    return (
        delivered.unionByName(usable, allowMissingColumns=True)
        .groupBy("review_id")
        .agg(F.collect_set("record").alias("records"), F.collect_set("seen").alias("seen"))
        .select("review_id", "seen", F.explode("records").alias("record"))
        .select("review_id", "record.*", F.expr(f"array_min(filter(seen, s -> {in_time}))").alias("first"))
        .select(
            "feed_file", "line_no", "review_id", "delivered_at", F.col("first.captured_at").alias("votes_at"),
            (-F.col("first.less_helpful")).alias("helpful_votes"), (-F.col("first.fewer")).alias("total_votes"),
        )
    )


def run_first_votes(spark: SparkSession, paths: IngestPaths, votes_dir: str, result_dir: str, checkpoint_dir: str, max_days: int = MAX_DAYS) -> DataFrame:
    """Take in all new reviews of an ingest and new observations in ``votes_dir``; every review so far with its first votes."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")

    observations = spark.readStream.schema(OBSERVATION_SCHEMA).parquet(votes_dir)
    query = (
        first_votes(clean_record_stream(spark, paths), observations, max_days)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    results = spark.read.parquet(result_dir)
    key = ["feed_file", "line_no"]
    rest = [name for name in results.columns if name not in (*key, "batch")]
    latest = results.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch").alias("latest"))
    return latest.select(*key, "latest.*")
