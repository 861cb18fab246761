"""Jobs whose point is what they write: the clean table, CSV, head reports, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.id_filter import possible_rows, rows_with, rows_without
from reviewlens.operators import related_products, reports, screening, upserts, vote_history
from reviewlens.operators.sampling import head_sample
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.plans.versions import merge_rows, read_latest
from reviewlens.plans.workspace import fresh_folder, stable_folder, written
from reviewlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from reviewlens.sources.csv_sink import read_csv, write_report, write_table_csv
from reviewlens.sources.feed import distinct_lines, parse_lines
from reviewlens.sources.tables import read_review_feed, read_review_rows, read_vote_snapshots


def month_partitioned(reviews: DataFrame) -> DataFrame:
    """Clean reviews with their year_month, laid out for a month-partitioned write.

    The rebalance hint lets adaptive execution split a heavy month across
    several writer tasks and merge small ones, so file sizes stay even.
    """
    return (
        reviews.select(*CLEAN_COLUMNS)
        .withColumn("year_month", F.date_format("review_date", "yyyy-MM"))
        .hint("rebalance", "year_month")
    )


def write_clean_table(reviews: DataFrame, path: str) -> None:
    """Write clean reviews as Parquet partitioned by month (yyyy-MM); a rerun replaces it."""
    month_partitioned(reviews).write.mode("overwrite").partitionBy("year_month").parquet(path)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored in each month partition of a clean table."""
    return (
        spark.read.parquet(path)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("year_month")
    )


def clean_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the clean rows as a month-partitioned table; per-partition row counts."""
    path = stable_folder(spark, "clean-table", data_dir)
    write_clean_table(clean_reviews(read_review_rows(spark, data_dir)), path)
    return partition_counts(spark, path)


def csv_round_trip(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    """Write clean reviews as CSV with a header and read them back with the clean types."""
    write_table_csv(reviews.select(*CLEAN_COLUMNS), path)
    return read_csv(spark, path, CLEAN_SCHEMA)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows as read back from a fresh CSV folder."""
    return csv_round_trip(spark, clean_reviews(read_review_rows(spark, data_dir)), fresh_folder(spark, "csv-export"))


def run_head_reports(spark: SparkSession, raw: DataFrame, output_dir: str, n: int = 100_000) -> DataFrame:
    """Head-sample rating distribution and verified analysis, written as CSV; a manifest.

    The cut-off position is found once and the head rows are read with a
    narrow filter. One pass over them builds a rollup per (rating, flag),
    at most a few dozen rows whatever the source size, which is kept in
    memory while both reports and the manifest are derived from it.
    """
    from pyspark import StorageLevel

    output_dir = output_dir.rstrip("/")
    rollup = reports.head_rollup(head_sample(raw, n)).persist(StorageLevel.MEMORY_AND_DISK)
    built = {
        "head_rating_distribution": reports.rating_counts_from_head_rollup(rollup),
        "head_verified_analysis": reports.verified_means_from_head_rollup(rollup),
    }
    counts = []
    for name, report in built.items():
        write_report(report, f"{output_dir}/{name}")
        counts.append(report.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count"))
    manifest = counts[0].unionByName(counts[1])
    rows = manifest.collect()
    rollup.unpersist()
    return spark.createDataFrame(rows, manifest.schema)


def head_sample_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two head-sample reports of the first 100,000 records, written to one folder per source; a manifest."""
    return run_head_reports(spark, read_review_rows(spark, data_dir), stable_folder(spark, "head-reports", data_dir))


def clean_feed_records(lines: DataFrame) -> DataFrame:
    """Clean records of feed lines, with feed_file, line_no and delivered_at."""
    parsed = parse_lines(distinct_lines(lines), keep=("delivered_at",)).where("is_record")
    return clean_reviews(parsed, keep=("feed_file", "line_no", "delivered_at"))


def merge_reviews_table(spark: SparkSession, table_dir: str, source: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``source`` and ``updates`` into the current-reviews table at ``table_dir`` and return its rows.

    Rows added to the source or corrected in it since the last merge count
    like updates; reviews that it no longer has stay. Only the buckets of the
    table that hold a newer version are written, and none without one.
    """
    current = read_latest(spark, table_dir)
    newer = upserts.merge_versions(source, updates) if current is None else upserts.newer_versions(current, source, updates)
    return merge_rows(spark, table_dir, written(newer, "newer-reviews"), ["review_id"])


def _merged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = upserts.versions_from_rows(clean_reviews(read_review_rows(spark, data_dir), keep=("line_no",)))
    feed = upserts.versions_from_feed(clean_feed_records(read_review_feed(spark, data_dir)))
    return merge_reviews_table(spark, stable_folder(spark, "current-reviews", data_dir), rows, feed)


def current_reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every review after merging the feed into the stored reviews."""
    return _merged_reviews(spark, data_dir).select(*upserts.CURRENT_COLUMNS, "origin")


def merge_observations(spark: SparkSession, table_dir: str, snapshots: DataFrame) -> DataFrame:
    """Merge vote observations into the table of them at ``table_dir`` and return its rows."""
    observed = vote_history.vote_observations(snapshots.select("review_id", "captured_at", "helpful_votes", "total_votes"))
    stored = read_latest(spark, table_dir)
    if stored is not None:
        merged = vote_history.vote_observations(stored, observed)
        observed = merged.join(stored, merged.columns, "left_anti")
    return merge_rows(spark, table_dir, written(observed, "new-observations"), ["review_id", "captured_at"])


def _merged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_observations(spark, stable_folder(spark, "vote-observations", data_dir), read_vote_snapshots(spark, data_dir))


def merge_votes(spark: SparkSession, table_dir: str, clean_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Bring the stored votes of all reviews at ``table_dir`` up to date and return them.

    ``snapshots`` may hold all observations or only new ones; those older than
    what a review already has are ignored.
    """
    votes = upserts.vote_snapshot_upsert(clean_rows, snapshots)
    stored = read_latest(spark, table_dir)
    if stored is not None:
        held = stored.select("review_id", F.struct(*stored.columns).alias("held"))
        late = F.col("held.votes_as_of") > F.coalesce("votes_as_of", F.lit("0001-01-01").cast("timestamp_ntz"))
        same = F.struct(*votes.columns).eqNullSafe(F.col("held"))
        votes = votes.join(held, "review_id", "left").where(F.col("held").isNull() | ~(F.coalesce(late, F.lit(False)) | same)).drop("held")
    return merge_rows(spark, table_dir, written(votes, "newer-votes"), ["review_id"])


def vote_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current votes and helpfulness of every review, after merging the latest observations into the stored ones."""
    rows = clean_reviews(read_review_rows(spark, data_dir), keep=("line_no",))
    return merge_votes(spark, stable_folder(spark, "review-votes", data_dir), rows, read_vote_snapshots(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer, written to one table per source that a rerun replaces."""
    reviews = clean_reviews(read_review_rows(spark, data_dir))
    related = written(related_products.also_reviewed_products(reviews), "related-products")
    folder = stable_folder(spark, "recommendations", data_dir)
    related_products.product_recommendations(reviews, related).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def screen_reviews(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write the clean reviews that pass the screening to ``kept`` and the others, with their status, to ``set_aside``; all statuses."""
    statuses = written(screening.review_statuses(reviews), "review-statuses")
    aside = written(statuses.where("status != 'kept'").select("line_no", "status"), "lines-set-aside")
    # What is certainly set aside is dropped in place, so that its texts are shuffled once only, for their status.
    kept = possible_rows(reviews, statuses.where("status = 'kept'").select("line_no"), "line_no")
    rows_without(kept, aside.select("line_no"), "line_no").write.mode("overwrite").parquet(f"{output_dir}/kept")
    rows_with(reviews, aside, "line_no").write.mode("overwrite").parquet(f"{output_dir}/set_aside")
    return statuses


def screened_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of every product before and after screening; a rerun replaces the screened tables."""
    reviews = clean_reviews(read_review_rows(spark, data_dir), keep=("line_no", "review_body"))
    return screening.screened_product_ratings(screen_reviews(reviews, stable_folder(spark, "screened-reviews", data_dir)))


def review_vote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's vote counts as dated intervals, after merging the latest observations."""
    return vote_history.review_vote_history(_merged_observations(spark, data_dir))


REFRESHED_REPORTS = {
    "rating_distribution": reports.rating_distribution,
    "sentiment_summary": reports.sentiment_summary,
    "verified_purchase_analysis": reports.verified_purchase_analysis,
    "helpfulness_by_rating": reports.helpfulness_by_rating,
    "monthly_review_trend": reports.monthly_review_trend,
}


def refresh_reports(spark: SparkSession, current: DataFrame, output_dir: str) -> DataFrame:
    """Write the full-data reports of ``current`` reviews, one CSV folder each; their values in long form.

    Columns: report, group_value (the report row's first column), measure and value.
    """
    values = None
    for name, build in REFRESHED_REPORTS.items():
        report = build(current)
        write_report(report, f"{output_dir}/{name}")
        group, *measures = report.columns
        named = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        written = read_csv(spark, f"{output_dir}/{name}", report.schema)
        long = written.select(F.lit(name).alias("report"), F.col(group).cast("string").alias("group_value"), F.inline(F.array(*named)))
        values = long if values is None else values.unionByName(long)
    write_report(reports.top_products_full(current), f"{output_dir}/top_products_full")
    return values


def current_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new deliveries and vote observations, then recompute the reports on the current reviews."""
    voted = upserts.with_latest_votes(_merged_reviews(spark, data_dir), _merged_observations(spark, data_dir))
    folder = fresh_folder(spark, "voted-reviews")
    voted.write.parquet(folder)
    return refresh_reports(spark, spark.read.parquet(folder), stable_folder(spark, "current-reports", data_dir))
