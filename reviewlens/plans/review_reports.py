"""The whole batch job: read the raw reviews, clean them once, write every report.

The raw source is read once. Every record is typed and flagged valid or
not, and the result is written as one Parquet table partitioned by the
flag, in a folder every executor can reach. Five reports come from one
small rollup of the clean side (see ``reviewlens.operators.rollup``); the
overview and the top products read the clean side themselves, and the SQL
summary is answered in SQL over the clean side registered as a view. The clean table
is the ``valid=true`` partitions; the quality summary comes from counting
both sides. Writing instead of caching keeps the job restartable -- a lost
executor costs the tasks it ran, not a recomputation from the raw text --
and each report then reads only the columns and partitions it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import reports, rollup
from reviewlens.operators.cleaning import (
    cast_review_types,
    fill_missing_votes,
    is_valid,
    select_review_columns,
    with_helpfulness,
    with_sentiment,
)
from reviewlens.plans.persisted import run_head_reports
from reviewlens.plans.workspace import stable_folder
from reviewlens.schema import CLEAN_COLUMNS, REVIEW_COLUMNS, SOURCE_COLUMNS
from reviewlens.sources.csv_sink import read_csv, write_report
from reviewlens.sources.tsv import read_reviews

# Reports of the job, in manifest order; all are written as CSV folders.
ALL_REPORTS: tuple[str, ...] = (
    "quality_summary",
    "dataset_overview",
    "rating_distribution",
    "sentiment_summary",
    "verified_purchase_analysis",
    "helpfulness_by_rating",
    "monthly_review_trend",
    "top_products_sample",
    "sql_verified_summary",
)


def read_source(spark: SparkSession, source: str, source_format: str = "parquet") -> DataFrame:
    """The raw source as its 15 text columns, bound by name.

    ``source_format`` is ``"parquet"``, or ``"tsv"`` for tab-separated text
    with a header.
    """
    if source_format not in ("parquet", "tsv"):
        raise ValueError(f"unknown source format: {source_format}")
    if source_format == "parquet":
        raw = spark.read.parquet(source)
        present = set(raw.columns)
        return raw.select(
            *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS]
        )
    return read_reviews(spark, source)


def write_validated_table(raw: DataFrame, path: str) -> None:
    """Write every raw record typed, flagged ``valid`` and partitioned by the flag.

    Valid records carry the clean columns; a rerun replaces the table. The
    rebalance lets adaptive execution size the files evenly.
    """
    typed = cast_review_types(select_review_columns(raw, REVIEW_COLUMNS))
    flagged = with_sentiment(with_helpfulness(fill_missing_votes(typed.withColumn("valid", is_valid()))))
    (
        flagged.select(*CLEAN_COLUMNS, "valid")
        .hint("rebalance")
        .write.mode("overwrite")
        .partitionBy("valid")
        .parquet(path)
    )


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean rows of a table written by :func:`write_validated_table`."""
    return spark.read.parquet(path).where(F.col("valid").cast("boolean")).select(*CLEAN_COLUMNS)


def quality_from_table(spark: SparkSession, path: str) -> DataFrame:
    """raw_count, valid_count and removed_count from the flagged table."""
    flagged = spark.read.parquet(path)
    valid = F.col("valid").cast("boolean")
    return flagged.agg(F.count(F.lit(1)).alias("raw_count"), F.count_if(valid).alias("valid_count")).select(
        "raw_count", "valid_count", (F.col("raw_count") - F.col("valid_count")).alias("removed_count")
    )


@dataclass
class ReportRun:
    """What a run of the job returns: the manifest and the printed summaries."""

    manifest: DataFrame
    quality_summary: DataFrame
    dataset_overview: DataFrame
    sql_verified_summary: DataFrame


def run_reports(
    spark: SparkSession,
    source: str,
    output_dir: str,
    table_dir: str | None = None,
    view_name: str = "clean_reviews",
    head_n: int | None = None,
    source_format: str = "parquet",
) -> ReportRun:
    """Run the batch job over ``source`` and write the reports to ``output_dir``.

    Each report goes to ``output_dir/<report>`` as CSV with a header, rows
    in report order; a rerun replaces the folders. The typed table goes to
    ``table_dir`` (default ``output_dir/_validated``). With ``head_n``, the
    head-sample rating distribution and verified analysis of the first
    ``head_n`` source records (which needs a ``line_no`` column) are
    written too and listed in the manifest.
    """
    output_dir = output_dir.rstrip("/")
    table_dir = table_dir or f"{output_dir}/_validated"
    write_validated_table(read_source(spark, source, source_format), table_dir)
    reviews = read_clean_table(spark, table_dir)
    reports.register_reviews(reviews, view_name)
    rollup_dir = f"{output_dir}/_rollup"
    rollup.report_rollup(reviews).write.mode("overwrite").parquet(rollup_dir)
    sums = spark.read.parquet(rollup_dir)
    built = {
        "quality_summary": quality_from_table(spark, table_dir),
        "dataset_overview": reports.dataset_overview(reviews),
        "rating_distribution": rollup.rating_distribution(sums),
        "sentiment_summary": rollup.sentiment_summary(sums),
        "verified_purchase_analysis": rollup.verified_purchase_analysis(sums),
        "helpfulness_by_rating": rollup.helpfulness_by_rating(sums),
        "monthly_review_trend": rollup.monthly_review_trend(sums),
        "top_products_sample": reports.top_products(reviews),
        "sql_verified_summary": reports.sql_verified_summary(spark, view_name),
    }
    written = {}
    for name in ALL_REPORTS:
        write_report(built[name], f"{output_dir}/{name}")
        written[name] = read_csv(spark, f"{output_dir}/{name}", built[name].schema)
    manifest = None
    for name in ALL_REPORTS:
        counted = written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        manifest = counted if manifest is None else manifest.unionByName(counted)
    if head_n is not None:
        raw = spark.read.parquet(source) if source_format == "parquet" else read_source(spark, source, source_format)
        manifest = manifest.unionByName(run_head_reports(spark, raw, output_dir, head_n))
    return ReportRun(manifest, written["quality_summary"], written["dataset_overview"], written["sql_verified_summary"])


def review_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job over ``review_rows`` of ``data_dir``, written to one folder per source; the manifest."""
    source = f"{data_dir.rstrip('/')}/review_rows.parquet"
    return run_reports(spark, source, stable_folder(spark, "review-reports", data_dir)).manifest
