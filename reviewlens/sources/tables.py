"""Reading the review tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_ROWS = "review_rows"
REVIEW_FEED = "review_feed"
VOTE_SNAPSHOTS = "vote_snapshots"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review records: line_no and the 15 source columns as text."""
    return read_table(spark, data_dir, REVIEW_ROWS)


def read_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered feed files."""
    return read_table(spark, data_dir, REVIEW_FEED)


def read_vote_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later observations of vote counts."""
    return read_table(spark, data_dir, VOTE_SNAPSHOTS)
