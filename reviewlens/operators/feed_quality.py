"""Per-file quality of delivered feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.cleaning import cast_review_types, is_valid
from reviewlens.sources.feed import distinct_lines, parse_lines


def feed_file_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, record lines, clean and rejected records.

    One pass: lines are parsed and typed, and a single aggregate per file
    counts every kind of line.
    """
    parsed = cast_review_types(parse_lines(distinct_lines(lines), keep=("delivered_at",)))
    clean = F.col("is_record") & is_valid()
    counts = parsed.groupBy("feed_file").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if("is_blank").alias("blank_lines"),
        F.count_if("is_record").alias("record_lines"),
        F.count_if(clean).alias("clean_records"),
    )
    return counts.withColumn("rejected_records", F.col("record_lines") - F.col("clean_records")).orderBy("feed_file")


# Lateness thresholds in days before delivery, ascending.
LATENESS_DAYS: tuple[int, ...] = (30, 180, 365)


def feed_late_reviews(clean_records: DataFrame) -> DataFrame:
    """Per delivered file: clean records, and those dated more than 30, 180, 365 days before delivery.

    ``clean_records`` are clean feed records with feed_file and
    delivered_at. The counts show how late reviews arrive, which is what a
    stream's lateness bound must allow for.
    """
    age = F.datediff(F.to_date("delivered_at"), F.col("review_date"))
    return (
        clean_records.groupBy("feed_file")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.count(F.lit(1)).alias("record_count"),
            *[F.count_if(age > days).alias(f"late_{days}_days") for days in LATENESS_DAYS],
        )
        .orderBy("feed_file")
    )
