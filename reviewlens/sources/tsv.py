"""The tab-separated review source.

A header names the columns; ``"`` is both quote and escape, every value is
read as text and bound to its column by the header name, never by
position. Reading with an explicit 15-field schema would bind by position
and misread a file whose columns come in another order, so the reader lets
the header decide and then selects by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.schema import SOURCE_COLUMNS

TSV_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The TSV files at ``path`` under their common header; fails if a file has another one."""
    names = spark.read.options(**TSV_OPTIONS).csv(path).schema
    return spark.read.options(**TSV_OPTIONS, enforceSchema="false").schema(names).csv(path)


def read_reviews(spark: SparkSession, path: str, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Read a TSV review source; ``columns`` chosen by header name, all as text.

    Columns named in ``columns`` but absent from the header come back null.
    A ``line_no`` is not available from split files, so callers that need
    source order use :func:`with_source_position` on the result.
    """
    raw = _read_tsv(spark, path)
    present = set(raw.columns)
    return raw.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    )


def read_reviews_in_order(spark: SparkSession, path: str, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """As :func:`read_reviews`, with a ``source_position`` that follows file order.

    The position is (file path, split start, row id within the split), taken
    at the scan, so it orders records as they appear in the files.
    """
    raw = _read_tsv(spark, path)
    present = set(raw.columns)
    return raw.select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("source_position"),
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns],
    )


def write_reviews_tsv(df: DataFrame, path: str) -> None:
    """Write review records as TSV with a header (the source's own dialect)."""
    (
        df.write.mode("overwrite")
        .options(header="true", sep="\t", quote='"', escape='"', encoding="UTF-8")
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
