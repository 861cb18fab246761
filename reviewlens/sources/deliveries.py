"""Delivered TSV files read as feed lines (feed_file, line_no, delivered_at, line).

Line numbers are assigned without sending a whole file to one task. Spark
reads each file in splits; every line gets an id that increases in read
order within its split. One small aggregate counts the lines of each
split, a window over those counts (a few rows per file) gives each split
the number of lines before it in its file, and a line's number is that
offset plus its position within the split. The result has the schema of
the feed-line table, so it feeds the scanner, the quality reports and the
stream ingest unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _name_below(source: str) -> Column:
    """A file's path below the folder that ``source`` names before any wildcard.

    Files of one name in different subfolders so stay apart. A source that is
    a single file gives its name, and one that can't be found in the file's
    path the whole path.
    """
    path = re.sub(r"^[\w+.-]+:(//[^/]*)?", "", source)
    folder = re.split(r"/[^/]*[*?\[{]", path)[0].rstrip("/")
    file_path = F.col("_metadata.file_path")
    found = F.locate(f"{folder}/", file_path)
    below = file_path.substr(found + len(folder) + 1, F.length(file_path))
    return F.when(found > 0, below).when(file_path.endswith(folder), F.col("_metadata.file_name")).otherwise(file_path)


def located_lines(text_lines: DataFrame, source: str) -> DataFrame:
    """Lines of a text-source DataFrame over ``source`` with their file and split (works on streams too)."""
    return text_lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        _name_below(source).alias("feed_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def positioned_lines(located: DataFrame) -> DataFrame:
    """:func:`located_lines` rows with an id that increases in read order within each split."""
    return located.withColumn("row_id", F.monotonically_increasing_id())


def number_lines(positioned: DataFrame) -> DataFrame:
    """Feed lines (feed_file, line_no, delivered_at, line) from :func:`positioned_lines` rows.

    The rows must come from one read of whole files, so that ids increase
    in read order within each split.
    """
    splits = positioned.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("split_lines")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("lines_before", F.coalesce(F.sum("split_lines").over(before), F.lit(0)))
    numbered = positioned.join(
        offsets.select("file_path", "block_start", "first_row_id", "lines_before"), ["file_path", "block_start"]
    )
    line_no = F.col("lines_before") + (F.col("row_id") - F.col("first_row_id")) + 1
    return numbered.select("feed_file", line_no.cast("int").alias("line_no"), "delivered_at", "line")


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the TSV files at ``path`` with 1-based line numbers per file.

    ``feed_file`` is the file's path below the folder read and ``delivered_at`` its modification
    time (as a timestamp without time zone). Blank lines are kept as empty
    text, as in the feed-line table.
    """
    return number_lines(positioned_lines(located_lines(spark.read.text(path), path)))
