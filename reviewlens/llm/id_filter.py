"""Joins on document ids that leave most long texts where they are.

A bit filter of fixed size tells for nearly every row that its id is not among
the wanted ones. Only the other rows are shuffled to the exact join. However
many ids there are, the filter that reaches the executors stays the same size;
a full one costs time but no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the filter, each a bitmap of 2**15 bits (4 KB).
BITMAPS = 2048
BITS = 1 << 15


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(BITMAPS * BITS)) + 1


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``: false if the row's id is certainly not in ``ids``."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(_slot(key))).alias("_bits")
    bitmaps = ids.groupBy(F.bitmap_bucket_number(_slot(key)).alias("_bitmap")).agg(bits)
    place = F.bitmap_bit_position(_slot(key)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_own", F.bitmap_bucket_number(_slot(key)))
        .join(F.broadcast(bitmaps), F.col("_own") == F.col("_bitmap"), "left")
        .withColumn("_maybe", F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False)))
        .select(*rows.columns, "_maybe")
    )


def possible_rows(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose id is in ``ids``, and some others, without moving any row."""
    return _marked(rows, ids, key).where("_maybe").drop("_maybe")


def rows_with(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows that join with ``ids``, with the columns of both; ``ids`` should be a stored table."""
    return possible_rows(rows, ids, key).join(ids, key)


def rows_without(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose id is null or not in ``ids``, a stored table with one column."""
    marked = _marked(rows, ids, key)
    left = marked.where("_maybe").drop("_maybe").join(ids, key, "left_anti").select(rows.columns)
    return marked.where("not _maybe").drop("_maybe").unionByName(left)
