"""Reproducible samples of the review table.

* The hash sample keeps the reviews whose review-id hash falls in one of
  ``modulus`` buckets; it is a narrow filter, needs no shuffle and picks the
  same rows on every run and every partitioning.
* The head sample keeps the first ``n`` raw records in source order. A
  plain ``orderBy().limit(n)`` would pull the top ``n`` wide rows of every
  partition into one task; instead the cut-off position is found on the
  single ordering column by histogram refinement, and the rows are then
  selected with a narrow filter that also prunes Parquet row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.hashing import review_bucket
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE, _as_column
from reviewlens.schema import CLEAN_COLUMNS, SOURCE_COLUMNS

# Buckets per refinement pass of the head cut-off, and the number of
# positions left in range below which the exact top-n step takes over.
HEAD_BUCKETS = 1000
HEAD_EXACT_BELOW = 1_000_000


def hash_sample(reviews: DataFrame, key: str = "review_id", modulus: int = 7, bucket: int = 0) -> DataFrame:
    """Rows whose ``key`` hash lies in ``bucket`` of ``modulus`` buckets."""
    return reviews.where(review_bucket(key, modulus) == bucket)


def hash_bucket_sizes(reviews: DataFrame, key: str = "review_id", modulus: int = 7) -> DataFrame:
    """Rows per hash bucket; the counts sum to the table's row count."""
    return (
        reviews.groupBy(review_bucket(key, modulus).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("bucket")
    )


def _null_empty_text(raw: DataFrame) -> DataFrame:
    return raw.select(*[_as_column(c) for c in raw.columns])


def _head_cutoff(raw: DataFrame, position: str, n: int) -> object | None:
    """Largest ``position`` among the ``n`` smallest, or None if all rows qualify.

    For integer positions the answer is narrowed by histograms: each pass
    counts the rows of the current range in ``HEAD_BUCKETS`` equal buckets
    (one small aggregate; at most that many rows reach the driver) and keeps
    the bucket where the running count reaches ``n``. Once few positions
    remain in range, an exact top-n over them finishes. Every pass reads
    one column, and its range filter prunes Parquet row groups.
    """
    column = F.col(position)
    total = raw.count()
    if total <= n:
        return None
    if not isinstance(raw.schema[position].dataType, T.IntegralType):
        return raw.select(column).orderBy(column).limit(n).agg(F.max(column)).first()[0]
    low, high = raw.agg(F.min(column), F.max(column)).first()
    before, in_range = 0, total
    while in_range > HEAD_EXACT_BELOW and high > low:
        width = -(-(high - low + 1) // HEAD_BUCKETS)
        bucket = F.floor((column - F.lit(low)) / F.lit(width)).cast("long")
        counts = (
            raw.where(column.between(low, high))
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("bucket")
            .collect()
        )
        for row in counts:
            if before + row.rows >= n:
                low, high = low + row.bucket * width, min(high, low + (row.bucket + 1) * width - 1)
                in_range = row.rows
                break
            before += row.rows
    remaining = n - before
    candidates = raw.where(column.between(low, high)).select(column)
    return candidates.orderBy(column).limit(remaining).agg(F.max(column)).first()[0]


def head_sample(raw: DataFrame, n: int = 100_000, order_by: str = "line_no") -> DataFrame:
    """The ``n`` raw records with the smallest ``order_by`` (all if fewer).

    ``order_by`` must be unique, as a source position is. Taken before any
    cleaning, so invalid and repeated records are included. Empty text
    fields read as null, as everywhere else.
    """
    cutoff = _head_cutoff(raw, order_by, n)
    head = raw if cutoff is None else raw.where(F.col(order_by) <= F.lit(cutoff))
    return _null_empty_text(head)


def head_sample_ordered(raw: DataFrame, n: int = 100_000, order_by: str = "source_position") -> DataFrame:
    """Head sample for sources whose position is a (file, block, row) struct.

    Used for files read without a line number (see
    ``reviewlens.sources.tsv.read_reviews_in_order``). Rows are counted per
    (file, split); cumulative counts over that small table give each split
    the number of rows before it in source order, and a row's position is
    that offset plus its place within the split. The first ``n`` positions
    are then selected with a narrow filter, so no task receives more than
    its own rows.
    """
    file, block, row = (F.col(f"{order_by}.{f}") for f in ("file", "block", "row"))
    splits = raw.groupBy(file.alias("_file"), block.alias("_block")).agg(
        F.min(row).alias("_first_row"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).where(
        F.col("_before") < n
    )
    keyed = raw.withColumns({"_file": file, "_block": block})
    joined = keyed.join(offsets.select("_file", "_block", "_first_row", "_before"), ["_file", "_block"])
    position = F.col("_before") + (row - F.col("_first_row"))
    head = joined.where(position < n).drop("_file", "_block", "_first_row", "_before")
    return _null_empty_text(head)


# The same query restated in SQL (DuckDB dialect). Spark's Murmur3 of an ASCII review id, restated
# in SQL: little-endian 4-byte words, then each remaining byte as a word
# of its own, seed 42, finalised with the byte length.
_M32 = "4294967296"
_BYTE = "ascii(substr(review_id, {i}, 1))"
_WORD = " + ".join(f"{256 ** j} * {_BYTE.format(i=f'4 * i + {j + 1}')}" for j in range(4))
REVIEW_BUCKET_CTE = f""",
hash_words AS (
  SELECT review_id, strlen(review_id) AS n_bytes,
         list_concat(
           list_transform(range(strlen(review_id) // 4), lambda i: CAST({_WORD} AS HUGEINT)),
           list_transform(range(strlen(review_id) - strlen(review_id) % 4, strlen(review_id)),
                          lambda i: CAST({_BYTE.format(i='i + 1')} AS HUGEINT))) AS words
  FROM (SELECT DISTINCT review_id FROM clean)),
hash_keys AS (
  SELECT review_id, n_bytes,
         list_transform(words, lambda w: (
            ((w * 3432918353) % {_M32}) * 32768 % {_M32} + ((w * 3432918353) % {_M32}) // 131072
         ) * 461845907 % {_M32}) AS keys
  FROM hash_words),
hash_mixed AS (
  SELECT review_id, xor(list_reduce(list_prepend(CAST(42 AS HUGEINT), keys), lambda h, k:
           ((xor(h, k) * 8192 % {_M32} + xor(h, k) // 524288) * 5 + 3864292196) % {_M32}),
           CAST(n_bytes AS HUGEINT)) AS h0
  FROM hash_keys),
hash_final AS (
  SELECT review_id, xor(h0, h0 // 65536) * 2246822507 % {_M32} AS h1 FROM hash_mixed),
hash_final2 AS (
  SELECT review_id, xor(h1, h1 // 8192) * 3266489909 % {_M32} AS h2 FROM hash_final),
review_hash AS (
  SELECT review_id,
         CAST(CASE WHEN xor(h2, h2 // 65536) >= 2147483648 THEN xor(h2, h2 // 65536) - {_M32}
                   ELSE xor(h2, h2 // 65536) END AS BIGINT) AS spark_hash
  FROM hash_final2),
bucketed AS (
  SELECT clean.*, CAST(((spark_hash % 7) + 7) % 7 AS INTEGER) AS bucket
  FROM clean JOIN review_hash USING (review_id))
"""

HASH_SAMPLE_SQL = CLEAN_ROWS_CTE + REVIEW_BUCKET_CTE + f"SELECT {', '.join(CLEAN_COLUMNS)} FROM bucketed WHERE bucket = 0"
HASH_BUCKET_SIZES_SQL = CLEAN_ROWS_CTE + REVIEW_BUCKET_CTE + """
SELECT bucket, CAST(COUNT(*) AS BIGINT) AS review_count FROM bucketed GROUP BY bucket"""
HEAD_SAMPLE_SQL = CLEAN_ROWS_CTE + f"""
SELECT line_no, {', '.join(SOURCE_COLUMNS)} FROM src ORDER BY line_no LIMIT 100000"""
