"""Profiles of the raw source and of samples against the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.schema import SOURCE_COLUMNS
from reviewlens.functions.sql_text import half_up
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE


# Values longer than this many characters are de-duplicated by digest.
DIGEST_ABOVE = 64


def column_profile(raw: DataFrame) -> DataFrame:
    """Per source column: missing values, exact distinct values, longest value.

    Missing counts and longest values come from one narrow aggregate.
    Distinct values come from the table unpivoted to (column, value) pairs
    and de-duplicated with map-side partial aggregation. Values longer than
    ``DIGEST_ABOVE`` characters (review bodies, titles) travel through the
    shuffle as their SHA-256 digest, not their text, so the shuffle stays
    small even for the body column.
    """
    missing = raw.agg(
        *[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in SOURCE_COLUMNS]
    ).select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count")) for c in SOURCE_COLUMNS])
        )
    )
    lengths = raw.agg(
        *[F.max(F.length(F.nullif(F.col(c), F.lit("")))).cast("int").alias(c) for c in SOURCE_COLUMNS]
    ).select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("max_length")) for c in SOURCE_COLUMNS])
        )
    )
    pairs = raw.select(*SOURCE_COLUMNS).unpivot([], list(SOURCE_COLUMNS), "column_name", "value")
    present = pairs.where(F.col("value").isNotNull() & (F.col("value") != ""))
    key = F.when(F.length("value") > DIGEST_ABOVE, F.concat(F.lit("#"), F.sha2("value", 256))).otherwise(
        F.concat(F.lit("="), F.col("value"))
    )
    distinct_values = present.select("column_name", key.alias("value_key")).distinct()
    per_column = distinct_values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    order = F.array_position(F.array(*[F.lit(c) for c in SOURCE_COLUMNS]), F.col("column_name"))
    return (
        missing.join(lengths, "column_name").join(per_column, "column_name", "left")
        .select(
            "column_name",
            "missing_count",
            F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
            "max_length",
        )
        .orderBy(order)
    )


def head_sample_bias(head_clean: DataFrame, full_clean: DataFrame) -> DataFrame:
    """Verified-purchase mix of the head sample against all clean rows."""
    sides = head_clean.select("verified_purchase", F.lit(True).alias("in_head")).unionByName(
        full_clean.select("verified_purchase", F.lit(False).alias("in_head"))
    )
    grouped = sides.groupBy("verified_purchase").agg(
        F.count_if("in_head").alias("head_count"), F.count_if(~F.col("in_head")).alias("full_count")
    )
    everything = Window.partitionBy()

    def share(count: str):
        total = F.sum(count).over(everything)
        return F.when(total > 0, F.round(F.col(count) / total * 100, 2)).otherwise(F.lit(0.0))

    return grouped.select(
        "verified_purchase",
        "head_count",
        share("head_count").alias("head_share"),
        "full_count",
        share("full_count").alias("full_share"),
    ).orderBy(F.asc_nulls_first("verified_purchase"))


# The same query restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       CAST(COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS BIGINT) AS missing_count,
       CAST(COUNT(DISTINCT NULLIF({c}, '')) AS BIGINT) AS distinct_count,
       CAST(MAX(length(NULLIF({c}, ''))) AS INTEGER) AS max_length
FROM review_rows"""
    for c in SOURCE_COLUMNS
)
_HEAD_CLEAN = "(SELECT * FROM clean WHERE line_no IN (SELECT line_no FROM review_rows ORDER BY line_no LIMIT 100000))"
HEAD_SAMPLE_BIAS_SQL = CLEAN_ROWS_CTE + f""",
head AS (SELECT verified_purchase, COUNT(*) AS n FROM {_HEAD_CLEAN} GROUP BY ALL),
full_counts AS (SELECT verified_purchase, COUNT(*) AS n FROM clean GROUP BY ALL),
flags AS (SELECT verified_purchase FROM head UNION SELECT verified_purchase FROM full_counts)
SELECT f.verified_purchase,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS head_count,
       COALESCE({half_up("h.n / (SELECT SUM(n) FROM head) * 100", 2)}, 0.0) AS head_share,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS full_count,
       COALESCE({half_up("a.n / (SELECT SUM(n) FROM full_counts) * 100", 2)}, 0.0) AS full_share
FROM flags f
LEFT JOIN head h ON h.verified_purchase IS NOT DISTINCT FROM f.verified_purchase
LEFT JOIN full_counts a ON a.verified_purchase IS NOT DISTINCT FROM f.verified_purchase"""
