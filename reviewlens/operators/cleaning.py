"""From raw review records to the clean review table.

The raw table has the 15 source columns as text, where an empty string is
an empty field. Cleaning keeps the nine analysis columns by name, types
them, keeps rows that have a review id, a product id, a date and a rating
of 1 to 5, fills missing vote counts with 0 and derives the helpfulness
ratio and the rating-based sentiment label. Duplicates are kept. Every
step is a projection or a filter, so Catalyst fuses them into one
whole-stage-codegen span directly above the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.parsing import parse_date, parse_int, strict_value
from reviewlens.functions.sql_text import date_of, half_up, int_of
from reviewlens.schema import CLEAN_COLUMNS, DATE_COLUMNS, INT_COLUMNS, REVIEW_COLUMNS, SOURCE_COLUMNS

# The four validation rules, in report order.
INVALID_REASONS: tuple[str, ...] = ("missing_review_id", "missing_product_id", "bad_rating", "bad_date")


def _as_column(name: str) -> Column:
    """Raw column with empty strings read as null (text columns only)."""
    if name in SOURCE_COLUMNS:
        return F.nullif(F.col(name), F.lit("")).alias(name)
    return F.col(name)


def select_review_columns(
    raw: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Keep ``columns`` (then ``keep``) by name; empty text becomes null."""
    names = list(columns) + [c for c in keep if c not in columns]
    return raw.select(*[_as_column(c) for c in names])


def cast_review_types(projected: DataFrame, strict: bool = False) -> DataFrame:
    """Type ratings and vote counts as int and the review date as date.

    Malformed values become null; with ``strict=True`` the query fails on
    the first non-null value that does not type.
    """
    typed = {}
    for name in INT_COLUMNS:
        value = parse_int(F.col(name))
        typed[name] = strict_value(value, F.col(name), name) if strict else value
    for name in DATE_COLUMNS:
        value = parse_date(F.col(name))
        typed[name] = strict_value(value, F.col(name), name) if strict else value
    return projected.withColumns(typed)


def rule_failures() -> list[tuple[str, Column]]:
    """Each validation rule with a never-null column that is true on failure."""
    return [
        ("missing_review_id", F.col("review_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("bad_rating", F.coalesce(~F.col("star_rating").between(1, 5), F.lit(True))),
        ("bad_date", F.col("review_date").isNull()),
    ]


def invalid_reasons() -> Column:
    """Array of the validation rules a typed row breaks, in rule order."""
    tagged = [F.when(check, F.lit(reason)) for reason, check in rule_failures()]
    return F.filter(F.array(*tagged), lambda r: r.isNotNull())


def is_valid() -> Column:
    """True for typed rows that pass every validation rule (never null)."""
    return (
        F.col("review_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("review_date").isNotNull()
        & F.coalesce(F.col("star_rating").between(1, 5), F.lit(False))
    )


def filter_valid(typed: DataFrame) -> DataFrame:
    """Keep typed rows with review id, product id, date and a 1-5 rating."""
    return typed.where(is_valid())


def fill_missing_votes(typed: DataFrame) -> DataFrame:
    """Replace null helpful and total vote counts with 0."""
    return typed.withColumns(
        {
            "helpful_votes": F.coalesce(F.col("helpful_votes"), F.lit(0)),
            "total_votes": F.coalesce(F.col("total_votes"), F.lit(0)),
        }
    )


def helpfulness(helpful: Column, total: Column, scale: int | None = 3) -> Column:
    """``helpful / total`` when ``total > 0``, else null; not clamped."""
    ratio = helpful.cast("double") / total
    return F.when(total > 0, ratio if scale is None else F.round(ratio, scale))


def with_helpfulness(df: DataFrame, scale: int | None = 3) -> DataFrame:
    """Add ``helpfulness_ratio``; ``scale=None`` leaves it unrounded."""
    return df.withColumn(
        "helpfulness_ratio", helpfulness(F.col("helpful_votes"), F.col("total_votes"), scale)
    )


def sentiment(rating: Column) -> Column:
    """Positive for 4-5, Neutral for 3, Negative otherwise."""
    return (
        F.when(rating >= 4, F.lit("Positive"))
        .when(rating == 3, F.lit("Neutral"))
        .otherwise(F.lit("Negative"))
    )


def with_sentiment(df: DataFrame) -> DataFrame:
    """Add ``sentiment_label`` from ``star_rating`` alone."""
    return df.withColumn("sentiment_label", sentiment(F.col("star_rating")))


def required_present(raw: DataFrame) -> DataFrame:
    """Raw rows whose required fields are present (not null, not empty).

    Implied by validation; stated on the raw columns so the Parquet scan can
    apply it, and so rows without them skip typing altogether.
    """
    present = [
        F.col(c).isNotNull() & (F.col(c) != "")
        for c in ("review_id", "product_id", "star_rating", "review_date")
        if c in raw.columns and isinstance(raw.schema[c].dataType, T.StringType)
    ]
    condition = present[0]
    for more in present[1:]:
        condition = condition & more
    return raw.where(condition)


def clean_reviews(
    raw: DataFrame, strict: bool = False, scale: int | None = 3, keep: Sequence[str] = ()
) -> DataFrame:
    """The clean review table: the 11 clean columns, then ``keep``.

    ``keep`` names raw columns carried along unchanged (empty text as
    null), for reports that need, say, the category or the review body.
    """
    projected = select_review_columns(required_present(raw), REVIEW_COLUMNS, keep)
    cleaned = with_sentiment(
        with_helpfulness(fill_missing_votes(filter_valid(cast_review_types(projected, strict))), scale)
    )
    extra = [c for c in keep if c not in CLEAN_COLUMNS]
    return cleaned.select(*CLEAN_COLUMNS, *extra)


def typed_source(raw: DataFrame, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """The nine typed columns plus ``keep``, before validation."""
    return cast_review_types(select_review_columns(raw, REVIEW_COLUMNS, keep))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every raw row failing validation: line_no, raw review_id, reasons."""
    typed = typed_source(raw, keep=("line_no",))
    return (
        typed.select("line_no", "review_id", invalid_reasons().alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def invalid_reason_counts(raw: DataFrame) -> DataFrame:
    """Rows failing each validation rule; a row counts under every rule it breaks."""
    typed = typed_source(raw, keep=())
    counts = typed.agg(*[F.count_if(check).alias(reason) for reason, check in rule_failures()])
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("reason"), F.col(r).alias("row_count"))
                    for r in INVALID_REASONS
                ]
            )
        )
    )
    return stacked.where(F.col("row_count") > 0)


def malformed_values(raw: DataFrame) -> DataFrame:
    """Raw rating, vote and date values that are present but do not type."""
    parsers = {name: parse_int for name in INT_COLUMNS}
    parsers.update({name: parse_date for name in DATE_COLUMNS})
    entries = []
    for name in ("star_rating", "helpful_votes", "total_votes", "review_date"):
        value = F.nullif(F.col(name), F.lit(""))
        bad = value.isNotNull() & parsers[name](value).isNull()
        entries.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), value.alias("raw_value"))))
    exploded = raw.select("line_no", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return exploded.select("line_no", "e.column_name", "e.raw_value")


# The same query restated in SQL (DuckDB dialect) over the raw table ``review_rows``. The CTEs
# ``src`` (empty text as null), ``typed`` and ``clean`` restate the
# cleaning rules; the report queries elsewhere continue from them.

_TEXT = ", ".join(f"NULLIF({c}, '') AS {c}" for c in SOURCE_COLUMNS)
CLEAN_ROWS_CTE = f"""
WITH src AS (SELECT line_no, {_TEXT} FROM review_rows),
typed AS (
  SELECT line_no, marketplace, customer_id, review_id, product_id, product_parent, product_title,
         product_category, vine, review_headline, review_body, verified_purchase,
         {int_of("star_rating")} AS star_rating,
         {int_of("helpful_votes")} AS helpful_votes,
         {int_of("total_votes")} AS total_votes,
         {date_of("review_date")} AS review_date
  FROM src),
valid AS (
  SELECT * REPLACE (COALESCE(helpful_votes, 0) AS helpful_votes, COALESCE(total_votes, 0) AS total_votes)
  FROM typed
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL
    AND star_rating BETWEEN 1 AND 5),
clean AS (
  SELECT *,
         CASE WHEN total_votes > 0 THEN {half_up("CAST(helpful_votes AS DOUBLE) / total_votes", 3)} END
           AS helpfulness_ratio,
         CASE WHEN star_rating >= 4 THEN 'Positive' WHEN star_rating = 3 THEN 'Neutral' ELSE 'Negative' END
           AS sentiment_label
  FROM valid)
"""

_NINE = ", ".join(REVIEW_COLUMNS)
_ELEVEN = ", ".join(CLEAN_COLUMNS)

PROJECT_COLUMNS_SQL = CLEAN_ROWS_CTE + f"SELECT {_NINE} FROM src"
CAST_TYPES_SQL = CLEAN_ROWS_CTE + f"SELECT {_NINE} FROM typed"
VALID_REVIEWS_SQL = CLEAN_ROWS_CTE + f"""
SELECT {_NINE} FROM typed
WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL AND star_rating BETWEEN 1 AND 5"""
FILL_VOTES_SQL = CLEAN_ROWS_CTE + f"""
SELECT * REPLACE (COALESCE(helpful_votes, 0) AS helpful_votes, COALESCE(total_votes, 0) AS total_votes)
FROM (SELECT {_NINE} FROM typed)"""
HELPFULNESS_RATIO_SQL = CLEAN_ROWS_CTE + "SELECT review_id, helpful_votes, total_votes, helpfulness_ratio FROM clean"
SENTIMENT_LABEL_SQL = CLEAN_ROWS_CTE + "SELECT review_id, star_rating, sentiment_label FROM clean"
CLEAN_REVIEWS_SQL = CLEAN_ROWS_CTE + f"SELECT {_ELEVEN} FROM clean"

_REASONS = """list_filter([
    CASE WHEN review_id IS NULL THEN 'missing_review_id' END,
    CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
    CASE WHEN star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
    CASE WHEN review_date IS NULL THEN 'bad_date' END], lambda r: r IS NOT NULL)"""
INVALID_ROW_QUARANTINE_SQL = CLEAN_ROWS_CTE + f"""
SELECT line_no, review_id, reasons FROM (SELECT line_no, review_id, {_REASONS} AS reasons FROM typed)
WHERE len(reasons) > 0"""
INVALID_REASON_COUNTS_SQL = CLEAN_ROWS_CTE + f"""
SELECT reason, CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT unnest({_REASONS}) AS reason FROM typed)
GROUP BY reason"""
MALFORMED_VALUES_SQL = CLEAN_ROWS_CTE + f"""
SELECT line_no, column_name, raw_value FROM (
  SELECT line_no, 'star_rating' AS column_name, star_rating AS raw_value, {int_of("star_rating")} AS v FROM src
  UNION ALL SELECT line_no, 'helpful_votes', helpful_votes, {int_of("helpful_votes")} FROM src
  UNION ALL SELECT line_no, 'total_votes', total_votes, {int_of("total_votes")} FROM src
  UNION ALL SELECT line_no, 'review_date', review_date, CAST({date_of("review_date")} AS VARCHAR) FROM src)
WHERE raw_value IS NOT NULL AND v IS NULL"""
