"""Delivered feed files, held as one row per line.

Each delivery is a tab-separated file whose first line names its columns,
in any order and possibly with extra ones. Parsing is done on the JVM:

* a line is split into fields by one regular expression, applied with
  ``regexp_extract_all``; a field that starts with ``"`` runs to the next
  lone ``"`` followed by a tab or the line end, ``""`` inside it stands for
  one ``"``, and a field whose quote never closes takes the rest of the
  line;
* fields bind to names through the file's header: the header lines (one
  per file) are turned into the position of each review column, joined
  to the lines on ``feed_file``, and each column is picked by position.

A file delivered twice has its lines repeated exactly, so lines are
de-duplicated on (feed_file, line_no) before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.schema import REVIEW_COLUMNS, SOURCE_COLUMNS


# One field at a field start: a closed quoted field, an unclosed quoted
# field (rest of the line), or plain text up to the next tab. Possessive
# loops keep the match linear in the line length.
FIELD_PATTERN = r'(?<=^|\t)(?:"(?:[^"]|""|"(?![\t"]|$))*+"(?=\t|$)|"[\s\S]*+|[^\t]*+)'
CLOSED_QUOTED = r'^"(?:[^"]|""|"(?![\t"]|$))*+"$'


def split_tokens(line: Column) -> Column:
    """Raw field tokens of a TSV line, quotes still in place."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 0)


def token_value(token: Column) -> Column:
    """Value of one raw token: quotes removed, ``""`` unescaped, empty as null."""
    inner = token.substr(F.lit(2), F.length(token) - 2)
    text = (
        F.when(token.rlike(CLOSED_QUOTED), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(token.startswith('"'), token.substr(F.lit(2), F.length(token)))
        .otherwise(token)
    )
    return F.nullif(text, F.lit(""))


def split_fields(line: Column) -> Column:
    """Array of field values of a TSV line; empty fields are null."""
    return F.transform(split_tokens(line), token_value)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with exact repeats (a file delivered twice) removed."""
    return lines.dropDuplicates(["feed_file", "line_no"])


def header_names(lines: DataFrame) -> DataFrame:
    """One row per file: feed_file and its header's column names."""
    return (
        lines.where(F.col("line_no") == 1)
        .select("feed_file", F.split(F.col("line"), "\t").alias("names"))
        .dropDuplicates(["feed_file"])
    )


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file with the 1-based header position of each source column (0 if absent)."""
    names = header_names(lines)
    return names.select(
        "feed_file",
        F.size("names").alias("_header_width"),
        *[F.array_position(F.col("names"), c).cast("int").alias(f"_pos_{c}") for c in SOURCE_COLUMNS],
    )


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("delivered_at",)) -> DataFrame:
    """Every line of ``lines`` with flags and its fields bound by header name.

    Columns: feed_file, line_no, ``keep``, is_header, is_blank, is_record,
    field_count, header_width, unclosed_quote, then the 15 source columns
    (null for header and blank lines).
    ``lines`` must already be free of exact repeats.
    """
    positions = header_positions(lines)
    joined = lines.join(positions, "feed_file", "left")
    is_header = F.col("line_no") == 1
    is_blank = F.col("line") == ""
    is_record = ~is_header & ~is_blank
    # The split goes through a one-element explode: filters on the bound
    # columns are then pushed down only to the generator's output, and the
    # line is split once instead of once per column a filter touches.
    tokenized = joined.select(
        "feed_file", "line_no", *keep, "_header_width",
        is_header.alias("is_header"), is_blank.alias("is_blank"), is_record.alias("is_record"),
        F.explode(F.array(F.when(is_record, split_tokens(F.col("line"))))).alias("_tokens"),
        *[F.col(f"_pos_{c}") for c in SOURCE_COLUMNS],
    )
    unclosed = F.exists(F.col("_tokens"), lambda t: t.startswith('"') & ~t.rlike(CLOSED_QUOTED))
    with_fields = tokenized.select(
        "*",
        F.transform(F.col("_tokens"), token_value).alias("_fields"),
        F.size("_tokens").alias("field_count"),
        unclosed.alias("unclosed_quote"),
    )
    bound = [
        F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}"))).alias(c)
        for c in SOURCE_COLUMNS
    ]
    return with_fields.select(
        "feed_file", "line_no", *keep, "is_header", "is_blank", "is_record",
        "field_count", F.col("_header_width").alias("header_width"), "unclosed_quote", *bound,
    )


def tsv_scan(lines: DataFrame) -> DataFrame:
    """One text record per data line: feed_file, line_no and the 15 review columns."""
    parsed = parse_lines(distinct_lines(lines), keep=())
    return parsed.where("is_record").select("feed_file", "line_no", *SOURCE_COLUMNS)


def feed_header_check(lines: DataFrame) -> DataFrame:
    """Per file: header width, missing analysis columns, unknown columns, standard order."""
    names = header_names(lines)
    required = F.array(*[F.lit(c) for c in REVIEW_COLUMNS])
    standard = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    return names.select(
        "feed_file",
        F.size("names").cast("int").alias("column_count"),
        F.array_sort(F.array_except(required, F.col("names"))).alias("missing_columns"),
        F.filter(F.col("names"), lambda n: ~n.isin(*SOURCE_COLUMNS)).alias("extra_columns"),
        (F.col("names") == standard).alias("standard_order"),
    ).orderBy("feed_file")


# The same query restated in SQL (DuckDB dialect) over review_feed.
_REQUIRED = ", ".join(f"'{c}'" for c in REVIEW_COLUMNS)
_STANDARD = ", ".join(f"'{c}'" for c in SOURCE_COLUMNS)
FEED_HEADER_CHECK_SQL = f"""
WITH headers AS (SELECT DISTINCT feed_file, string_split(line, chr(9)) AS names FROM review_feed WHERE line_no = 1)
SELECT feed_file, CAST(len(names) AS INTEGER) AS column_count,
       list_sort(list_filter([{_REQUIRED}], lambda c: NOT list_contains(names, c))) AS missing_columns,
       list_filter(names, lambda n: NOT list_contains([{_STANDARD}], n)) AS extra_columns,
       names = [{_STANDARD}] AS standard_order
FROM headers"""
