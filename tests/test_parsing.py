"""Typing rules for ratings, vote counts and dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.parsing import parse_date, parse_int
from reviewlens.operators.breakdowns import whole_years, word_count

INTS = [
    (" 5", 5), ("5 ", 5), ("+5", 5), ("-1", -1), ("007", 7), ("0", 0), ("2147483647", 2147483647),
    ("2147483648", None), ("4.0", None), ("1.5", None), ("five", None), ("n/a", None), ("abc", None),
    ("", None), (" ", None), ("1e1", None), ("5\t", 5),
]
DATES = [
    ("2015-08-20", dt.date(2015, 8, 20)), (" 2015-08-20 ", dt.date(2015, 8, 20)), ("2015-8-5", dt.date(2015, 8, 5)),
    ("2015-08", dt.date(2015, 8, 1)), ("2015", dt.date(2015, 1, 1)), ("2016-02-29", dt.date(2016, 2, 29)),
    ("2015-02-30", None), ("2014-13-01", None), ("0000-00-00", None), ("unknown", None),
    ("2015-08-20T10:00:00", None), ("2015-08-20 10:00", None), ("15-08-20", None), ("", None),
]


@pytest.mark.parametrize("text,expected", INTS)
def test_parse_int(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_int(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", DATES)
def test_parse_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t"))).first()[0] == expected


def test_null_text_types_to_null(spark):
    row = spark.createDataFrame([(None,)], "t string").select(parse_int(F.col("t")), parse_date(F.col("t"))).first()
    assert tuple(row) == (None, None)


@pytest.mark.parametrize(
    "start,end,years",
    [
        (dt.date(2012, 2, 29), dt.date(2013, 2, 28), 1),
        (dt.date(2012, 2, 29), dt.date(2013, 2, 27), 0),
        (dt.date(2014, 8, 31), dt.date(2015, 8, 31), 1),
        (dt.date(2014, 9, 1), dt.date(2015, 8, 31), 0),
        (dt.date(2015, 8, 31), dt.date(2015, 8, 31), 0),
    ],
)
def test_whole_years(spark, start, end, years):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    assert df.select(whole_years(F.col("s"), F.col("e"))).first()[0] == years


@pytest.mark.parametrize(
    "text,words", [(None, 0), ("", 0), ("   ", 0), ("one", 1), (" two  words ", 2), ("a\tb\nc", 3), ("é, ü!", 2)]
)
def test_word_count(spark, text, words):
    assert spark.createDataFrame([(text,)], "t string").select(word_count(F.col("t"))).first()[0] == words


@pytest.mark.parametrize(
    "column,value",
    [("star_rating", "4.0"), ("helpful_votes", "n/a"), ("total_votes", "1.5"), ("review_date", "unknown")],
)
def test_strict_typing_names_the_malformed_column(spark, column, value):
    from reviewlens.operators.cleaning import cast_review_types
    from reviewlens.schema import REVIEW_COLUMNS

    # An invented record with one malformed value.
    record = {c: "1" for c in REVIEW_COLUMNS}
    record["review_date"] = "2015-01-01"
    record[column] = value
    df = spark.createDataFrame([tuple(record[c] for c in REVIEW_COLUMNS)], ", ".join(f"{c} string" for c in REVIEW_COLUMNS))
    assert cast_review_types(df).first()[column] is None
    with pytest.raises(Exception, match=f"malformed {column}"):
        cast_review_types(df, strict=True).collect()
