"""Typing of raw review text.

Ratings and vote counts are integers when the text, with surrounding white
space ignored, is an optional sign followed by decimal digits that fit in
32 bits. Dates are ``yyyy-mm-dd`` (month and day may have one digit) naming
a real calendar date, or ``yyyy-mm`` / ``yyyy`` meaning the first day of
that period. Everything else types to null. The regular expressions gate
what Spark's own casts would otherwise accept (``4.0`` or
``2015-08-20T10:00``), so the result does not depend on cast leniency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
DATE_PATTERN = r"^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?\s*$"


def parse_int(text: Column) -> Column:
    """Integer value of ``text``, or null when it is not a 32-bit integer.

    The pattern admits only sign-and-digits text; Spark's cast then trims
    the surrounding white space and returns null outside the 32-bit range.
    """
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Date value of ``text``, or null when it names no real date.

    The pattern admits only ``yyyy``, ``yyyy-m[m]`` and ``yyyy-m[m]-d[d]``;
    Spark's cast reads exactly these forms (a missing month or day is the
    first) and returns null for impossible dates such as 2015-02-30.
    """
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def strict_value(typed: Column, raw: Column, column_name: str) -> Column:
    """``typed``, but fail the query where a non-null ``raw`` typed to null."""
    message = F.concat(F.lit(f"malformed {column_name} value: "), raw)
    return F.when(raw.isNotNull() & typed.isNull(), F.raise_error(message)).otherwise(typed)
