"""Comma-separated output of reports and of the clean table.

The dialect doubles quotes inside quoted fields, keeps leading and
trailing spaces, writes null as an empty field and an empty string as
``""``, and writes UTF-8. Reading back with the same options and the
table's schema gives the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    **{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"},
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_report(df: DataFrame, path: str) -> None:
    """Write a small, ordered report as one CSV part file with a header.

    ``coalesce(1)`` keeps the report's row order; reports are aggregates
    of bounded size, so one writer task is enough. A rerun replaces the
    folder.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a large table as CSV in parallel, one part file per task."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by this module back with ``schema``."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
