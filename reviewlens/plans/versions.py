"""Stored tables that change bucket by bucket.

Rows are dealt to buckets by a hash of their first key column. A merge writes
only the buckets that it changes, to a folder of its own, and then enters that
folder in the table's log. Readers take each bucket from its latest folder, so
a run that fails half-way leaves the table as it was. Replaced folders stay
until their owner removes them. One job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
LOG_SCHEMA = "version long, folder string, buckets array<int>, schema string"


def _log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/log")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _read(spark: SparkSession, log: DataFrame, only: set[int] | None = None) -> DataFrame:
    """Rows of the table, or of some of its buckets."""
    schema = StructType.fromJson(json.loads(log.agg(F.max_by("schema", "version")).first()[0]))
    latest = log.select("version", "folder", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
    folders = [f"{row.folder}/bucket={row.bucket}" for row in latest.collect() if only is None or row.bucket in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All rows of the table, or None if it was never written."""
    log = _log(spark, table_dir)
    return None if log is None else _read(spark, log)


def merge_rows(spark: SparkSession, table_dir: str, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Put ``changed`` in place of the rows with equal ``keys`` and return all rows; the keys hold no nulls.

    ``changed`` is read more than once, so it should be a stored table. Without
    any rows in it, nothing is written but a first, empty version.
    """
    log = _log(spark, table_dir)
    bucket = F.pmod(F.xxhash64(keys[0]), F.lit(BUCKETS)).cast("int")
    touched = sorted(row.bucket for row in changed.select(bucket.alias("bucket")).distinct().collect())
    if log is not None and not touched:
        return _read(spark, log)
    rows = changed if log is None else _read(spark, log, set(touched)).join(changed, keys, "left_anti").unionByName(changed)
    folder = f"{table_dir}/version-{uuid.uuid4().hex[:12]}"
    rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    number = 1 if log is None else log.count() + 1
    entry = spark.createDataFrame([(number, folder, touched, changed.schema.json())], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/log")
    return read_latest(spark, table_dir)
