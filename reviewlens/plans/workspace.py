"""Where jobs put the tables they write.

Jobs that persist intermediate or output tables need a folder every
executor can reach. That is the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, read from the session. Only a local session may
run without one; it then gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if absent."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="reviewlens-")
    sc.setCheckpointDir(folder)
    return folder


def stable_folder(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder for ``purpose`` over ``data_dir``: the same on every call, so that a rerun replaces its output."""
    source = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/reviewlens/{purpose}-{source}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reviewlens/{purpose}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as read back from a new table, so that several uses of them share one computation."""
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
