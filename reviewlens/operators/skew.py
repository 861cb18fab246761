"""Joins that keep very frequent keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slices that the rows of each key are dealt to.
SLICES = 16


def join_in_slices(rows: DataFrame, values: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``values``, which has one row for each ``key``.

    The rows of a key are dealt to slices by a hash of their column
    ``spread``, and every slice gets a copy of the key's values. The copies are
    never broadcast: Spark estimates their size without the copying.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(spread), F.lit(SLICES)).cast("int"))
    copies = values.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return sliced.join(copies.hint("merge"), [key, "_slice"], how).drop("_slice")
