"""Review-id hash buckets.

The bucket of a review is Spark's 32-bit Murmur3 hash (seed 42) of the
review id's UTF-8 bytes, taken modulo the bucket count into 0..n-1. It
depends on the id alone, so a given id always lands in the same bucket and
the buckets split any table of reviews exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def review_bucket(key: str | Column = "review_id", modulus: int = 7) -> Column:
    """Non-negative hash bucket of ``key`` in ``0..modulus-1``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(key), F.lit(modulus))
