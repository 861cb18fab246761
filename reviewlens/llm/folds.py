"""Reproducible folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of ``SHARES`` equal slices, how finely a sample's size can be set.
SHARES = 1_000_000


def fold(folds: int, key: str = "doc_id") -> Column:
    """Fold of a document, from 0: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def sample_per_class(labelled: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label (all of a label that has fewer), picked by a hash of ``key``, with ``share``, the part of the label's rows that was kept.

    The shares are one row per label, so the labelled texts stay where they are.
    """
    sizes = labelled.groupBy(label).agg(F.least(F.lit(1.0), F.lit(float(rows)) / F.count("*")).alias("share"))
    picked = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(SHARES)) < F.col("share") * SHARES
    return labelled.join(F.broadcast(sizes), label).where(picked)
