"""Aggregate expressions with the rounding the reports promise.

Rounding is half up on the double's shortest decimal form, which is what
``F.round`` does on doubles. Means of helpfulness ratios are computed from
the ratios as whole thousandths, so the sum is exact and the only rounding
is the final division; a mean that lies exactly on a tie therefore rounds
the same way on every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(value: str | Column, places: int = 2) -> Column:
    """Mean of the non-null values, rounded half up."""
    return F.round(F.avg(value), places)


def mean_of_ratios(ratio: str | Column = "helpfulness_ratio", places: int | None = 3) -> Column:
    """Mean of non-null ratios that carry at most three decimals.

    Null when the group has no ratio. ``places=None`` leaves it unrounded.
    """
    ratio = F.col(ratio) if isinstance(ratio, str) else ratio
    thousandths = F.sum(F.round(ratio * 1000).cast("long"))
    n = F.count(ratio)
    mean = F.when(n > 0, thousandths / (n * F.lit(1000.0)))
    return mean if places is None else F.round(mean, places)


def share_percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part / whole * 100`` in that order, rounded half up."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.round(part / whole * 100, places)


def positive_percent(rating: str | Column = "star_rating", places: int = 2) -> Column:
    """Share of rows rated 4 or 5, times 100, rounded half up."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return F.round(F.count_if(rating >= 4) / F.count(F.lit(1)) * 100, places)
