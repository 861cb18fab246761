"""Column expressions shared by the operators; all run inside the JVM."""

from reviewlens.functions.parsing import parse_date, parse_int, strict_value
from reviewlens.functions.stats import mean_of_ratios, rounded_mean, share_percent
from reviewlens.functions.hashing import review_bucket

__all__ = [
    "parse_date",
    "parse_int",
    "strict_value",
    "mean_of_ratios",
    "rounded_mean",
    "share_percent",
    "review_bucket",
]
