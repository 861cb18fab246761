"""Column names and types of the review data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of the tab-separated review source, in source order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)

# The nine columns every analysis uses, chosen by name.
REVIEW_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "review_id",
    "product_id",
    "product_title",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_date",
)

# The clean review table: the nine typed columns plus two derived ones.
CLEAN_COLUMNS: tuple[str, ...] = REVIEW_COLUMNS + ("helpfulness_ratio", "sentiment_label")

INT_COLUMNS: tuple[str, ...] = ("star_rating", "helpful_votes", "total_votes")
DATE_COLUMNS: tuple[str, ...] = ("review_date",)

SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("review_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_title", T.StringType(), True),
        T.StructField("star_rating", T.IntegerType(), True),
        T.StructField("helpful_votes", T.IntegerType(), True),
        T.StructField("total_votes", T.IntegerType(), True),
        T.StructField("verified_purchase", T.StringType(), True),
        T.StructField("review_date", T.DateType(), True),
        T.StructField("helpfulness_ratio", T.DoubleType(), True),
        T.StructField("sentiment_label", T.StringType(), True),
    ]
)

# Raw lines of delivered feed files.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Sentiment labels in report order.
SENTIMENT_LABELS: tuple[str, ...] = ("Positive", "Neutral", "Negative")
