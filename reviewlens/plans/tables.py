"""Each report run over a folder of review tables.

Every function here takes a session and the folder holding
``review_rows``, ``review_feed`` and ``vote_snapshots`` (as Parquet) and
returns the report as a lazy DataFrame. Jobs that must write (tables,
report folders) write under a fresh folder in the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import (
    approximate,
    breakdowns,
    cleaning,
    comparisons,
    duplicates,
    entities,
    fair_ratings,
    feed_quality,
    learning,
    profile,
    rating_history,
    related_products,
    reports,
    sampling,
    similar_titles,
    upserts,
)
from reviewlens.plans.persisted import clean_feed_records
from reviewlens.plans.workspace import fresh_folder
from reviewlens.sources import feed
from reviewlens.sources.tables import read_review_feed, read_review_rows, read_vote_snapshots


def _clean(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return cleaning.clean_reviews(read_review_rows(spark, data_dir), keep=keep)


# Cleaning steps ----------------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine analysis columns of the raw source, chosen by name; empty text is null."""
    return cleaning.select_review_columns(read_review_rows(spark, data_dir))


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine columns typed: ratings and votes as int, the date as date; malformed values null."""
    return cleaning.cast_review_types(cleaning.select_review_columns(read_review_rows(spark, data_dir)))


def valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with a review id, a product id, a date and a rating of 1 to 5."""
    return cleaning.filter_valid(cast_types(spark, data_dir))


def fill_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with missing helpful and total vote counts set to 0."""
    return cleaning.fill_missing_votes(cast_types(spark, data_dir))


def helpfulness_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid review: helpful and total votes and their ratio to 3 places (null without votes)."""
    filled = cleaning.fill_missing_votes(valid_reviews(spark, data_dir))
    return cleaning.with_helpfulness(filled).select("review_id", "helpful_votes", "total_votes", "helpfulness_ratio")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid review: the rating and its Positive, Neutral or Negative label."""
    return cleaning.with_sentiment(valid_reviews(spark, data_dir)).select("review_id", "star_rating", "sentiment_label")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean review table every report starts from."""
    return _clean(spark, data_dir)


def invalid_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing source rows with their reasons to a quarantine table, read it back."""
    path = fresh_folder(spark, "quarantine")
    cleaning.quarantine_rows(read_review_rows(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def invalid_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many source rows break each validation rule."""
    return cleaning.invalid_reason_counts(read_review_rows(spark, data_dir))


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present rating, vote or date value that does not type -- what a strict run would fail on."""
    return cleaning.malformed_values(read_review_rows(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source column: missing values, exact distinct values and the longest value."""
    return profile.column_profile(read_review_rows(spark, data_dir))


# Samples ------------------------------------------------------------------

def hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible one-in-seven sample of clean reviews, by review-id hash."""
    return sampling.hash_sample(_clean(spark, data_dir))


def hash_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews in each of the seven review-id hash buckets."""
    return sampling.hash_bucket_sizes(_clean(spark, data_dir))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100,000 raw records by line number, before cleaning."""
    return sampling.head_sample(read_review_rows(spark, data_dir), 100_000, "line_no")


# Core reports -------------------------------------------------------------

def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and removed record counts."""
    return reports.quality_summary(read_review_rows(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean review count, distinct customers and products, date range and mean rating."""
    return reports.dataset_overview(_clean(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and their share per star rating."""
    return reports.rating_distribution(_clean(spark, data_dir))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and their share per sentiment label, Positive first."""
    return reports.sentiment_summary(_clean(spark, data_dir))


def verified_purchase_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified against unverified purchases: volume, rating, helpfulness, positive share."""
    return reports.verified_purchase_analysis(_clean(spark, data_dir))


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating, reviews with at least ten votes and their mean helpfulness."""
    return reports.helpfulness_by_rating(_clean(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and mean rating per calendar month."""
    return reports.monthly_review_trend(_clean(spark, data_dir))


def top_products_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most reviewed product and title groups of the hash sample."""
    return reports.top_products(_clean(spark, data_dir))


def top_products_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most reviewed product and title groups over all clean reviews."""
    return reports.top_products_full(_clean(spark, data_dir))


def sql_verified_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verified-purchase summary answered in SQL over a registered view."""
    reports.register_reviews(_clean(spark, data_dir), "clean_reviews")
    return reports.sql_verified_summary(spark, "clean_reviews")


def head_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per rating among the first 100,000 source records."""
    return reports.head_rating_distribution(read_review_rows(spark, data_dir))


def head_verified_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified against unverified among the first 100,000 source records, unrounded means."""
    return reports.head_verified_analysis(read_review_rows(spark, data_dir))


def head_sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the first-records sample's verified mix differs from all clean reviews."""
    raw = read_review_rows(spark, data_dir)
    head = cleaning.clean_reviews(sampling.head_sample(raw, 100_000, "line_no"))
    return profile.head_sample_bias(head, cleaning.clean_reviews(raw))


# Breakdowns ---------------------------------------------------------------

def yearly_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's star-rating mix."""
    return breakdowns.yearly_rating_distribution(_clean(spark, data_dir))


def verified_rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating's share within each verified-purchase flag."""
    return breakdowns.verified_rating_crosstab(_clean(spark, data_dir))


def helpfulness_by_verified_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean helpfulness of well-voted reviews per flag and rating."""
    return breakdowns.helpfulness_by_verified_and_rating(_clean(spark, data_dir))


def vote_weighted_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating, pooled helpful-vote share against the mean per-review ratio."""
    return breakdowns.vote_weighted_helpfulness(_clean(spark, data_dir))


def helpfulness_by_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes and helpfulness by review length in words."""
    return breakdowns.helpfulness_by_review_length(_clean(spark, data_dir, keep=("review_body",)))


def helpfulness_by_review_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes and helpfulness by whole years before the latest review."""
    return breakdowns.helpfulness_by_review_age(_clean(spark, data_dir))


def vine_review_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invited-programme reviews against the rest."""
    return breakdowns.vine_review_analysis(_clean(spark, data_dir, keep=("vine",)))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: volume, products, rating and positive share."""
    return breakdowns.category_summary(_clean(spark, data_dir, keep=("product_category",)))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's mix of sentiment labels."""
    return breakdowns.monthly_sentiment_trend(_clean(spark, data_dir))


def monthly_trend_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend split by verified-purchase flag."""
    return breakdowns.monthly_trend_by_verified(_clean(spark, data_dir))


# Products and customers ---------------------------------------------------

def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product: volume, rating, helpful votes, helpfulness, review dates, titles."""
    return entities.product_summary(_clean(spark, data_dir))


def product_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products reviewed under two or more titles."""
    return entities.product_title_variants(_clean(spark, data_dir))


def product_parent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews rolled up to product families."""
    return entities.product_parent_summary(_clean(spark, data_dir, keep=("product_parent",)))


def monthly_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per month of their first clean review."""
    return entities.monthly_new_products(_clean(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-rated products with at least 20 clean reviews."""
    return entities.top_rated_products(_clean(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewer: volume, products, rating, verified reviews and active period."""
    return entities.customer_activity(_clean(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 reviewers with the most clean reviews."""
    return entities.top_reviewers(_clean(spark, data_dir))


def repeat_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who reviewed one product under several review ids."""
    return entities.repeat_product_reviews(_clean(spark, data_dir))


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent reviewers' ratings against the consensus on the same products."""
    return entities.reviewer_rating_bias(_clean(spark, data_dir))


def product_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products' mean rating in their first and last year of reviews."""
    return entities.product_rating_drift(_clean(spark, data_dir))


# Duplicates ---------------------------------------------------------------

def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table without exact duplicate rows."""
    return duplicates.dedup_reviews(_clean(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and review ids with differing content, counted."""
    return duplicates.duplicate_summary(_clean(spark, data_dir))


def conflicting_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids in several clean rows, with row and version counts."""
    return duplicates.conflicting_review_ids(_clean(spark, data_dir))


def copied_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review bodies posted word for word under several review ids."""
    return duplicates.copied_review_texts(_clean(spark, data_dir, keep=("review_body",)))


def also_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the ten others whose reviewers overlap most with its own."""
    return related_products.also_reviewed_products(_clean(spark, data_dir))


def leniency_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's mean rating, plain and with the generosity of its reviewers taken out."""
    return fair_ratings.leniency_adjusted_ratings(_clean(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's busiest 30 days and the ratings inside and outside them."""
    return rating_history.review_bursts(_clean(spark, data_dir))


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods between which each product's rating level shifted."""
    return rating_history.rating_change_points(_clean(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each year's new reviewers were active in later years."""
    return rating_history.reviewer_retention(_clean(spark, data_dir))


def similar_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product titles that differ by at most two typing errors."""
    return similar_titles.similar_product_titles(_clean(spark, data_dir))


def copied_text_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of reviewer accounts that posted the same texts."""
    return duplicates.copied_text_rings(_clean(spark, data_dir, keep=("review_body",)))


# Comparisons --------------------------------------------------------------

def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category, the words most typical of negative reviews."""
    return comparisons.complaint_words(_clean(spark, data_dir, keep=("product_category", "review_body")))


def verified_gap_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified less unverified rating and helpfulness, overall and among alike reviews."""
    return comparisons.verified_gap_adjusted(_clean(spark, data_dir, keep=("review_body",)))


# Approximate --------------------------------------------------------------

def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset overview with HyperLogLog distinct counts."""
    return approximate.approx_dataset_overview(_clean(spark, data_dir))


def approx_monthly_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact reviews and estimated distinct reviewers per month."""
    return approximate.approx_monthly_reviewers(_clean(spark, data_dir))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating, estimated median and 90th percentile of total votes."""
    return approximate.approx_vote_quantiles(_clean(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of clean reviews, by frequent-items sketch."""
    return approximate.approx_top_products(_clean(spark, data_dir))


# Feed files ---------------------------------------------------------------

def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered feed lines parsed by each file's header into the 15 source columns."""
    return feed.tsv_scan(read_review_feed(spark, data_dir))


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: header width, missing and unknown columns, standard order."""
    return feed.feed_header_check(read_review_feed(spark, data_dir))


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, blank lines, records, clean and rejected records."""
    return feed_quality.feed_file_quality(read_review_feed(spark, data_dir))


def feed_late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: clean records and how many are 30, 180, 365 days old on delivery."""
    return feed_quality.feed_late_reviews(clean_feed_records(read_review_feed(spark, data_dir)))


# Votes and versions -------------------------------------------------------

def current_helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpfulness by rating on vote counts updated from the latest observations."""
    clean = _clean(spark, data_dir, keep=("line_no",))
    return upserts.current_helpfulness_by_rating(clean, read_vote_snapshots(spark, data_dir))


# Learned models -----------------------------------------------------------

def sentiment_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the text classifier; the fitted model is saved."""
    reviews = _clean(spark, data_dir, keep=("review_headline", "review_body"))
    return learning.sentiment_text_classifier(reviews, fresh_folder(spark, "sentiment-model"))


def helpfulness_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the helpfulness model; the fitted model is saved."""
    reviews = _clean(spark, data_dir, keep=("review_body",))
    return learning.helpfulness_predictor(reviews, fresh_folder(spark, "helpfulness-model"))
