"""Every exact report against its SQL restatement, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from reviewlens.operators import breakdowns, cleaning, comparisons, duplicates, entities, profile, rating_history, related_products, reports, sampling, screening, upserts, vote_history
from reviewlens.plans import persisted, tables
from reviewlens.sources import feed

CASES = [
    (tables.project_columns, cleaning.PROJECT_COLUMNS_SQL),
    (tables.cast_types, cleaning.CAST_TYPES_SQL),
    (tables.valid_reviews, cleaning.VALID_REVIEWS_SQL),
    (tables.fill_votes, cleaning.FILL_VOTES_SQL),
    (tables.helpfulness_ratio, cleaning.HELPFULNESS_RATIO_SQL),
    (tables.sentiment_label, cleaning.SENTIMENT_LABEL_SQL),
    (tables.clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
    (tables.invalid_row_quarantine, cleaning.INVALID_ROW_QUARANTINE_SQL),
    (tables.invalid_reason_counts, cleaning.INVALID_REASON_COUNTS_SQL),
    (tables.malformed_values, cleaning.MALFORMED_VALUES_SQL),
    (tables.hash_sample, sampling.HASH_SAMPLE_SQL),
    (tables.hash_bucket_sizes, sampling.HASH_BUCKET_SIZES_SQL),
    (tables.head_sample, sampling.HEAD_SAMPLE_SQL),
    (tables.quality_summary, reports.QUALITY_SUMMARY_SQL),
    (tables.dataset_overview, reports.DATASET_OVERVIEW_SQL),
    (tables.rating_distribution, reports.RATING_DISTRIBUTION_SQL),
    (tables.sentiment_summary, reports.SENTIMENT_SUMMARY_SQL),
    (tables.verified_purchase_analysis, reports.VERIFIED_PURCHASE_ANALYSIS_SQL),
    (tables.sql_verified_summary, reports.SQL_VERIFIED_SUMMARY_SQL),
    (tables.helpfulness_by_rating, reports.HELPFULNESS_BY_RATING_SQL),
    (tables.monthly_review_trend, reports.MONTHLY_REVIEW_TREND_SQL),
    (tables.top_products_sample, reports.TOP_PRODUCTS_SAMPLE_SQL),
    (tables.top_products_full, reports.TOP_PRODUCTS_FULL_SQL),
    (tables.head_rating_distribution, reports.HEAD_RATING_DISTRIBUTION_SQL),
    (tables.head_verified_analysis, reports.HEAD_VERIFIED_ANALYSIS_SQL),
    (tables.head_sample_bias, profile.HEAD_SAMPLE_BIAS_SQL),
    (tables.column_profile, profile.COLUMN_PROFILE_SQL),
    (tables.yearly_rating_distribution, breakdowns.YEARLY_RATING_DISTRIBUTION_SQL),
    (tables.verified_rating_crosstab, breakdowns.VERIFIED_RATING_CROSSTAB_SQL),
    (tables.helpfulness_by_verified_and_rating, breakdowns.HELPFULNESS_BY_VERIFIED_AND_RATING_SQL),
    (tables.vote_weighted_helpfulness, breakdowns.VOTE_WEIGHTED_HELPFULNESS_SQL),
    (tables.helpfulness_by_review_length, breakdowns.HELPFULNESS_BY_REVIEW_LENGTH_SQL),
    (tables.helpfulness_by_review_age, breakdowns.HELPFULNESS_BY_REVIEW_AGE_SQL),
    (tables.vine_review_analysis, breakdowns.VINE_REVIEW_ANALYSIS_SQL),
    (tables.category_summary, breakdowns.CATEGORY_SUMMARY_SQL),
    (tables.monthly_sentiment_trend, breakdowns.MONTHLY_SENTIMENT_TREND_SQL),
    (tables.monthly_trend_by_verified, breakdowns.MONTHLY_TREND_BY_VERIFIED_SQL),
    (tables.product_summary, entities.PRODUCT_SUMMARY_SQL),
    (tables.product_title_variants, entities.PRODUCT_TITLE_VARIANTS_SQL),
    (tables.product_parent_summary, entities.PRODUCT_PARENT_SUMMARY_SQL),
    (tables.monthly_new_products, entities.MONTHLY_NEW_PRODUCTS_SQL),
    (tables.top_rated_products, entities.TOP_RATED_PRODUCTS_SQL),
    (tables.customer_activity, entities.CUSTOMER_ACTIVITY_SQL),
    (tables.top_reviewers, entities.TOP_REVIEWERS_SQL),
    (tables.repeat_product_reviews, entities.REPEAT_PRODUCT_REVIEWS_SQL),
    (tables.reviewer_rating_bias, entities.REVIEWER_RATING_BIAS_SQL),
    (tables.product_rating_drift, entities.PRODUCT_RATING_DRIFT_SQL),
    (tables.dedup_reviews, duplicates.DEDUP_REVIEWS_SQL),
    (tables.duplicate_summary, duplicates.DUPLICATE_SUMMARY_SQL),
    (tables.conflicting_review_ids, duplicates.CONFLICTING_REVIEW_IDS_SQL),
    (tables.copied_review_texts, duplicates.COPIED_REVIEW_TEXTS_SQL),
    (tables.complaint_words, comparisons.COMPLAINT_WORDS_SQL),
    (tables.verified_gap_adjusted, comparisons.VERIFIED_GAP_ADJUSTED_SQL),
    (tables.also_reviewed_products, related_products.ALSO_REVIEWED_PRODUCTS_SQL),
    (persisted.product_recommendations, related_products.PRODUCT_RECOMMENDATIONS_SQL),
    (persisted.screened_product_ratings, screening.SCREENED_PRODUCT_RATINGS_SQL),
    (tables.review_bursts, rating_history.REVIEW_BURSTS_SQL),
    (tables.reviewer_retention, rating_history.REVIEWER_RETENTION_SQL),
    (persisted.review_vote_history, vote_history.REVIEW_VOTE_HISTORY_SQL),
    (tables.feed_header_check, feed.FEED_HEADER_CHECK_SQL),
    (persisted.vote_snapshot_upsert, upserts.VOTE_SNAPSHOT_UPSERT_SQL),
    (tables.current_helpfulness_by_rating, upserts.CURRENT_HELPFULNESS_BY_RATING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_sql_restatement(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    columns, expected = duckdb_rows(data_dir, sql)
    result = query(spark, data_dir)
    assert result.columns == columns
    # unrounded means may differ in the last bits between engines
    assert_same_rows([tuple(r) for r in result.collect()], expected, places=9)
