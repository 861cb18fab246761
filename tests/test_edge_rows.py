"""The reports on a small hand-made review file with every kind of odd record.

The rows below are invented for the test. The file is tab-separated, its
columns come in a non-standard order with two columns the reports do not
use, and one record has an opening quote that never closes.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reviewlens.operators import cleaning, reports
from reviewlens.sources.tsv import read_reviews

HEADER = [
    "review_id", "customer_id", "product_id", "product_title", "marketplace", "star_rating",
    "helpful_votes", "total_votes", "verified_purchase", "review_body", "review_date",
]
# customer, review, product, title, rating, helpful, total, flag, date
EDGE_ROWS = [
    ("C1", "R1", "P1", "Alpha", "5", "1", "16", "Y", "2015-01-05"),
    ("C1", "R2", "P1", "Alpha", "4", "0", "0", "Y", "2015-01-31"),
    ("C2", "R3", "P2", "Beta, Two", "3", "5", "10", "N", "2015-03-01"),
    ("C3", "R4", "P2", "Beta, Two", "2", "", "9", "N", "2015-03-02"),
    ("", "R5", "P1", "Alpha II", "1", "3", "", "", "2014-12-31"),
    ("C1", "R1", "P1", "Alpha", "5", "1", "16", "Y", "2015-01-05"),
    ("C4", "R9", "P3", "Gamma®", "5", "12", "10", "Y", "2015-03-09"),
    ("C5", "", "P1", "Alpha", "5", "0", "0", "Y", "2015-01-01"),
    ("C5", "R6", "", "Alpha", "5", "0", "0", "Y", "2015-01-01"),
    ("C5", "R7", "P1", "Alpha", "6", "0", "0", "Y", "2015-01-01"),
    ("C5", "R8", "P1", "Alpha", "4", "0", "0", "Y", ""),
    ("C5", "R10", "P4", '"Open quote', "5", "0", "0", "Y", "2015-01-01"),
    ("C5", "R11", "P1", "Alpha", "five", "0", "0", "Y", "2015-01-01"),
    ("C5", "R12", "P1", "Alpha", "4", "0", "0", "Y", "2015-02-30"),
]
NAMES = ["customer_id", "review_id", "product_id", "product_title", "star_rating",
         "helpful_votes", "total_votes", "verified_purchase", "review_date"]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    path = os.path.join(folder, "reviews.tsv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\t".join(HEADER) + "\n")
        for values in EDGE_ROWS:
            record = dict(zip(NAMES, values), marketplace="US", review_body="text")
            out.write("\t".join(record[c] for c in HEADER) + "\n")
    return read_reviews(spark, path)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_reviews(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_binds_columns_by_header_name(raw):
    first = raw.first()
    assert (first.review_id, first.customer_id, first.marketplace, first.review_body) == ("R1", "C1", "US", "text")
    assert first.product_parent is None


def test_quality_summary(raw):
    assert rows(reports.quality_summary(raw)) == [(14, 7, 7)]


def test_dataset_overview(clean):
    assert rows(reports.dataset_overview(clean)) == [(7, 4, 3, dt.date(2014, 12, 31), dt.date(2015, 3, 9), 3.57)]


def test_rating_distribution(clean):
    assert rows(reports.rating_distribution(clean)) == [
        (1, 1, 14.29), (2, 1, 14.29), (3, 1, 14.29), (4, 1, 14.29), (5, 3, 42.86)
    ]


def test_sentiment_summary_order(clean):
    assert rows(reports.sentiment_summary(clean)) == [
        ("Positive", 4, 57.14), ("Neutral", 1, 14.29), ("Negative", 2, 28.57)
    ]


def test_verified_purchase_analysis(clean):
    assert rows(reports.verified_purchase_analysis(clean)) == [
        (None, 1, 1.0, None, 0.0), ("N", 2, 2.5, 0.25, 0.0), ("Y", 4, 4.75, 0.442, 100.0)
    ]


def test_helpfulness_by_rating(clean):
    assert rows(reports.helpfulness_by_rating(clean)) == [(3, 1, 0.5), (5, 3, 0.442)]


def test_monthly_review_trend(clean):
    assert rows(reports.monthly_review_trend(clean)) == [
        ("2014-12", 1, 1.0), ("2015-01", 3, 4.67), ("2015-03", 3, 3.33)
    ]


def test_top_products_on_the_hash_sample(clean):
    assert rows(reports.top_products(clean, min_reviews=1)) == [
        ("P1", "Alpha", 2, 5.0, 2, 0.063), ("P1", "Alpha II", 1, 1.0, 3, None), ("P3", "Gamma®", 1, 5.0, 12, 1.2)
    ]


def test_sql_summary_equals_dataframe_summary(spark, clean):
    reports.register_reviews(clean, "edge_reviews")
    sql = rows(reports.sql_verified_summary(spark, "edge_reviews"))
    assert sql == [r[:4] for r in rows(reports.verified_purchase_analysis(clean))]


def test_ratio_rounds_half_up_on_shortest_decimal(clean):
    ratios = {r.review_id: r.helpfulness_ratio for r in clean.collect()}
    assert ratios["R1"] == 0.063 and ratios["R2"] is None and ratios["R4"] == 0.0 and ratios["R9"] == 1.2


def test_strict_mode_fails_on_malformed_values(raw):
    with pytest.raises(Exception, match="malformed"):
        cleaning.clean_reviews(raw, strict=True).collect()


def test_strict_mode_passes_when_values_are_well_formed(raw):
    from pyspark.sql import functions as F

    well_formed = raw.where(~F.col("review_id").isin("R11", "R12"))
    assert cleaning.clean_reviews(well_formed, strict=True).count() == 7


def test_counts_sum_to_valid_rows(raw, clean):
    valid = clean.count()
    for report, column in [
        (reports.rating_distribution(clean), "count"),
        (reports.sentiment_summary(clean), "count"),
        (reports.verified_purchase_analysis(clean), "review_count"),
        (reports.monthly_review_trend(clean), "review_count"),
    ]:
        assert sum(r[column] for r in report.collect()) == valid


def test_empty_input_gives_empty_groups_and_zero_counts(spark, raw):
    empty = cleaning.clean_reviews(raw.limit(0))
    assert reports.rating_distribution(empty).count() == 0
    assert rows(reports.quality_summary(raw.limit(0))) == [(0, 0, 0)]
    assert rows(reports.dataset_overview(empty))[0][0] == 0


def test_results_do_not_depend_on_partitioning(raw):
    one = rows(reports.verified_purchase_analysis(cleaning.clean_reviews(raw.coalesce(1))))
    many = rows(reports.verified_purchase_analysis(cleaning.clean_reviews(raw.repartition(5))))
    assert one == many


def test_kept_columns_pass_through_with_empty_text_as_null(spark, data_root):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_root}/odd/review_rows.parquet")
    kept = cleaning.clean_reviews(raw, keep=("line_no", "product_category", "vine"))
    joined = kept.join(raw.select("line_no", F.col("product_category").alias("raw_category"), F.col("vine").alias("raw_vine")), "line_no")
    assert joined.where(~F.col("product_category").eqNullSafe(F.nullif("raw_category", F.lit("")))).count() == 0
    assert joined.where(~F.col("vine").eqNullSafe(F.nullif("raw_vine", F.lit("")))).count() == 0


def test_modulus_one_ranks_the_whole_table(spark, data_root):
    reviews = cleaning.clean_reviews(spark.read.parquet(f"{data_root}/sf0.01/review_rows.parquet"))
    whole = reports.top_products(reviews, modulus=1).withColumnRenamed("sample_review_count", "review_count")
    assert rows(whole) == rows(reports.top_products_full(reviews))
