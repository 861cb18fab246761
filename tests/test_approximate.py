"""Approximate reports against exact answers within their promised bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlens.operators import approximate, reports
from reviewlens.operators.cleaning import clean_reviews


def clean(spark, data_root, folder="sf0.1"):
    return clean_reviews(spark.read.parquet(f"{data_root}/{folder}/review_rows.parquet")).cache()


def within(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_overview_estimates(spark, data_root):
    reviews = clean(spark, data_root)
    exact = reports.dataset_overview(reviews).first()
    approx = approximate.approx_dataset_overview(reviews).first()
    assert within(approx.unique_customers, exact.unique_customers)
    assert within(approx.unique_products, exact.unique_products)
    assert (approx.total_reviews, approx.overall_average_rating) == (exact.total_reviews, exact.overall_average_rating)


def test_monthly_reviewers(spark, data_root):
    reviews = clean(spark, data_root)
    exact = {
        r.year_month: (r.review_count, r.reviewers)
        for r in reviews.groupBy(F.date_format("review_date", "yyyy-MM").alias("year_month"))
        .agg(F.count("*").alias("review_count"), F.count_distinct("customer_id").alias("reviewers"))
        .collect()
    }
    got = approximate.approx_monthly_reviewers(reviews).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.review_count == exact[r.year_month][0]
        assert within(r.approx_reviewers, exact[r.year_month][1])


def test_top_products_bounds(spark, data_root):
    reviews = clean(spark, data_root)
    n = reviews.count()
    exact = {r.product_id: r["count"] for r in reviews.groupBy("product_id").count().collect()}
    got = {r.product_id: r.estimated_count for r in approximate.approx_top_products(reviews).collect()}
    for product, c in exact.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.005 * n:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - exact[product]) <= 0.005 * n


def test_vote_quantiles(spark, data_root):
    reviews = clean(spark, data_root)
    voted = reviews.where("total_votes > 0")
    values = {}
    for r in voted.select("star_rating", "total_votes").collect():
        values.setdefault(r.star_rating, []).append(r.total_votes)
    for r in approximate.approx_vote_quantiles(reviews).collect():
        group = sorted(values[r.star_rating])
        n = len(group)
        assert r.voted_count == n
        for q, value in ((0.5, r.p50_total_votes), (0.9, r.p90_total_votes)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(group) if v == value]
            assert any(abs(p - target) <= slack for p in positions)
