"""Plan shape: no Python in the hot path, pruned scans, top-k without a full sort."""

from __future__ import annotations

from reviewlens.operators import reports
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.plans import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for query in (tables.rating_distribution, tables.verified_purchase_analysis, tables.top_products_sample,
                  tables.copied_review_texts, tables.tsv_scan, tables.column_profile):
        text = plan(query(spark, data_dir))
        assert "Python" not in text and "ArrowEval" not in text, query.__name__


def test_top_products_uses_top_k(spark, data_root):
    reviews = clean_reviews(spark.read.parquet(f"{data_root}/sf0.001/review_rows.parquet"))
    assert "TakeOrderedAndProject" in plan(reports.top_products(reviews))


def test_scan_reads_only_needed_columns(spark, data_root):
    reviews = clean_reviews(spark.read.parquet(f"{data_root}/sf0.001/review_rows.parquet"))
    text = plan(reports.rating_distribution(reviews))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "review_body" not in scan and "product_title" not in scan and "marketplace" not in scan
    assert "PushedFilters: [IsNotNull(review_id), Not(EqualTo(review_id,)), IsNotNull(product_id)" in scan


def test_head_cut_reaches_the_scan(spark, data_root):
    from reviewlens.operators.sampling import head_sample

    raw = spark.read.parquet(f"{data_root}/sf0.01/review_rows.parquet")
    text = plan(head_sample(raw, 1000))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "LessThanOrEqual(line_no," in scan
    assert "TakeOrderedAndProject" not in text and "Exchange" not in text


def test_copied_texts_group_bodies_only_after_the_hash_filter(spark, data_root):
    text = plan(tables.copied_review_texts(spark, f"{data_root}/sf0.001"))
    assert "xxhash64" in text
    assert "LeftSemi" in text


def test_column_profile_shuffles_digests_of_long_values(spark, data_root):
    text = plan(tables.column_profile(spark, f"{data_root}/sf0.001"))
    assert "sha2" in text


def test_month_partitioned_write_rebalances(spark, data_root):
    from reviewlens.operators.cleaning import clean_reviews
    from reviewlens.plans.persisted import month_partitioned

    reviews = clean_reviews(spark.read.parquet(f"{data_root}/sf0.001/review_rows.parquet"))
    analyzed = month_partitioned(reviews)._jdf.queryExecution().analyzed().toString()
    assert "RebalancePartitions [year_month" in analyzed


def test_merges_use_partial_aggregation_not_window_sorts(spark, data_root):
    from reviewlens.operators import upserts
    from reviewlens.operators.cleaning import clean_reviews

    clean = clean_reviews(spark.read.parquet(f"{data_root}/sf0.001/review_rows.parquet"), keep=("line_no",))
    snaps = spark.read.parquet(f"{data_root}/sf0.001/vote_snapshots.parquet")
    text = plan(upserts.vote_snapshot_upsert(clean, snaps))
    assert "Window" not in text
    assert "max_by" in text


def test_running_reports_are_stateful_aggregations(spark, tmp_path):
    from reviewlens.streaming import running_reports
    from reviewlens.streaming.feed_ingest import clean_record_schema

    stream = spark.readStream.schema(clean_record_schema()).parquet(str(tmp_path))
    for build in running_reports.RUNNING_REPORTS.values():
        assert build(stream).isStreaming
