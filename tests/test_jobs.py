"""Jobs that write: the batch report job, the clean table, CSV export, merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from reviewlens.operators import reports, upserts
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.plans import persisted
from reviewlens.plans.review_reports import ALL_REPORTS, run_reports
from reviewlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from reviewlens.sources.tables import read_review_feed, read_review_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_review_reports_write_every_report_and_rerun_replaces(spark, data_root, scratch):
    source = f"{data_root}/sf0.01/review_rows.parquet"
    run = run_reports(spark, source, scratch)
    manifest = dict(rows(run.manifest))
    assert list(manifest) == list(ALL_REPORTS)
    assert manifest["quality_summary"] == 1 and manifest["dataset_overview"] == 1
    assert manifest["rating_distribution"] <= 5
    reviews = clean_reviews(spark.read.parquet(source))
    expected = {
        "rating_distribution": reports.rating_distribution(reviews),
        "verified_purchase_analysis": reports.verified_purchase_analysis(reviews),
        "monthly_review_trend": reports.monthly_review_trend(reviews),
        "top_products_sample": reports.top_products(reviews),
    }
    for name, report in expected.items():
        back = spark.read.schema(report.schema).options(header="true").csv(f"{scratch}/{name}")
        assert rows(back) == rows(report), name
        assert manifest[name] == report.count()
    assert rows(run.quality_summary) == rows(reports.quality_summary(spark.read.parquet(source)))
    before = {name: part_files(f"{scratch}/{name}") for name in ALL_REPORTS}
    run_reports(spark, source, scratch)
    for name in ALL_REPORTS:
        assert len(part_files(f"{scratch}/{name}")) == len(before[name]) == 1


def test_review_reports_read_tsv_source(spark, data_root, scratch):
    from reviewlens.sources.tsv import write_reviews_tsv

    raw = read_review_rows(spark, f"{data_root}/sf0.01").drop("line_no")
    write_reviews_tsv(raw.select(*reversed(raw.columns)), f"{scratch}/source")
    run = run_reports(spark, f"{scratch}/source", f"{scratch}/out", source_format="tsv")
    parquet_run = run_reports(spark, f"{data_root}/sf0.01/review_rows.parquet", f"{scratch}/out2")
    assert rows(run.manifest) == rows(parquet_run.manifest)
    assert rows(run.dataset_overview) == rows(parquet_run.dataset_overview)


def test_clean_table_write_is_the_clean_rows_and_rerun_replaces(spark, data_root, scratch):
    raw = read_review_rows(spark, f"{data_root}/odd")
    clean = clean_reviews(raw)
    persisted.write_clean_table(clean, scratch)
    persisted.write_clean_table(clean, scratch)
    back = spark.read.parquet(scratch).select(*CLEAN_COLUMNS)
    assert_same_rows(rows(back), rows(clean))
    counts = rows(persisted.partition_counts(spark, scratch))
    assert sum(c for _, c in counts) == clean.count()


def test_csv_round_trip_keeps_every_value(spark, data_root, scratch):
    clean = clean_reviews(read_review_rows(spark, f"{data_root}/odd"))
    # Invented rows with text that CSV must protect.
    tricky = spark.createDataFrame(
        [
            ("C1", "R1", "P1", ' lead, "quoted" , trail ', 5, 1, 3, "N ", None, 0.333, "Positive"),
            ("C2", "R2", "P2", "tab\there\nnewline é ™ ®", 1, 0, 0, " y", None, None, "Negative"),
            (None, "R3", "P3", None, 3, 2, 4, None, None, 0.5, "Neutral"),
            ("C4", "R4", "P4", '"', 4, 0, 1, "Y", None, 0.0, "Positive"),
        ],
        CLEAN_SCHEMA,
    ).withColumn("review_date", F.to_date(F.lit("2015-08-31")))
    table = clean.unionByName(tricky)
    back = persisted.csv_round_trip(spark, table, f"{scratch}/csv")
    assert_same_rows(rows(back), rows(table), places=15)


def test_current_reviews_merge_matches_plain_rules_and_is_idempotent(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.1"
    clean_rows = clean_reviews(read_review_rows(spark, data_dir), keep=("line_no",))
    feed = persisted.clean_feed_records(read_review_feed(spark, data_dir))
    rows_v, feed_v = upserts.versions_from_rows(clean_rows), upserts.versions_from_feed(feed)
    merged = persisted.merge_reviews_table(spark, f"{scratch}/table", rows_v, feed_v)
    again = persisted.merge_reviews_table(spark, f"{scratch}/table", rows_v, feed_v)
    assert_same_rows(rows(again), rows(merged))
    assert spark.read.parquet(f"{scratch}/table/log").count() == 1  # nothing newer, so no new version
    in_parts = persisted.merge_reviews_table(spark, f"{scratch}/parts", rows_v, feed_v.where("priority.line_no % 2 = 0"))
    in_parts = persisted.merge_reviews_table(spark, f"{scratch}/parts", rows_v, feed_v)
    assert_same_rows(rows(in_parts), rows(merged))

    best = {}
    for r in feed.collect():
        key = (1, r.delivered_at, r.feed_file, r.line_no)
        if r.review_id not in best or key > best[r.review_id][0]:
            best[r.review_id] = (key, r, "feed")
    for r in clean_rows.collect():
        key = (0, r.line_no)
        current = best.get(r.review_id)
        if current is None or (current[2] == "rows" and key > current[0]):
            best[r.review_id] = (key, r, "rows")
    expected = [
        tuple([r.review_id] + [getattr(r, c) for c in upserts.CURRENT_COLUMNS[1:]] + [origin])
        for _, r, origin in best.values()
    ]
    got = rows(merged.select(*upserts.CURRENT_COLUMNS, "origin"))
    assert_same_rows(got, expected)


def test_vote_upsert_ignores_order_and_repeats(spark, data_root):
    data_dir = f"{data_root}/odd"
    clean_rows = clean_reviews(read_review_rows(spark, data_dir), keep=("line_no",))
    snaps = spark.read.parquet(f"{data_dir}/vote_snapshots.parquet")
    once = rows(upserts.vote_snapshot_upsert(clean_rows, snaps))
    shuffled = snaps.unionByName(snaps).repartition(7)
    assert_same_rows(rows(upserts.vote_snapshot_upsert(clean_rows, shuffled)), once)


@pytest.mark.parametrize("n", [1000, 100_000])
def test_head_sample_reports_equal_the_direct_reports(spark, data_root, scratch, n):
    raw = read_review_rows(spark, f"{data_root}/odd")
    manifest = dict(rows(persisted.run_head_reports(spark, raw, scratch, n=n)))
    assert list(manifest) == ["head_rating_distribution", "head_verified_analysis"]
    for name, direct in (
        ("head_rating_distribution", reports.head_rating_distribution(raw, n)),
        ("head_verified_analysis", reports.head_verified_analysis(raw, n)),
    ):
        back = spark.read.schema(direct.schema).options(header="true").csv(f"{scratch}/{name}")
        assert_same_rows(rows(back), rows(direct), places=12)
        assert manifest[name] == direct.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rollup_reports_equal_direct_reports(spark, data_root, folder):
    from reviewlens.operators import rollup

    reviews = clean_reviews(read_review_rows(spark, f"{data_root}/{folder}"))
    sums = rollup.report_rollup(reviews).cache()
    sums.createOrReplaceTempView("rollup_under_test")
    reports.register_reviews(reviews, "reviews_under_test")
    pairs = [
        (rollup.rating_distribution(sums), reports.rating_distribution(reviews)),
        (rollup.sentiment_summary(sums), reports.sentiment_summary(reviews)),
        (rollup.verified_purchase_analysis(sums), reports.verified_purchase_analysis(reviews)),
        (rollup.helpfulness_by_rating(sums), reports.helpfulness_by_rating(reviews)),
        (rollup.monthly_review_trend(sums), reports.monthly_review_trend(reviews)),
        (rollup.sql_verified_summary(spark, "rollup_under_test"), reports.sql_verified_summary(spark, "reviews_under_test")),
    ]
    for derived, direct in pairs:
        assert [(f.name, f.dataType) for f in derived.schema] == [(f.name, f.dataType) for f in direct.schema]
        assert rows(derived) == rows(direct)


def test_review_reports_can_include_the_head_reports(spark, data_root, scratch):
    run = run_reports(spark, f"{data_root}/sf0.01/review_rows.parquet", scratch, head_n=1000)
    manifest = dict(rows(run.manifest))
    assert list(manifest) == list(ALL_REPORTS) + ["head_rating_distribution", "head_verified_analysis"]
    assert os.path.isdir(f"{scratch}/head_verified_analysis")


def test_every_written_report_reads_back_equal(spark, data_root, scratch):
    source = f"{data_root}/odd/review_rows.parquet"
    run_reports(spark, source, scratch)
    raw = spark.read.parquet(source)
    reviews = clean_reviews(raw)
    reports.register_reviews(reviews, "odd_reviews")
    expected = {
        "quality_summary": reports.quality_summary(raw),
        "dataset_overview": reports.dataset_overview(reviews),
        "rating_distribution": reports.rating_distribution(reviews),
        "sentiment_summary": reports.sentiment_summary(reviews),
        "verified_purchase_analysis": reports.verified_purchase_analysis(reviews),
        "helpfulness_by_rating": reports.helpfulness_by_rating(reviews),
        "monthly_review_trend": reports.monthly_review_trend(reviews),
        "top_products_sample": reports.top_products(reviews),
        "sql_verified_summary": reports.sql_verified_summary(spark, "odd_reviews"),
    }
    for name, report in expected.items():
        back = spark.read.schema(report.schema).options(header="true").csv(f"{scratch}/{name}")
        assert back.columns == report.columns, name
        assert rows(back) == rows(report), name


def test_quarantine_and_clean_rows_are_all_rows(spark, data_root):
    from reviewlens.operators.cleaning import quarantine_rows

    raw = read_review_rows(spark, f"{data_root}/odd")
    quarantined = quarantine_rows(raw)
    clean = clean_reviews(raw, keep=("line_no",))
    assert quarantined.count() + clean.count() == raw.count()
    assert quarantined.join(clean, "line_no").count() == 0
