"""Stream ingest of delivered files and the reports kept over it.

Deliveries are invented for the test: small files of feed lines written
to a landing folder one delivery at a time.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from reviewlens.operators import reports
from reviewlens.plans.persisted import clean_feed_records
from reviewlens.schema import FEED_SCHEMA, SOURCE_COLUMNS
from reviewlens.streaming import running_reports
from reviewlens.streaming.feed_ingest import IngestPaths, ingest_batch, read_clean_records, read_quarantine, run_feed_ingest

HEADER = "\t".join(SOURCE_COLUMNS)


def record(review_id, rating, date, flag="Y", votes=("1", "2")):
    return "\t".join(["US", "C1", review_id, "P1", "9", "Title", "Books", rating, votes[0], votes[1], "N", flag, "H", "B", date])


def delivery(name, day, records):
    at = dt.datetime(2015, 10, day, 6, 0)
    lines = [HEADER] + records
    return [(name, i + 1, at, line) for i, line in enumerate(lines)]


DELIVERIES = [
    delivery("d1.tsv", 1, [record("R1", "5", "2015-09-20"), record("R2", "4", "2015-09-28"), record("R3", "five", "2015-09-29")]),
    delivery("d2.tsv", 8, [record("R4", "2", "2015-10-02", "N"), "", record("R5", "3", "2012-01-05")]),
    delivery("d3.tsv", 15, [record("R6", "1", "2015-10-10"), record("R6", "1", "2015-10-10")]),
]


def land(spark, folder, lines, name):
    staged = os.path.join(folder, "_staging", name)
    spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staged)
    part = [f for f in os.listdir(staged) if f.startswith("part-")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, "landing", f"{name}.parquet"))


@pytest.fixture
def landing(tmp_path):
    os.makedirs(tmp_path / "landing")
    return tmp_path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_file_delivered_twice_is_taken_once(spark, landing):
    for i, lines in enumerate(DELIVERIES + [DELIVERIES[0]]):
        land(spark, str(landing), lines, f"n{i}")
    paths = run_feed_ingest(spark, str(landing / "landing"), str(landing / "out"), max_files_per_trigger=1)
    clean = read_clean_records(spark, paths)
    everything = spark.createDataFrame([line for d in DELIVERIES for line in d], FEED_SCHEMA)
    assert rows(clean) == rows(clean_feed_records(everything).select(*clean.columns))
    assert sorted(r.line_no for r in clean.where(F.col("feed_file") == "d3.tsv").collect()) == [2, 3]
    quarantined = read_quarantine(spark, paths).collect()
    assert [(q.feed_file, q.line_no, q.reasons) for q in quarantined] == [("d1.tsv", 4, ["bad_rating"])]


def test_restart_takes_only_new_files(spark, landing):
    land(spark, str(landing), DELIVERIES[0], "a")
    out = str(landing / "out")
    first = rows(read_clean_records(spark, run_feed_ingest(spark, str(landing / "landing"), out)))
    again = rows(read_clean_records(spark, run_feed_ingest(spark, str(landing / "landing"), out)))
    assert first == again and len(first) == 2
    land(spark, str(landing), DELIVERIES[1], "b")
    after = rows(read_clean_records(spark, run_feed_ingest(spark, str(landing / "landing"), out)))
    assert len(after) == 4


def test_replayed_batch_writes_nothing_twice(spark, tmp_path):
    paths = IngestPaths(str(tmp_path / "out"))
    batch = spark.createDataFrame(DELIVERIES[0], FEED_SCHEMA)
    ingest_batch(spark, batch, 0, paths)
    ingest_batch(spark, batch, 0, paths)
    ingest_batch(spark, batch, 1, paths)
    assert read_clean_records(spark, paths).count() == 2


def test_running_reports_and_daily_counts(spark, landing):
    for i, lines in enumerate(DELIVERIES):
        land(spark, str(landing), lines, f"n{i}")
    paths = run_feed_ingest(spark, str(landing / "landing"), str(landing / "out"), max_files_per_trigger=1)
    clean = read_clean_records(spark, paths)
    trend = running_reports.run_running_report(
        spark, paths, running_reports.monthly_trend, str(landing / "trend"), str(landing / "trend_ckpt")
    )
    assert_same_rows([tuple(r) for r in trend.collect()], [tuple(r) for r in reports.monthly_review_trend(clean).collect()])
    days = running_reports.run_daily_counts(spark, paths, str(landing / "days"), str(landing / "days_ckpt"), 15)
    got = {r.review_day: (r.review_count, r.closed) for r in days.collect()}
    # The latest review day seen is 2015-10-10, so days before 2015-09-25 are closed;
    # the 2012 review is far past the bound of its delivery and never counted.
    assert got == {
        dt.date(2015, 9, 20): (1, True),
        dt.date(2015, 9, 28): (1, False),
        dt.date(2015, 10, 2): (1, False),
        dt.date(2015, 10, 10): (2, False),
    }


def test_tsv_deliveries_stream_like_line_tables(spark, tmp_path):
    # Invented deliveries written as the TSV files themselves.
    landing = tmp_path / "tsv"
    os.makedirs(landing)
    for lines in DELIVERIES:
        with open(landing / lines[0][0], "w", encoding="utf-8") as out:
            out.write("\n".join(line for _, _, _, line in lines) + "\n")
    paths = run_feed_ingest(spark, str(landing), str(tmp_path / "out"), landing_format="tsv")
    clean = read_clean_records(spark, paths)
    everything = spark.createDataFrame([line for d in DELIVERIES for line in d], FEED_SCHEMA)
    expected = clean_feed_records(everything)
    assert rows(clean.drop("delivered_at")) == rows(expected.select(*clean.columns).drop("delivered_at"))


def test_tsv_files_of_one_name_in_two_folders_are_both_taken(spark, tmp_path):
    # Invented deliveries: each region sends a file of the same name.
    for region, lines in zip(("uk", "us"), DELIVERIES, strict=False):
        os.makedirs(tmp_path / "tsv" / region)
        with open(tmp_path / "tsv" / region / "reviews.tsv", "w", encoding="utf-8") as out:
            out.write("\n".join(line for _, _, _, line in lines) + "\n")
    paths = run_feed_ingest(spark, str(tmp_path / "tsv" / "*"), str(tmp_path / "out"), landing_format="tsv")
    taken = sorted((r.feed_file, r.review_id) for r in read_clean_records(spark, paths).select("feed_file", "review_id").collect())
    assert taken == [("uk/reviews.tsv", "R1"), ("uk/reviews.tsv", "R2"), ("us/reviews.tsv", "R4"), ("us/reviews.tsv", "R5")]


def test_batch_replayed_after_a_partial_commit(spark, tmp_path):
    from reviewlens.sources.feed import distinct_lines
    from reviewlens.streaming.feed_ingest import split_records

    paths = IngestPaths(str(tmp_path / "out"))
    batch = spark.createDataFrame(DELIVERIES[0], FEED_SCHEMA)
    clean, _ = split_records(distinct_lines(batch))
    # The first attempt committed its clean records, then died before the rest.
    clean.write.parquet(f"{paths.clean}/batch_id=0")
    ingest_batch(spark, batch, 0, paths)
    assert read_clean_records(spark, paths).count() == 2
    assert read_quarantine(spark, paths).count() == 1
    ingest_batch(spark, batch, 0, paths)
    assert read_clean_records(spark, paths).count() == 2
