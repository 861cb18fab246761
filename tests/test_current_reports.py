"""Votes of current reviews, stored vote observations, and rings of copied texts. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from reviewlens.operators import duplicates
from reviewlens.plans import persisted

OBSERVED = "review_id string, captured_at timestamp_ntz, helpful_votes int, total_votes int"


def at(day: int) -> dt.datetime:
    return dt.datetime(2015, 9, day)


def test_late_observations_find_their_place(spark, scratch):
    first = [("R1", at(1), 1, 2), ("R1", at(5), 1, 2), ("R1", at(5), 0, 1), ("", at(1), 1, 1), ("R2", at(1), None, 1)]
    late = [("R1", at(3), 4, 4), ("R1", at(1), 1, 2)]
    persisted.merge_observations(spark, scratch, spark.createDataFrame(first, OBSERVED))
    for _ in range(2):
        stored = persisted.merge_observations(spark, scratch, spark.createDataFrame(late, OBSERVED))
    history = persisted.vote_history.review_vote_history(stored).orderBy("valid_from")
    assert [tuple(r) for r in history.collect()] == [
        ("R1", at(1), at(3), 1, 2), ("R1", at(3), at(5), 4, 4), ("R1", at(5), None, 1, 2),
    ]
    assert spark.read.parquet(f"{scratch}/log").count() == 2


def test_source_rows_added_or_corrected_later_reach_the_table(spark, scratch):
    rows = "review_id string, star_rating int, origin string, priority struct<from_feed int, delivered_at timestamp_ntz, feed_file string, line_no bigint>"

    def versions(*found):
        return spark.createDataFrame([(i, stars, "feed" if day else "rows", (int(bool(day)), day and at(day), day and "f", line)) for i, stars, day, line in found], rows)

    feed = versions(("R2", 5, 1, 1))
    persisted.merge_reviews_table(spark, scratch, versions(("R1", 1, None, 1), ("R2", 1, None, 2), ("R3", 3, None, 9)), feed)
    source = versions(("R1", 2, None, 1), ("R2", 2, None, 2), ("R3", 4, None, 3), ("R4", 4, None, 4))
    for _ in range(2):
        merged = persisted.merge_reviews_table(spark, scratch, source, feed)
    assert {r.review_id: r.star_rating for r in merged.collect()} == {"R1": 2, "R2": 5, "R3": 4, "R4": 4}
    assert spark.read.parquet(f"{scratch}/log").count() == 2


def test_rings_follow_chains_of_copied_texts(spark):
    long = " ".join(["word"] * 25)
    posts = [("c", f"{long} x"), ("b", f"{long} x"), ("b", f"{long} y"), ("a", f"{long} y"), ("a", f"{long} y"),
             ("d", f"{long} z"), ("d", f"{long} z"), ("e", "short"), ("f", "short"), (None, f"{long} z"), ("g", None)]
    rings = duplicates.copied_text_rings(spark.createDataFrame(posts, "customer_id string, review_body string"))
    assert sorted(map(tuple, rings.collect())) == [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)]


def test_refreshed_reports_count_each_review_once_and_rerun_alike(spark, data_root):
    data_dir = f"{data_root}/odd"
    first, again = (sorted(map(tuple, persisted.current_reports_refresh(spark, data_dir).collect()), key=str) for _ in range(2))
    assert first == again
    counted = sum(value for report, _, measure, value in first if report == "rating_distribution" and measure == "count")
    assert counted == persisted.current_reviews_upsert(spark, data_dir).count()
