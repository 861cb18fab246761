"""First votes of delivered reviews, and votes merged into stored ones. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from reviewlens.plans.persisted import merge_votes
from reviewlens.streaming.first_votes import first_votes

OBSERVED = "review_id string, captured_at timestamp_ntz, helpful_votes int, total_votes int"


def at(day: int) -> dt.datetime:
    return dt.datetime(2015, 9, 1) + dt.timedelta(day)


def test_first_votes_after_delivery(spark):
    records = spark.createDataFrame(
        [("f", 2, "R1", at(5)), ("g", 2, "R1", at(7)), ("f", 3, "R2", at(5)), ("f", 4, "R3", at(5))],
        "feed_file string, line_no int, review_id string, delivered_at timestamp_ntz",
    )
    seen = [("R1", at(4), 1, 1), ("R1", at(5), 1, 0), ("R1", at(6), 2, 3), ("R1", at(6), 3, 3), ("R1", at(6), 3, 3), ("R1", at(9), 1, 9),
            ("R2", at(5 + 91), 1, 1), ("R2", at(6), None, 1), ("R3", at(95), 0, 1), ("R9", at(6), 1, 1)]
    found = {(r.feed_file, r.line_no): (r.votes_at, r.helpful_votes, r.total_votes) for r in first_votes(records, spark.createDataFrame(seen, OBSERVED)).collect()}
    assert found == {("f", 2): (at(6), 3, 3), ("g", 2): (at(9), 1, 9), ("f", 3): (None, None, None), ("f", 4): (at(95), 0, 1)}


def test_late_votes_leave_the_stored_ones(spark, scratch):
    rows = spark.createDataFrame([("R1", 1, 0, 0), ("R2", 2, 1, 2), ("R2", 3, 1, 4)], "review_id string, line_no long, helpful_votes int, total_votes int")

    def merged(*seen):
        votes = merge_votes(spark, scratch, rows, spark.createDataFrame(list(seen), OBSERVED))
        return {r.review_id: (r.helpful_votes, r.total_votes, r.votes_as_of) for r in votes.collect()}

    assert merged(("R1", at(5), 1, 2)) == {"R1": (1, 2, at(5)), "R2": (1, 4, None)}
    assert merged(("R1", at(3), 9, 9), ("R2", at(1), 2, 5)) == {"R1": (1, 2, at(5)), "R2": (2, 5, at(1))}
    assert merged() == {"R1": (1, 2, at(5)), "R2": (2, 5, at(1))}
    assert spark.read.parquet(f"{scratch}/log").count() == 2
