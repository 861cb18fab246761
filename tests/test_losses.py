"""Data that arrives in parts, in other formats or under one very frequent key is kept whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.components import connected_components
from reviewlens.plans.review_reports import read_source
from reviewlens.plans.workspace import stable_folder
from reviewlens.schema import FEED_SCHEMA, SOURCE_COLUMNS
from reviewlens.streaming.feed_ingest import read_clean_records, run_feed_ingest


def record(number: int) -> str:
    """A valid review record, made up for the test."""
    values = {"review_id": f"R{number:013d}", "product_id": "B000000001", "star_rating": "5", "review_date": "2015-09-01"}
    values |= {"customer_id": "12345678", "helpful_votes": "0", "total_votes": "0"}
    return "\t".join(values.get(name, "x") for name in SOURCE_COLUMNS)


def test_delivery_in_two_parts_is_taken_whole_and_once(spark, scratch):
    at = dt.datetime(2015, 9, 2)
    lines = [("a.tsv", 1, at, "\t".join(SOURCE_COLUMNS)), *(("a.tsv", n + 2, at, record(n)) for n in range(4))]
    for part in (lines[:3], lines[3:], lines):
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        paths = run_feed_ingest(spark, f"{scratch}/landing", f"{scratch}/out")
    assert sorted(row.line_no for row in read_clean_records(spark, paths).collect()) == [2, 3, 4, 5]


def test_source_format_is_not_guessed_from_the_name(spark, scratch):
    row = spark.createDataFrame([("R1", "P1")], "review_id string, product_id string")
    row.write.parquet(f"{scratch}/reviews")
    assert read_source(spark, f"{scratch}/reviews").first().product_id == "P1"
    with pytest.raises(ValueError):
        read_source(spark, f"{scratch}/reviews", "xml")


def test_files_with_different_headers_are_refused(spark, scratch):
    for columns in (["review_id", "product_id"], ["product_id", "review_id"]):
        frame = spark.createDataFrame([("1", "2")], "review_id string, product_id string").select(columns)
        frame.write.mode("append").csv(f"{scratch}/tsv", sep="\t", header=True)
    with pytest.raises(Exception, match="(?i)header"):
        read_source(spark, f"{scratch}/tsv", "tsv").collect()


def test_output_folder_of_a_source_is_stable(spark):
    assert stable_folder(spark, "x", "/data/a/") == stable_folder(spark, "x", "/data/a") != stable_folder(spark, "x", "/data/b")


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (500, 500), (3, 2)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(links.where(F.lit(False))).count() == 0
