"""Hash sample and head sample."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import sampling
from reviewlens.operators.cleaning import clean_reviews


def test_hash_of_review_ids(spark):
    df = spark.createDataFrame([("R1",), ("R2",), ("R5",)], "review_id string")
    got = [r[0] for r in df.select(F.hash("review_id")).collect()]
    assert got == [-305925228, -80448141, 1156997912]


def test_buckets_split_the_table(spark, data_root):
    reviews = clean_reviews(spark.read.parquet(f"{data_root}/sf0.01/review_rows.parquet"))
    sizes = {r.bucket: r.review_count for r in sampling.hash_bucket_sizes(reviews).collect()}
    assert sum(sizes.values()) == reviews.count()
    assert sizes[0] == sampling.hash_sample(reviews).count()
    assert set(sizes) <= set(range(7))


def test_repeated_ids_fall_together(spark, data_root):
    reviews = clean_reviews(spark.read.parquet(f"{data_root}/odd/review_rows.parquet"))
    buckets = reviews.select("review_id", sampling.review_bucket("review_id").alias("b")).distinct()
    assert buckets.groupBy("review_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("n", [1, 7, 1000, 5000, 7199, 7200, 100_000])
def test_head_sample_is_the_first_n_records(spark, data_root, n):
    path = f"{data_root}/sf0.01/review_rows.parquet"
    raw = spark.read.parquet(path).repartition(5)
    got = sorted(r.line_no for r in sampling.head_sample(raw, n).select("line_no").collect())
    expected = [r[0] for r in duckdb.sql(f"SELECT line_no FROM '{path}' ORDER BY line_no LIMIT {n}").fetchall()]
    assert got == expected


def test_head_sample_reads_empty_text_as_null(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/review_rows.parquet")
    head = sampling.head_sample(raw, 7200)
    assert head.where(F.col("review_date") == "").count() == 0
    assert head.columns == raw.columns


@pytest.mark.parametrize("n", [60, 1500, 2500, 5000])
def test_head_sample_without_a_line_number(spark, scratch, n):
    # Records invented for the test, written as two files read in several
    # splits; order follows the files, then the lines within them.
    from reviewlens.sources.tsv import read_reviews_in_order

    for part, ids in (("a", range(0, 2000)), ("b", range(2000, 4000))):
        with open(f"{scratch}/{part}.tsv", "w", encoding="utf-8") as out:
            out.write("review_id\tstar_rating\treview_body\n")
            out.writelines(f"R{i}\t5\tsome text for line {i}\n" for i in ids)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        raw = read_reviews_in_order(spark, f"{scratch}/*.tsv")
        head = sampling.head_sample_ordered(raw, n)
        got = sorted(r.review_id for r in head.collect())
        assert raw.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(f"R{i}" for i in range(min(n, 4000)))


@pytest.mark.parametrize("n", [1, 50, 333, 1999, 2000])
def test_head_cutoff_refines_over_uneven_positions(spark, monkeypatch, n):
    # Positions spread very unevenly (squares plus a far outlier), so the
    # histogram passes must narrow the range several times.
    monkeypatch.setattr(sampling, "HEAD_BUCKETS", 7)
    monkeypatch.setattr(sampling, "HEAD_EXACT_BELOW", 20)
    raw = spark.range(0, 2000).select(
        F.when(F.col("id") == 1999, F.lit(10**15)).otherwise(F.col("id") * F.col("id") + 3).alias("line_no"),
        F.col("id").cast("string").alias("review_id"),
    ).repartition(4)
    positions = sorted(r.line_no for r in raw.collect())
    got = sorted(r.line_no for r in sampling.head_sample(raw, n).collect())
    assert got == positions[:n]
