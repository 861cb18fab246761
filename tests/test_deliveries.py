"""Line numbering of delivered TSV files read in several splits."""

from __future__ import annotations

import os

from reviewlens.sources.deliveries import read_delivery_lines
from reviewlens.sources.feed import tsv_scan


def test_line_numbers_follow_each_file_across_splits(spark, tmp_path):
    # Invented delivery files, large enough to be read in several splits.
    expected = []
    for name, count in (("d1.tsv", 3000), ("d2.tsv", 1200)):
        lines = ["review_id\tstar_rating\tproduct_id\treview_date"]
        lines += [f"R{name[1]}{i}\t{i % 5 + 1}\tP{i % 7}\t2015-09-{i % 28 + 1:02d}" if i % 97 else "" for i in range(1, count)]
        with open(os.path.join(tmp_path, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected += [(name, i + 1, line) for i, line in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_delivery_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 2
        got = sorted((r.feed_file, r.line_no, r.line) for r in lines.collect())
        records = tsv_scan(lines).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(expected)
    assert records == sum(1 for _, n, line in expected if n > 1 and line != "")
