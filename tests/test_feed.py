"""Feed-line parsing against a plain character-by-character parser.

The parser here follows the rules directly: a field starting with a quote
runs to the next lone quote followed by a tab or the line end, a doubled
quote inside it is one quote, and a quote that never closes takes the rest
of the line without the opening quote.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from reviewlens.operators.feed_quality import feed_file_quality
from reviewlens.plans.persisted import clean_feed_records
from reviewlens.schema import FEED_SCHEMA, SOURCE_COLUMNS
from reviewlens.sources.feed import feed_header_check, tsv_scan


def parse_fields(line: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == "\t":
                        closed = True
                        break
                buf.append(line[j])
                j += 1
            if not closed:
                fields.append(line[i + 1:])
                return fields
            fields.append("".join(buf))
            if j + 1 == n:
                return fields
            i = j + 2
            continue
        tab = line.find("\t", i)
        if tab < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:tab])
        i = tab + 1


def brute_force_scan(lines: list[tuple]) -> list[tuple]:
    distinct = {(f, n): (f, n, d, text) for f, n, d, text in lines}
    headers = {f: text.split("\t") for (f, n), (_, _, _, text) in distinct.items() if n == 1}
    out = []
    for (f, n), (_, _, _, text) in distinct.items():
        if n == 1 or text == "":
            continue
        names, fields = headers.get(f, []), parse_fields(text)
        values = []
        for c in SOURCE_COLUMNS:
            value = fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
            values.append(value if value != "" else None)
        out.append((f, n, *values))
    return out


def feed_rows(data_dir: str) -> list[tuple]:
    return duckdb.sql(f"SELECT feed_file, line_no, delivered_at, line FROM '{data_dir}/review_feed.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_scan_matches_plain_parser(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{data_dir}/review_feed.parquet")
    got = sorted(tuple(r) for r in tsv_scan(lines).collect())
    assert got == sorted(brute_force_scan(feed_rows(data_dir)))


# Invented delivery lines covering each parsing rule.
T0 = dt.datetime(2015, 10, 1, 8, 0)
SHUFFLED = ["review_id", "star_rating", "product_id", "review_date", "source_note", "product_title"]
CRAFTED = [
    ("a.tsv", 1, T0, "\t".join(SOURCE_COLUMNS)),
    ("a.tsv", 2, T0, "US\tC1\tR1\tP1\t9\tPlain\tBooks\t5\t1\t2\tN\tY\tHi\tBody\t2015-09-01"),
    ("a.tsv", 3, T0, ""),
    ("a.tsv", 4, T0, 'US\tC2\tR2\tP1\t9\t"Tab\tinside ""quoted"""\tBooks\t4\t0\t0\tN\tY\tHi\t"x"\t2015-09-02'),
    ("a.tsv", 5, T0, 'US\tC3\tR3\tP2\t9\t"never closed\tBooks\t4\t0\t0'),
    ("a.tsv", 6, T0, "US\tC4\tR4\tP3"),
    ("a.tsv", 7, T0, "US\tC5\tR5\tP4\t9\tT\tBooks\t3\t0\t0\tN\tN\tH\tB\t2015-09-03\textra\tmore"),
    ("a.tsv", 8, T0, "US\tC1\tR1\tP1\t9\tPlain\tBooks\t5\t1\t2\tN\tY\tHi\tBody\t2015-09-01"),
    ("b.tsv", 1, T0, "\t".join(SHUFFLED)),
    ("b.tsv", 2, T0, "R6\t 5\tP9\t2015-09-04\tnote\tTitle, with comma"),
    ("b.tsv", 3, T0, 'R7\tfive\tP9\t2015-09-05\tnote\t""'),
]


@pytest.fixture
def crafted(spark):
    delivered_twice = CRAFTED + [row for row in CRAFTED if row[0] == "b.tsv"]
    return spark.createDataFrame(delivered_twice, FEED_SCHEMA)


def test_crafted_lines(crafted):
    got = sorted(tuple(r) for r in tsv_scan(crafted).collect())
    assert got == sorted(brute_force_scan(CRAFTED))
    by_line = {(r[0], r[1]): dict(zip(("feed_file", "line_no", *SOURCE_COLUMNS), r)) for r in got}
    assert by_line[("a.tsv", 4)]["product_title"] == 'Tab\tinside "quoted"'
    assert by_line[("a.tsv", 5)]["product_title"] == "never closed\tBooks\t4\t0\t0"
    assert by_line[("a.tsv", 5)]["star_rating"] is None
    assert by_line[("a.tsv", 6)]["product_parent"] is None
    assert by_line[("b.tsv", 2)]["product_title"] == "Title, with comma"
    assert by_line[("b.tsv", 3)]["product_title"] is None
    assert len(got) == 8


def test_file_quality_counts_each_kind_of_line(crafted):
    rows = {r.feed_file: r for r in feed_file_quality(crafted).collect()}
    a, b = rows["a.tsv"], rows["b.tsv"]
    assert (a.line_count, a.blank_lines, a.record_lines) == (8, 1, 6)
    assert (a.clean_records, a.rejected_records) == (4, 2)
    assert (b.line_count, b.blank_lines, b.record_lines, b.clean_records, b.rejected_records) == (3, 0, 2, 1, 1)


def test_header_check(crafted):
    rows = {r.feed_file: r for r in feed_header_check(crafted).collect()}
    assert rows["a.tsv"].standard_order and rows["a.tsv"].extra_columns == [] and rows["a.tsv"].missing_columns == []
    b = rows["b.tsv"]
    assert b.column_count == 6 and not b.standard_order and b.extra_columns == ["source_note"]
    assert b.missing_columns == sorted(["customer_id", "helpful_votes", "total_votes", "verified_purchase"])


def test_clean_records_keep_repeated_lines_within_a_file(crafted):
    clean = clean_feed_records(crafted).collect()
    assert sorted((r.feed_file, r.line_no) for r in clean) == [
        ("a.tsv", 2), ("a.tsv", 4), ("a.tsv", 7), ("a.tsv", 8), ("b.tsv", 2)
    ]


def test_late_reviews_match_plain_count(spark, data_root):
    from reviewlens.operators.feed_quality import feed_late_reviews

    lines = spark.read.parquet(f"{data_root}/sf0.1/review_feed.parquet")
    clean = clean_feed_records(lines)
    expected = {}
    for r in clean.collect():
        age = (r.delivered_at.date() - r.review_date).days
        e = expected.setdefault(r.feed_file, [0, 0, 0, 0])
        e[0] += 1
        for i, days in enumerate((30, 180, 365)):
            e[i + 1] += age > days
    got = {r.feed_file: [r.record_count, r.late_30_days, r.late_180_days, r.late_365_days] for r in feed_late_reviews(clean).collect()}
    assert got == expected
