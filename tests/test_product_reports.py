"""Reports on products against brute-force versions. All reviews are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators.fair_ratings import leniency_adjusted_ratings
from reviewlens.operators.rating_history import cheapest_periods, rating_change_points, review_bursts
from reviewlens.operators.related_products import also_reviewed_products, product_recommendations
from reviewlens.operators.similar_titles import similar_product_titles
from reviewlens.operators.skew import join_in_slices
from reviewlens.plans import versions

DAY = dt.date(2015, 1, 1)


def reviews(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, product_id string, star_rating int, review_date date, sentiment_label string")


def related_by_brute_force(pairs: set[tuple[str, str]], k: int, least: int) -> set[tuple]:
    reviewers = defaultdict(set)
    for customer, product in pairs:
        reviewers[product].add(customer)
    found = set()
    for a, own in reviewers.items():
        scored = []
        for b, other in reviewers.items():
            shared = len(own & other)
            if a != b and shared >= least:
                scored.append((-shared / len(own | other), -shared, b))
        found |= {(a, b, rank, -shared, -similarity) for rank, (similarity, shared, b) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("least", [1, 3])
def test_related_products_with_very_active_customers(spark, least):
    pick = random.Random(1)
    pairs = {(f"c{pick.randint(0, 60)}", f"p{pick.randint(0, 40)}") for _ in range(500)}
    pairs |= {(customer, f"p{i}") for customer in ("all", "everything", "most") for i in range(0, 41, 1 + (customer == "most"))}
    rows = [(customer, product, 5, DAY, "Positive") for customer, product in pairs] * 2 + [(None, f"p{i}", 5, DAY, "Positive") for i in range(9)]
    found = also_reviewed_products(reviews(spark, rows), k=5, min_shared=least).collect()
    assert {tuple(row) for row in found} == related_by_brute_force(pairs, 5, least)


def test_a_customer_of_thousands_of_products_makes_no_pairs(spark, monkeypatch):
    from reviewlens.operators import related_products

    pairs = {("busy", f"p{i}") for i in range(5000)} | {(f"c{i}", f"p{i // 3 + j}") for i in range(600) for j in range(2)}
    seen = {}

    def written(rows, purpose):
        seen[purpose] = rows.persist()
        return seen[purpose]

    monkeypatch.setattr(related_products, "written", written)
    found = also_reviewed_products(reviews(spark, [(c, p, 5, DAY, "Positive") for c, p in pairs])).collect()
    assert {tuple(row) for row in found} == related_by_brute_force({pair for pair in pairs if int(pair[1][1:]) < 300}, 10, 3)
    assert seen["product-pairs"].count() < 1000


def test_customers_of_one_product_are_not_paired(spark, monkeypatch):
    from reviewlens.operators import related_products

    pairs = {(f"one{i}", f"p{i % 4}") for i in range(200)} | {(f"c{i}", f"p{j}") for i in range(6) for j in range(2)}
    seen = {}

    def written(rows, purpose):
        seen[purpose] = rows.persist()
        return seen[purpose]

    monkeypatch.setattr(related_products, "written", written)
    found = also_reviewed_products(reviews(spark, [(c, p, 5, DAY, "Positive") for c, p in pairs])).collect()
    assert {tuple(row) for row in found} == related_by_brute_force(pairs, 10, 3)
    assert 0 < seen["reviewers-to-pair"].count() <= 12


def test_copies_for_slices_are_not_broadcast(spark, capsys):
    rows = spark.range(100).selectExpr("id % 5 key", "id spread")
    joined = join_in_slices(rows, spark.range(4).selectExpr("id key", "id * 2 value"), "key", "spread")
    joined.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert sorted((row.spread, row.value) for row in joined.collect()) == [(i, i % 5 * 2) for i in range(100) if i % 5 < 4]


def test_recommendations_leave_out_known_products(spark):
    related = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.25), ("d", "c", 0.25), ("d", "a", 0.9)], "product_id string, related_product_id string, similarity double")
    rows = [("x", "a", 5, DAY, "Positive"), ("x", "d", 4, DAY, "Positive"), ("y", "a", 1, DAY, "Negative"), ("z", "a", 5, DAY, "Positive"), ("z", "b", 1, DAY, "Negative")]
    found = product_recommendations(reviews(spark, rows), related).collect()
    assert {tuple(row) for row in found} == {("x", "b", 1, 0.5, 1), ("x", "c", 2, 0.5, 2), ("z", "c", 1, 0.25, 1)}


def test_cheapest_periods_equal_all_cuts():
    pick = random.Random(2)
    for _ in range(60):
        days = [[pick.choice([1, 5, pick.randint(1, 5)]) for _ in range(pick.randint(1, 5))] for _ in range(pick.randint(1, 9))]
        everything = [rating for day in days for rating in day]
        price = 3 * np.var(everything) * math.log(len(everything))
        best = None
        for cut in itertools.product([0, 1], repeat=len(days) - 1):
            starts = [0, *(i + 1 for i, new in enumerate(cut) if new)]
            parts = [sum(days[a:b], []) for a, b in zip(starts, [*starts[1:], len(days)], strict=True)]
            order = (round(sum(np.var(part) * len(part) for part in parts) + price * (len(parts) - 1), 6), len(parts), starts)
            best = min(best or order, order)
        daily = np.array([(len(day), sum(day), sum(rating * rating for rating in day)) for day in days]).T
        assert cheapest_periods(*daily) == best[2]


def test_change_points_and_bursts(spark):
    rows = [("c", "fell", 5 if i < 40 else 1, DAY + dt.timedelta(i), "") for i in range(80)] + [("c", "few", 5, DAY, "")] * 19
    rows += [("c", "one day", 4, DAY, "")] * 20 + [("c", "fell", 2, DAY + dt.timedelta(60), "")] * 2
    found = {(row.product_id, row.period_start, row.period_end, row.review_count, row.average_rating) for row in rating_change_points(reviews(spark, rows)).collect()}
    assert found == {("fell", DAY, DAY + dt.timedelta(39), 40, 5.0), ("fell", DAY + dt.timedelta(40), DAY + dt.timedelta(79), 42, 1.05), ("one day", DAY, DAY, 20, 4.0)}
    bursts = {tuple(row) for row in review_bursts(reviews(spark, rows)).collect()}
    assert bursts == {("fell", DAY + dt.timedelta(31), 32, 82, 2.19, 3.48), ("one day", DAY, 20, 20, 4.0, None)}


def test_equal_ratings_stay_as_they_are(spark):
    pick = random.Random(3)
    rows = [(f"c{pick.randint(0, 9)}", f"p{pick.randint(0, 9)}", 4, DAY, "") for _ in range(50)]
    assert {row.adjusted_rating for row in leniency_adjusted_ratings(reviews(spark, rows)).collect()} == {4.0}
    assert leniency_adjusted_ratings(reviews(spark, [])).count() == 0


def test_adjusted_ratings_solve_the_least_squares(spark):
    pick = random.Random(4)
    rows = [(f"c{min(pick.randint(0, 30), pick.randint(0, 30))}", f"p{min(pick.randint(0, 20), pick.randint(0, 20))}", pick.randint(1, 5), DAY, "") for _ in range(400)]
    customers, products = sorted({row[0] for row in rows}), sorted({row[1] for row in rows})
    held = np.zeros((len(rows), len(products) + len(customers)))
    for i, (customer, product, *_) in enumerate(rows):
        held[i, products.index(product)] = held[i, len(products) + customers.index(customer)] = 1
    stars = np.array([row[2] for row in rows], float)
    exact = np.linalg.solve(held.T @ held + 5 * np.eye(held.shape[1]), held.T @ (stars - stars.mean())) + stars.mean()
    found = {row.product_id: row.adjusted_rating for row in leniency_adjusted_ratings(reviews(spark, rows)).collect()}
    assert found == pytest.approx(dict(zip(products, exact, strict=False)), abs=2e-4)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_titles_equal_brute_force(spark):
    pick = random.Random(5)
    rows = []
    for _ in range(12):
        title = "".join(pick.choice("abcé 日😀1") for _ in range(pick.randint(9, 30)))
        for _ in range(14):
            changed = list(title)
            for _ in range(pick.randint(0, 3)):
                place = pick.randint(0, len(changed))
                changed[place : place + pick.randint(0, 1)] = pick.choice(["", "a", "é", "日", " ", "2"])
            rows.append(("".join(changed).upper() + pick.choice(["", "  "]), f"p{pick.randint(0, 5)}"))
    products = defaultdict(set)
    for title, product in rows:
        products[" ".join(title.lower().split())].add(product)
    expected = set()
    for a, b in itertools.combinations(sorted(title for title in products if len(title) >= 10), 2):
        if [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()] and distance(a, b) <= 2:
            expected.add((a, b, distance(a, b), len(products[a]), len(products[b]), len(products[a] & products[b])))
    found = similar_product_titles(spark.createDataFrame([*rows, (None, "p1"), ("short", "p1")], "product_title string, product_id string"))
    assert len(expected) > 50
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_a_merge_writes_only_the_buckets_it_changes(spark, scratch):
    rows = spark.range(500).select(F.col("id").cast("string").alias("key"), F.lit(0).alias("value"))
    assert versions.merge_rows(spark, scratch, rows.limit(0), ["key"]).count() == 0
    versions.merge_rows(spark, scratch, rows, ["key"])
    changed = spark.createDataFrame([("7", 1), ("new", 2)], "key string, value int")
    merged = {row.key: row.value for row in versions.merge_rows(spark, scratch, changed, ["key"]).collect()}
    assert merged == {str(i): int(i == 7) for i in range(500)} | {"new": 2}
    sizes = [len(row.buckets) for row in spark.read.parquet(f"{scratch}/log").orderBy("version").collect()]
    assert sizes[0] == 0 and sizes[1] > 50 and sizes[2] <= 2
    spark.createDataFrame([("no table",)], "text string").write.mode("append").text(f"{scratch}/damaged/log")
    with pytest.raises(Exception, match="(?i)parquet"):
        versions.read_latest(spark, f"{scratch}/damaged").collect()


def test_screening_looks_only_at_shared_keys(spark, scratch, monkeypatch):
    from reviewlens.operators import screening
    from reviewlens.plans.persisted import screen_reviews

    store, seen = screening.written, {}

    def written(rows, purpose):
        seen[purpose] = store(rows, purpose)
        return seen[purpose]

    monkeypatch.setattr(screening, "written", written)
    text = "made up words " * 9
    rows = [(i, f"r{i}", f"c{i}", "p", 5, DAY, f"{i} {text}") for i in range(50)]
    rows += [(50, "r0", "c0", "p", 4, DAY, "again"), (51, "new", "c1", "p", 3, DAY, "changed"), (52, "copy", None, "q", 1, DAY, f"2 {text}"), (53, "own", "c2", "q", 1, DAY, f"2 {text}")]
    table = spark.createDataFrame(rows, "line_no long, review_id string, customer_id string, product_id string, star_rating int, review_date date, review_body string")
    statuses = {row.line_no: row.status for row in screen_reviews(table, scratch).collect()}
    aside = {0: "repeated", 1: "superseded", 52: "copied"}
    assert statuses == {i: aside.get(i, "kept") for i in range(54)}
    assert {row.line_no: row.status for row in spark.read.parquet(f"{scratch}/set_aside").collect()} == aside
    assert Counter(map(tuple, spark.read.parquet(f"{scratch}/kept").collect())) == Counter(row for row in rows if row[0] not in aside)
    assert [seen[f"shared-{key}"].count() for key in ("review_id", "opinion", "text")] == [1, 1, 1]
