"""Product titles that differ by a few typing errors.

If two errors are spread over four parts of a title, at least two parts are
untouched, and in the other title they stand at most two places away. So each
title is filed under the six pairs of its parts, and every other title looks
for such pairs at the few places where they can be. Only titles that meet in
half of their text are compared character by character.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.workspace import written

MIN_CHARS = 10
MAX_DISTANCE = 2
PARTS = MAX_DISTANCE + 2


def _places() -> list[tuple[int, int, int, int, int]]:
    """(longer, i, j, shift_i, shift_j): where parts i and j of a title can stand in one that is ``longer`` characters longer."""
    shifts = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    return [
        (longer, i, j, a, b)
        for longer in range(MAX_DISTANCE + 1)
        for i, j in combinations(range(PARTS), 2)
        for a in shifts
        for b in shifts
        if abs(a) + abs(b - a) + abs(longer - b) <= MAX_DISTANCE
    ]


def _key(length: Column, shift_i: Column | int, shift_j: Column | int) -> Column:
    """Hash of parts ``i`` and ``j`` that a title of ``length`` characters has, or would have after the shifts."""

    def part(number: str, shift: Column | int) -> Column:
        start = F.floor(length * F.col(number) / PARTS).cast("int")
        end = F.floor(length * (F.col(number) + 1) / PARTS).cast("int")
        from_here = start + shift
        return F.when(from_here >= 0, F.substring("title", from_here + 1, end - start))

    return F.xxhash64(length, "i", "j", "digits", part("i", shift_i), F.lit("|"), part("j", shift_j))


def similar_product_titles(reviews: DataFrame) -> DataFrame:
    """Pairs of titles at most two typing errors apart with the same digits, and the products under each and under both.

    Titles are compared in lower case with single spaces; those of fewer than
    ten characters are left out.
    """
    title = F.trim(F.regexp_replace(F.lower("product_title"), r"\s+", " "))
    listed = written(reviews.select(title.alias("title"), "product_id").where(F.char_length("title") >= MIN_CHARS).distinct(), "product-titles")
    titles = written(
        listed.groupBy("title").agg(F.count("*").alias("products")).select(
            "title", "products", F.char_length("title").alias("length"), F.regexp_replace("title", "[^0-9]", "").alias("digits")
        ),
        "titles",
    )
    spark = reviews.sparkSession
    pairs = F.inline(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(PARTS), 2))))
    filed = titles.select("*", pairs).select(_key(F.col("length"), 0, 0).alias("key"), F.col("title").alias("filed"))
    places = spark.createDataFrame(_places(), "longer int, i int, j int, shift_i int, shift_j int")
    sought = titles.join(F.broadcast(places), F.col("length") - F.col("longer") >= MIN_CHARS).select(
        _key(F.col("length") - F.col("longer"), F.col("shift_i"), F.col("shift_j")).alias("key"), "title"
    )
    distance = F.levenshtein("title_a", "title_b", MAX_DISTANCE)
    digits = [F.regexp_replace(name, "[^0-9]", "") for name in ("title_a", "title_b")]
    similar = written(
        filed.join(sought, "key")
        .where("filed != title")
        .select(F.least("filed", "title").alias("title_a"), F.greatest("filed", "title").alias("title_b"))
        .distinct()
        .withColumn("distance", distance)
        .where((F.col("distance") >= 0) & (digits[0] == digits[1])),
        "similar-titles",
    )
    under_both = (
        similar.join(listed.withColumnRenamed("title", "title_a"), "title_a")
        .join(listed.withColumnRenamed("title", "title_b"), ["title_b", "product_id"])
        .groupBy("title_a", "title_b")
        .agg(F.count("*").alias("shared"))
    )
    sizes = titles.select("title", "products")
    return (
        similar.join(sizes.toDF("title_a", "products_a"), "title_a")
        .join(sizes.toDF("title_b", "products_b"), "title_b")
        .join(under_both, ["title_a", "title_b"], "left")
        .select("title_a", "title_b", "distance", "products_a", "products_b", F.coalesce("shared", F.lit(0)).cast("long").alias("shared_products"))
    )
