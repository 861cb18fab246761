"""How single products fared over time: busiest weeks, shifts of the rating level, and returning reviewers.

Products are followed on daily totals. A product has at most one row per
calendar day, so even one that holds a tenth of all reviews is a small group.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sql_text import half_up
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE

WINDOW_DAYS = 30
MIN_REVIEWS = 20
#: Costs this close count as equal; they are sums of squares of small whole numbers.
TOLERANCE = 1e-6


def _daily(reviews: DataFrame) -> DataFrame:
    rating = F.col("star_rating").cast("long")
    return reviews.groupBy("product_id", "review_date").agg(
        F.count("*").alias("n"), F.sum(rating).alias("stars"), F.sum(rating * rating).alias("squares")
    )


def review_bursts(reviews: DataFrame, window_days: int = WINDOW_DAYS, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Each product's ``window_days`` days with the most reviews (the earliest of several), and the ratings inside and outside."""
    day = F.unix_date("review_date")
    ahead = Window.partitionBy("product_id").orderBy("day").rangeBetween(0, window_days - 1)
    windows = _daily(reviews).withColumn("day", day).select(
        "product_id", "review_date", "day", "n", "stars", F.sum("n").over(ahead).alias("held"), F.sum("stars").over(ahead).alias("held_stars")
    )
    best = F.max(F.struct("held", -F.col("day"), "review_date", "held_stars"))
    return (
        windows.groupBy("product_id")
        .agg(F.sum("n").alias("review_count"), F.sum("stars").alias("stars"), best.alias("burst"))
        .where(F.col("review_count") >= min_reviews)
        .select(
            "product_id",
            F.col("burst.review_date").alias("burst_start"),
            F.col("burst.held").alias("burst_reviews"),
            "review_count",
            F.round(F.col("burst.held_stars") / F.col("burst.held"), 2).alias("burst_rating"),
            F.round(F.try_divide(F.col("stars") - F.col("burst.held_stars"), F.col("review_count") - F.col("burst.held")), 2).alias("other_rating"),
        )
    )


def cheapest_periods(n: np.ndarray, stars: np.ndarray, squares: np.ndarray) -> list[int]:
    """First day of each period in the cheapest cut of consecutive days, given each day's reviews and their ratings' sums.

    A period costs its ratings' squared distance from their mean; every period
    after the first costs three times the overall variance times the logarithm
    of the number of reviews. Of equally cheap cuts the one with fewest periods
    counts, then the one that starts its first differing period earlier.
    """
    days = len(n)
    counts, sums, sums_of_squares = (np.append(0, np.cumsum(values)).astype(float) for values in (n, stars, squares))
    total = counts[-1]
    price = 3 * (sums_of_squares[-1] - sums[-1] ** 2 / total) / total * np.log(total)
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for first in reversed(range(days)):
        ends = slice(first + 1, days + 1)
        distance = sums_of_squares[ends] - sums_of_squares[first] - (sums[ends] - sums[first]) ** 2 / (counts[ends] - counts[first])
        costs = distance + cost[ends] + price * (np.arange(first + 1, days + 1) < days)
        cheap = np.flatnonzero(costs <= costs.min() + TOLERANCE)
        chosen = cheap[periods[ends][cheap].argmin()]
        cost[first], periods[first], following[first] = costs[chosen], periods[ends][chosen] + 1, first + 1 + chosen
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def rating_change_points(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """The periods of each product between which its rating level shifted; one row for a product without a shift."""
    fields = [("product_id", pa.string()), ("period_start", pa.date32()), ("period_end", pa.date32()), ("review_count", pa.int64()), ("stars", pa.int64())]

    def cut(group: pa.Table) -> pa.Table:
        group = group.sort_by("review_date")
        n, stars, squares = (group[name].to_numpy() for name in ("n", "stars", "squares"))
        if n.sum() < min_reviews:
            return pa.schema(fields).empty_table()
        starts = cheapest_periods(n, stars, squares)
        ends = [*(start - 1 for start in starts[1:]), len(n) - 1]
        dates: list[dt.date] = group["review_date"].to_pylist()
        columns = [
            [group["product_id"][0].as_py()] * len(starts), [dates[i] for i in starts], [dates[i] for i in ends],
            np.add.reduceat(n, starts), np.add.reduceat(stars, starts),
        ]
        return pa.table([pa.array(values, kind) for values, (_, kind) in zip(columns, fields, strict=True)], schema=pa.schema(fields))

    periods = _daily(reviews).groupBy("product_id").applyInArrow(
        cut, "product_id string, period_start date, period_end date, review_count bigint, stars bigint"
    )
    mean = F.round(F.col("stars") / F.col("review_count"), 2).alias("average_rating")
    return periods.select("product_id", "period_start", "period_end", "review_count", mean)


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """How many of each year's new reviewers were active in that and every later year."""
    years = F.collect_set(F.year("review_date"))
    active = (
        reviews.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(years.alias("years"))
        .select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("active_year"))
        .groupBy("cohort_year", "active_year")
        .agg(F.count("*").alias("active_reviewers"))
    )
    cohort = F.first("active_reviewers").over(Window.partitionBy("cohort_year").orderBy("active_year"))
    return active.withColumn("cohort_reviewers", cohort).withColumn("active_share", F.col("active_reviewers") / F.col("cohort_reviewers"))


# The same queries restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
REVIEW_BURSTS_SQL = CLEAN_ROWS_CTE + f""",
starts AS (SELECT DISTINCT product_id, review_date AS burst_start FROM clean),
held AS (SELECT s.product_id, burst_start, COUNT(*) AS n, SUM(star_rating) AS stars
         FROM starts s JOIN clean c ON s.product_id = c.product_id AND c.review_date BETWEEN burst_start AND burst_start + {WINDOW_DAYS - 1}
         GROUP BY s.product_id, burst_start),
bursts AS (SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, burst_start) = 1),
whole AS (SELECT product_id, COUNT(*) AS review_count, SUM(star_rating) AS stars FROM clean GROUP BY product_id)
SELECT product_id, burst_start, n AS burst_reviews, review_count, {half_up("(h.stars / n)", 2)} AS burst_rating,
       {half_up("((w.stars - h.stars) / NULLIF(review_count - n, 0))", 2)} AS other_rating
FROM bursts h JOIN whole w USING (product_id) WHERE review_count >= {MIN_REVIEWS}"""
REVIEWER_RETENTION_SQL = CLEAN_ROWS_CTE + """,
active AS (SELECT DISTINCT customer_id, year(review_date) AS y FROM clean WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, MIN(y) AS c FROM active GROUP BY customer_id),
sizes AS (SELECT c, COUNT(*) AS n FROM cohorts GROUP BY c)
SELECT CAST(c AS INT) AS cohort_year, CAST(y AS INT) AS active_year, COUNT(*) AS active_reviewers, n AS cohort_reviewers, COUNT(*) / n AS active_share
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (c) GROUP BY c, y, n"""
