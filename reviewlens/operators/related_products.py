"""Products that the same customers review, and recommendations from them.

Two products are related if enough customers reviewed both. Listing all pairs
of every customer's products would let the few customers who review everything
produce nearly all the work. So each product first sets aside its most active
reviewers, one fewer than a related pair must share. A related pair then still
has a common reviewer among the others, and only those are paired up. The
reviewers set aside are looked up for the pairs that were found, which makes
the counts exact again.

Tables that are joined by customer or product are written first: adaptive
execution then knows their sizes and splits the rows of very active customers
and very popular products. Products and customers go through the joins as
numbers, and customers of a single product, who link nothing, stay out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sql_text import half_up
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE
from reviewlens.operators.skew import join_in_slices
from reviewlens.plans.workspace import written


def _reviewers(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written and read back, never to be broadcast: in memory, ids take many times their stored size."""
    return written(rows, purpose).hint("merge")


def _shared_reviewers(reviewers: DataFrame, min_shared: int) -> DataFrame:
    """Pairs a < b of products with at least ``min_shared`` common reviewers, and their number."""
    activity = reviewers.groupBy("customer_id").agg(F.count("*").alias("products")).where("products > 1")
    activity = _stored(activity.withColumn("customer", F.monotonically_increasing_id()), "customer-activity")
    active = _stored(reviewers.join(activity, "customer_id").select("customer", "product", "products"), "active-reviewers")
    most_active = Window.partitionBy("product").orderBy(F.desc("products"), "customer")
    aside = (
        active.withColumn("place", F.row_number().over(most_active))
        .where(F.col("place") < min_shared)
        .groupBy("product")
        .agg(F.collect_set("customer").alias("aside"))
    )
    aside = _stored(aside, "reviewers-aside")
    others = (
        active.join(aside, "product", "left")
        .where("aside is null or not array_contains(aside, customer)")
        .select("customer", "product")
    )
    others = _stored(others, "reviewers-to-pair")
    pairs = (
        others.withColumnRenamed("product", "a")
        .join(others.withColumnRenamed("product", "b"), "customer")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    pairs = _stored(pairs, "product-pairs")
    # Reviewers set aside by one product may have reviewed the other; those set aside by both count once.
    found = pairs.join(aside.select(F.col("product").alias("a"), F.col("aside").alias("aside_a")), "a").join(
        aside.select(F.col("product").alias("b"), F.col("aside").alias("aside_b")), "b"
    )
    asked = F.concat(
        F.transform("aside_a", lambda c: F.struct(c.alias("customer"), F.col("b").alias("product"))),
        F.transform(F.array_except("aside_b", "aside_a"), lambda c: F.struct(c.alias("customer"), F.col("a").alias("product"))),
    )
    looked_up = found.select("a", "b", F.inline(asked)).join(active, ["customer", "product"]).select("a", "b", F.lit(1).cast("long").alias("shared"))
    return pairs.unionByName(looked_up).groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)


def also_reviewed_products(reviews: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """For each product the ``k`` others whose reviewers overlap most with its own.

    Similarity is the share of customers who reviewed both among those who
    reviewed either; at least ``min_shared`` must have reviewed both.
    """
    reviewers = _stored(_reviewers(reviews), "reviewers")
    sizes = reviewers.groupBy("product_id").agg(F.count("*").alias("size")).where(F.col("size") >= min_shared)
    # Numbers in the order of the ids rank ties as the ids would.
    sizes = _stored(sizes.orderBy("product_id").withColumn("product", F.monotonically_increasing_id()), "reviewer-counts")
    known = _stored(reviewers.join(sizes, "product_id").select("customer_id", "product"), "product-reviewers")
    pairs = _shared_reviewers(known, min_shared)
    sized = pairs.join(sizes.select(F.col("product").alias("a"), F.col("size").alias("size_a")), "a").join(
        sizes.select(F.col("product").alias("b"), F.col("size").alias("size_b")), "b"
    )
    both_ways = F.inline(F.array(
        F.struct(F.col("a").alias("product"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("product"), F.col("a").alias("related")),
    ))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    best = Window.partitionBy("product").orderBy(F.desc("similarity"), F.desc("shared_customers"), "related")
    return (
        sized.select(both_ways, F.col("shared").alias("shared_customers"), similarity.alias("similarity"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(sizes.select("product", "product_id"), "product")
        .join(sizes.select(F.col("product").alias("related"), F.col("product_id").alias("related_product_id")), "related")
        .select("product_id", "related_product_id", "rank", "shared_customers", "similarity")
    )


def product_recommendations(reviews: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """For each customer the ``k`` products they have not reviewed that are most related to those they liked.

    ``related`` is the result of :func:`also_reviewed_products`. A product's
    score sums its similarity to the liked products that list it.
    """
    of_customers = reviews.where(F.col("customer_id").isNotNull())
    known = of_customers.select("customer_id", "product_id").distinct()
    liked = of_customers.where(F.col("sentiment_label") == "Positive").select("customer_id", F.col("product_id").alias("liked")).distinct()
    listed = related.select(F.col("product_id").alias("liked"), F.col("related_product_id").alias("product_id"), "similarity")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (
        join_in_slices(liked, listed, "liked", "customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.round(F.sum("similarity"), 9).alias("score"), F.count("*").alias("liked_products"))
        .join(known, ["customer_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("customer_id", "product_id", "rank", "score", "liked_products")
    )


# The same queries restated in SQL (DuckDB dialect) over review_rows, continuing the cleaning CTEs.
_RELATED = """,
pairs AS (SELECT DISTINCT customer_id, product_id FROM clean WHERE customer_id IS NOT NULL),
sizes AS (SELECT product_id, COUNT(*) AS size FROM pairs GROUP BY product_id),
shared AS (SELECT a.product_id, b.product_id AS related_product_id, COUNT(*) AS shared_customers
           FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
           GROUP BY ALL HAVING COUNT(*) >= 3),
scored AS (SELECT s.*, shared_customers / (x.size + y.size - shared_customers) AS similarity
           FROM shared s JOIN sizes x ON s.product_id = x.product_id JOIN sizes y ON s.related_product_id = y.product_id),
related AS (SELECT product_id, related_product_id,
                   CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, shared_customers DESC, related_product_id) AS INT) AS rank,
                   shared_customers, similarity
            FROM scored QUALIFY rank <= 10)"""
ALSO_REVIEWED_PRODUCTS_SQL = CLEAN_ROWS_CTE + _RELATED + " SELECT * FROM related"
PRODUCT_RECOMMENDATIONS_SQL = CLEAN_ROWS_CTE + _RELATED + f""",
liked AS (SELECT DISTINCT customer_id, product_id FROM clean WHERE customer_id IS NOT NULL AND sentiment_label = 'Positive'),
candidates AS (SELECT customer_id, related_product_id AS product_id, {half_up("SUM(similarity)", 9)} AS score, COUNT(*) AS liked_products
               FROM liked JOIN related USING (product_id) GROUP BY ALL)
SELECT customer_id, product_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INT) AS rank, score, liked_products
FROM candidates ANTI JOIN pairs USING (customer_id, product_id) QUALIFY rank <= 10"""
