"""Product ratings with the generosity of their reviewers taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.workspace import written

#: Weight of the squared effects: as strong as this many reviews that say "average".
CAUTION = 5
#: Largest error of an adjusted rating, in stars.
PRECISION = 1e-4


def leniency_adjusted_ratings(reviews: DataFrame, caution: float = CAUTION, precision: float = PRECISION) -> DataFrame:
    """Per product its reviews, plain mean rating, and the mean an average set of reviewers would give.

    A rating is read as the overall mean plus an effect of the product plus one
    of the customer. The effects minimise the squared errors plus ``caution``
    times the squared effects, which draws products and customers with few
    reviews to the middle.

    Either side's best effects follow from the other's by one aggregation, so
    the two are computed in turn. The changes shrink by a steady factor from
    turn to turn; what all later turns could still add up to is known from the
    last two, and the job stops when that is below ``precision``.
    """
    rated = written(
        reviews.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("n"), F.sum("star_rating").alias("stars")),
        "ratings",
    )
    total = rated.agg(F.sum("stars") / F.sum("n")).first()[0]
    if total is None:
        return _adjusted(rated, rated.select("product_id", F.lit(0.0).alias("effect")), 0.0)

    def effects(of: str, given: str, other: DataFrame | None) -> DataFrame:
        known = rated.withColumn("effect", F.lit(0.0)) if other is None else rated.join(other.select(given, "effect"), given)
        left = F.sum(F.col("stars") - F.col("n") * (F.lit(total) + F.col("effect")))
        return known.groupBy(of).agg((left / (F.sum("n") + caution)).alias("effect"))

    products = written(effects("product_id", "customer_id", None), "product-effects")
    change = None
    while True:
        customers = written(effects("customer_id", "product_id", products), "customer-effects")
        before = products.withColumnRenamed("effect", "before")
        products = written(effects("product_id", "customer_id", customers).join(before, "product_id"), "product-effects")
        last, change = change, products.agg(F.max(F.abs(F.col("effect") - F.col("before")))).first()[0]
        products = products.drop("before")
        if change == 0 or last and change < last and change * change / (last - change) <= precision / 2:
            return _adjusted(rated, products, total)


def _adjusted(rated: DataFrame, effects: DataFrame, total: float) -> DataFrame:
    plain = rated.groupBy("product_id").agg(F.sum("n").alias("review_count"), F.round(F.sum("stars") / F.sum("n"), 2).alias("average_rating"))
    return plain.join(effects, "product_id").select("product_id", "review_count", "average_rating", (F.lit(total) + F.col("effect")).alias("adjusted_rating"))
