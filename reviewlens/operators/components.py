"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.skew import join_in_slices
from reviewlens.plans.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b) with a partner.

    Works by alternating stars: each node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour, until every component
    is a star around its smallest node. That takes a number of rounds
    logarithmic in the longest chain. Links never leave the cluster, and each
    round is cut off by a checkpoint. Loops, repeated links and nulls are ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = after
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = join_in_slices(both, smallest, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = join_in_slices(larger, smallest, "a", "b").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
