"""Vote counts of each review as dated intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vote_observations(*observed: DataFrame) -> DataFrame:
    """One usable observation per review and time: the one with the most votes.

    Merging stored observations with new ones gives the same table in any
    order, however often they repeat. Late ones find their place in time,
    which finished intervals could not offer: they no longer show when an
    unchanged count was seen again.
    """
    rows = observed[0]
    for more in observed[1:]:
        rows = rows.unionByName(more)
    return (
        rows.where("review_id != '' and helpful_votes is not null and total_votes is not null")
        .groupBy("review_id", "captured_at")
        .agg(F.max(F.struct("total_votes", "helpful_votes")).alias("votes"))
        .select("review_id", "captured_at", "votes.helpful_votes", "votes.total_votes")
    )


def review_vote_history(observations: DataFrame) -> DataFrame:
    """Intervals of unchanged vote counts from :func:`vote_observations` rows; the last one of a review is open."""
    in_time = Window.partitionBy("review_id").orderBy("captured_at")
    votes = F.struct("helpful_votes", "total_votes")
    return (
        observations.withColumn("changed", ~votes.eqNullSafe(F.lag(votes).over(in_time)))
        .where("changed")
        .select(
            "review_id",
            F.col("captured_at").alias("valid_from"),
            F.lead("captured_at").over(in_time).alias("valid_to"),
            "helpful_votes",
            "total_votes",
        )
    )


# The same query restated in SQL (DuckDB dialect) over vote_snapshots.
REVIEW_VOTE_HISTORY_SQL = """
WITH seen AS (
  SELECT review_id, captured_at, helpful_votes, total_votes FROM vote_snapshots
  WHERE review_id <> '' AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id, captured_at ORDER BY total_votes DESC, helpful_votes DESC) = 1),
starts AS (
  SELECT * FROM seen
  WINDOW t AS (PARTITION BY review_id ORDER BY captured_at)
  QUALIFY lag(helpful_votes) OVER t IS DISTINCT FROM helpful_votes OR lag(total_votes) OVER t IS DISTINCT FROM total_votes)
SELECT review_id, captured_at AS valid_from, lead(captured_at) OVER (PARTITION BY review_id ORDER BY captured_at) AS valid_to,
       helpful_votes, total_votes
FROM starts"""
