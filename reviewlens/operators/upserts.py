"""Keeping a current view of each review as new versions and votes arrive.

Both merges pick one winning row per review id by the greatest priority
struct. That is a hash aggregate with map-side partial
aggregation: repeated observations of one popular review collapse inside
each task before the shuffle, and the winner does not depend on arrival
order, so merging the same input twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.stats import mean_of_ratios
from reviewlens.operators.cleaning import helpfulness
from reviewlens.schema import CLEAN_COLUMNS
from reviewlens.functions.sql_text import half_up, ratio_mean
from reviewlens.operators.cleaning import CLEAN_ROWS_CTE

# Columns of the current-reviews table: review_id first, then the other
# clean columns, the origin, and the version's priority.
CURRENT_COLUMNS: tuple[str, ...] = ("review_id",) + tuple(c for c in CLEAN_COLUMNS if c != "review_id")
PRIORITY_FIELDS: tuple[str, ...] = ("from_feed", "delivered_at", "feed_file", "line_no")


def versions_from_rows(clean_rows: DataFrame) -> DataFrame:
    """Clean review_rows rows (with line_no) as candidate versions."""
    return clean_rows.select(
        *CURRENT_COLUMNS,
        F.lit("rows").alias("origin"),
        F.struct(
            F.lit(0).alias("from_feed"),
            F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
            F.lit(None).cast("string").alias("feed_file"),
            F.col("line_no").cast("long").alias("line_no"),
        ).alias("priority"),
    )


def versions_from_feed(feed_records: DataFrame) -> DataFrame:
    """Clean feed records (with delivered_at, feed_file, line_no) as candidate versions."""
    return feed_records.select(
        *CURRENT_COLUMNS,
        F.lit("feed").alias("origin"),
        F.struct(
            F.lit(1).alias("from_feed"),
            F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
            F.col("feed_file").alias("feed_file"),
            F.col("line_no").cast("long").alias("line_no"),
        ).alias("priority"),
    )


def merge_versions(*candidates: DataFrame) -> DataFrame:
    """One row per review id: its highest-priority version.

    Any feed record beats any source row; among feed records the latest
    delivery, then the larger file name, then the larger line number win;
    among source rows the larger line number wins; the values themselves
    decide between versions of the same place. The result keeps the priority,
    so it can itself be merged with later versions.
    """
    union = candidates[0]
    for more in candidates[1:]:
        union = union.unionByName(more)
    payload = [c for c in union.columns if c not in ("review_id", "priority")]
    winner = union.groupBy("review_id").agg(F.max(F.struct("priority", *payload)).alias("v"))
    return winner.select("review_id", *[F.col(f"v.{c}").alias(c) for c in (*payload, "priority")])


def newer_versions(current: DataFrame, *updates: DataFrame) -> DataFrame:
    """The winning updates of reviews that ``current`` lacks or holds in an older version.

    A version that was corrected in place counts as newer, and so does any
    other source row than the one that ``current`` holds.
    """
    fields = [c for c in current.columns if c != "review_id"]
    held = current.select("review_id", F.struct(*fields).alias("held"))
    winners = merge_versions(*updates).join(held, "review_id", "left")
    same_place = F.col("priority").eqNullSafe(F.col("held.priority")) | (F.greatest("priority.from_feed", "held.priority.from_feed") == 0)
    corrected = same_place & ~F.struct(*fields).eqNullSafe(F.col("held"))
    return winners.where(F.col("held").isNull() | (F.col("priority") > F.col("held.priority")) | corrected).drop("held")


def with_latest_votes(current: DataFrame, observations: DataFrame) -> DataFrame:
    """Clean columns of current reviews with votes and helpfulness from each one's latest observation.

    A delivered version already has the votes of its delivery, so only later
    observations replace them.
    """
    merged = current.join(latest_votes(observations), "review_id", "left")
    observed = F.col("votes_as_of").isNotNull() & (
        (F.col("origin") == "rows") | (F.col("votes_as_of") > F.col("priority.delivered_at"))
    )
    votes = {f"{kind}_votes": F.when(observed, F.col(f"obs_{kind}")).otherwise(F.col(f"{kind}_votes")) for kind in ("helpful", "total")}
    return merged.withColumns(votes).withColumn("helpfulness_ratio", helpfulness(F.col("helpful_votes"), F.col("total_votes"))).select(*CLEAN_COLUMNS)


def latest_votes(snapshots: DataFrame) -> DataFrame:
    """Per review id, the latest usable vote observation.

    Usable: both counts present. Latest: greatest captured_at, then larger
    total votes, then larger helpful votes.
    """
    usable = snapshots.where(F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull())
    order = F.struct("captured_at", "total_votes", "helpful_votes")
    return usable.groupBy("review_id").agg(F.max_by(order, order).alias("latest")).select(
        "review_id",
        F.col("latest.helpful_votes").alias("obs_helpful"),
        F.col("latest.total_votes").alias("obs_total"),
        F.col("latest.captured_at").alias("votes_as_of"),
    )


def base_rows(clean_rows: DataFrame) -> DataFrame:
    """Per review id, the clean row with the largest line_no."""
    payload = [c for c in clean_rows.columns if c not in ("review_id", "line_no")]
    return clean_rows.groupBy("review_id").agg(
        F.max_by(F.struct(*payload), F.col("line_no")).alias("b")
    ).select("review_id", *[F.col(f"b.{c}").alias(c) for c in payload])


def apply_vote_snapshots(clean_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Base rows with vote counts and helpfulness from the latest usable observation.

    Observations of ids without clean rows fall away in the left join.
    Columns: the base row's clean columns (votes and ratio replaced) and
    votes_as_of.
    """
    base = base_rows(clean_rows)
    merged = base.join(latest_votes(snapshots), "review_id", "left")
    has_obs = F.col("votes_as_of").isNotNull()
    helpful = F.when(has_obs, F.col("obs_helpful")).otherwise(F.col("helpful_votes"))
    total = F.when(has_obs, F.col("obs_total")).otherwise(F.col("total_votes"))
    return merged.withColumns(
        {"helpful_votes": helpful, "total_votes": total}
    ).withColumn(
        "helpfulness_ratio", helpfulness(F.col("helpful_votes"), F.col("total_votes"))
    ).drop("obs_helpful", "obs_total")


def vote_snapshot_upsert(clean_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """review_id, current vote counts, helpfulness and the observation time."""
    return apply_vote_snapshots(clean_rows.select("review_id", "line_no", "helpful_votes", "total_votes"), snapshots).select(
        "review_id", "helpful_votes", "total_votes", "helpfulness_ratio", "votes_as_of"
    )


def current_helpfulness_by_rating(clean_rows: DataFrame, snapshots: DataFrame, min_votes: int = 10) -> DataFrame:
    """Helpfulness by rating on current vote counts of well-voted reviews."""
    current = apply_vote_snapshots(
        clean_rows.select("review_id", "line_no", "star_rating", "helpful_votes", "total_votes"), snapshots
    )
    return (
        current.where(F.col("total_votes") >= min_votes)
        .groupBy("star_rating")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            mean_of_ratios("helpfulness_ratio", 3).alias("average_helpfulness"),
        )
        .orderBy("star_rating")
    )


# The same query restated in SQL (DuckDB dialect) over review_rows and vote_snapshots.
_CURRENT_VOTES = """,
base AS (SELECT review_id, arg_max(star_rating, line_no) AS star_rating, arg_max(helpful_votes, line_no) AS b_helpful,
                arg_max(total_votes, line_no) AS b_total FROM clean GROUP BY review_id),
obs AS (
  SELECT review_id, arg_max(helpful_votes, (captured_at, total_votes, helpful_votes)) AS o_helpful,
         arg_max(total_votes, (captured_at, total_votes, helpful_votes)) AS o_total, MAX(captured_at) AS votes_as_of
  FROM vote_snapshots WHERE helpful_votes IS NOT NULL AND total_votes IS NOT NULL GROUP BY review_id),
current AS (
  SELECT base.review_id, star_rating,
         CASE WHEN votes_as_of IS NOT NULL THEN o_helpful ELSE b_helpful END AS helpful_votes,
         CASE WHEN votes_as_of IS NOT NULL THEN o_total ELSE b_total END AS total_votes, votes_as_of
  FROM base LEFT JOIN obs ON base.review_id = obs.review_id),
rated AS (
  SELECT *, CASE WHEN total_votes > 0 THEN """ + half_up("CAST(helpful_votes AS DOUBLE) / total_votes", 3) + """ END
              AS helpfulness_ratio
  FROM current)
"""
VOTE_SNAPSHOT_UPSERT_SQL = CLEAN_ROWS_CTE + _CURRENT_VOTES + """
SELECT review_id, helpful_votes, total_votes, helpfulness_ratio, votes_as_of FROM rated"""
CURRENT_HELPFULNESS_BY_RATING_SQL = CLEAN_ROWS_CTE + _CURRENT_VOTES + f"""
SELECT star_rating, CAST(COUNT(DISTINCT review_id) AS BIGINT) AS review_count, {ratio_mean()} AS average_helpfulness
FROM rated WHERE total_votes >= 10 GROUP BY star_rating"""
