"""Recent activity from the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import SECONDS_PER_DAY, epoch_day
from reelrank.operators.events import RECENT_K, rank_recent


def recent_actions(ratings: DataFrame, k: int = RECENT_K) -> DataFrame:
    """Each user's ``k`` most recent rating rows, ties at the cut kept.

    Repeats and unknown items stay; the rating value is not returned.
    """
    return rank_recent(ratings.select("idx_user", "idx_movie", "time"), k).select(
        "idx_user", "idx_movie", "time", "rank")


def collect_ranked(ranked: DataFrame, key: str = "idx_user", name: str = "actions",
                   fields: tuple[str, ...] = ("rank", "idx_movie", "time")) -> DataFrame:
    """Fold ranked rows into one list per key, ordered by the struct fields.

    Groups are bounded by the rank cut (plus ties), so one list never holds an
    unbounded group.
    """
    return ranked.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def day_bounds(ratings: DataFrame) -> DataFrame:
    """Each UTC day present in the history with its start and next start."""
    days = ratings.select(epoch_day("time").alias("day")).distinct()
    start = F.unix_date("day").cast("bigint") * F.lit(SECONDS_PER_DAY)
    return days.select("day", start.alias("start"),
                       (start + F.lit(SECONDS_PER_DAY)).alias("next_start"))


def ratings_to_events(ratings: DataFrame) -> DataFrame:
    """Rating history as event records of type 'rating', item first."""
    return ratings.select("idx_movie", "idx_user", "rating", "time",
                          F.lit("rating").alias("type_event"))


RECENT_ACTIONS_SQL = """
SELECT idx_user, idx_movie, time, CAST(rank() OVER (PARTITION BY idx_user ORDER BY time DESC) AS INTEGER) AS rank
FROM ratings QUALIFY rank <= 10
"""

COLLECT_RANKED_SQL = f"""
SELECT idx_user, list({{'rank': rank, 'idx_movie': idx_movie, 'time': time}} ORDER BY rank, idx_movie, time) AS actions
FROM ({RECENT_ACTIONS_SQL}) GROUP BY idx_user
"""

DAY_BOUNDS_SQL = """
SELECT DISTINCT CAST(to_timestamp(time) AS DATE) AS day,
       (time // 86400) * 86400 AS start, (time // 86400) * 86400 + 86400 AS next_start
FROM ratings
"""

RATINGS_TO_EVENTS_SQL = """
SELECT idx_movie, idx_user, rating, time, 'rating' AS type_event FROM ratings
"""
