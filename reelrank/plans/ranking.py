"""Jobs over ratings and the catalog: popularity, profiles, per-facet
rankings and recent actions."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import facets as fa
from reelrank.operators import popularity as pop
from reelrank.operators import recency as rec
from reelrank.plans.common import materialize, outputs, spread, store
from reelrank.sinks.files import CSV_EXACT, packed_rows, ragged_lines, write_csv
from reelrank.sinks.tables import publish_replace, publish_upsert
from reelrank.sources import tables as t

ITEM_COUNT_SCHEMA = "idx_movie BIGINT, views BIGINT"
# A task that counts the values of all facets holds about 300 bytes a rating.
RATINGS_PER_TASK = 1_000_000


def spread_ratings(spark: SparkSession, data_dir: str):
    """Ratings for the facet jobs, which multiply each row by the item's facet
    values: a thinly split file is first spread over the cores, and large splits
    over enough tasks to bound what each of them counts."""
    ratings = t.ratings(spark, data_dir)
    tasks = math.ceil(ratings.count() / RATINGS_PER_TASK)
    if tasks <= ratings.rdd.getNumPartitions():
        return spread(ratings)
    # A user's ratings meet in a few tasks, which sum most counts before they are shuffled.
    return ratings.repartition(max(tasks, spark.sparkContext.defaultParallelism), "idx_user", F.pmod("idx_movie", F.lit(4)))


def popular_items(spark: SparkSession, data_dir: str, counts: DataFrame | None = None) -> DataFrame:
    """The 25 most-rated catalog items; replaces the popularity table (bucket 0)
    and writes a headerless movie_id,views CSV.  ``counts`` are the item counts, if known."""
    top = materialize(pop.popular_items(t.ratings(spark, data_dir), t.movies(spark, data_dir), counts=counts))
    publish_replace(top.withColumn("bucket", F.lit(0)), "popular_items", store(spark))
    write_csv(top.orderBy("rank").select("movie_id", "views"), outputs(spark, "popular_items_csv"))
    return top


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.item_counts(t.ratings(spark, data_dir))


def attach_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.attach_item_ids(pop.item_counts(t.ratings(spark, data_dir)), t.movies(spark, data_dir))


def write_counts_csv(spark: SparkSession, data_dir: str, header: bool = False) -> DataFrame:
    """Per-item counts written as CSV (overwriting the folder) and read back."""
    path = outputs(spark, "item_counts_csv")
    write_csv(pop.item_counts(t.ratings(spark, data_dir)), path, header=header)
    return spark.read.schema(ITEM_COUNT_SCHEMA).option("header", str(header).lower()).csv(path)


def explode_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.explode_facets(t.movies(spark, data_dir))


def attach_facets(spark: SparkSession, data_dir: str, facet: str = "genres") -> DataFrame:
    return fa.attach_facets(spread_ratings(spark, data_dir), t.movies(spark, data_dir), facet)


def user_facet_counts(spark: SparkSession, data_dir: str, facet: str = "genres") -> DataFrame:
    return fa.user_facet_counts(spread_ratings(spark, data_dir), t.movies(spark, data_dir), facet)


def user_facet_totals(spark: SparkSession, data_dir: str, facet: str = "genres") -> DataFrame:
    return fa.user_facet_totals(spread_ratings(spark, data_dir), t.movies(spark, data_dir), facet)


def facet_shares(spark: SparkSession, data_dir: str, facet: str = "genres") -> DataFrame:
    return fa.facet_shares(spread_ratings(spark, data_dir), t.movies(spark, data_dir), facet)


def _publish_profile(profile: DataFrame, facet: str) -> None:
    lists = materialize(rec.collect_ranked(profile, "idx_user", "profile", ("rank", "value", "share")))
    publish_upsert(lists, f"{facet}_profile", ["idx_user"], store(profile.sparkSession))


def user_profile(spark: SparkSession, data_dir: str, facet: str) -> DataFrame:
    """One facet's profile; upserts each user's ranked list keyed by idx_user."""
    profile = materialize(fa.user_profile(spread_ratings(spark, data_dir), t.movies(spark, data_dir), facet))
    _publish_profile(profile, facet)
    return profile


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profile(spark, data_dir, "genres")


def user_director_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profile(spark, data_dir, "directors")


def user_writer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profile(spark, data_dir, "writers")


def user_actor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profile(spark, data_dir, "actors")


def user_facet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four profiles from one scan; upserts the four profile tables."""
    profiles = materialize(fa.user_facet_profiles(spread_ratings(spark, data_dir), t.movies(spark, data_dir)))
    # The four tables are independent; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(t.FACETS)) as pool:
        done = [pool.submit(_publish_profile, profiles.where(F.col("facet") == facet).drop("facet"), facet)
                for facet in t.FACETS]
        for d in done:
            d.result()
    return profiles


def _publish_top_items(top: DataFrame) -> None:
    """Upsert lists keyed by value into the one table of best items per facet value."""
    lists = materialize(rec.collect_ranked(top, "value", "items", ("rank", "movie_id", "rating", "idx", "facet")))
    publish_upsert(lists, "specific_profile", ["value"], store(top.sparkSession))


def top_items_by_facet(spark: SparkSession, data_dir: str, facet: str) -> DataFrame:
    """Best-rated items per value of one facet; upserts lists keyed by value."""
    top = materialize(fa.top_items_by_facet(t.movies(spark, data_dir), facet))
    _publish_top_items(top.withColumn("facet", F.lit(facet)))
    return top


def top_items_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_by_facet(spark, data_dir, "genres")


def top_items_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_by_facet(spark, data_dir, "directors")


def top_items_by_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_by_facet(spark, data_dir, "writers")


def top_items_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_by_facet(spark, data_dir, "actors")


def facet_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lookup keyed by facet value; upserts it (keys absent from the run survive)."""
    index = materialize(fa.facet_index(t.movies(spark, data_dir)))
    _publish_top_items(index)
    return index


def recent_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten latest rated items; replaces the recent-actions table with
    one list per user ordered by rank then idx_movie."""
    ranked = materialize(rec.recent_actions(t.ratings(spark, data_dir)))
    lists = rec.collect_ranked(ranked, "idx_user", "actions", ("rank", "idx_movie", "time"))
    publish_replace(lists, "recent_actions", store(spark))
    return ranked


def collect_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.collect_ranked(rec.recent_actions(t.ratings(spark, data_dir)))


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.day_bounds(t.ratings(spark, data_dir))


def ratings_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating history as 'rating' events, also written as headed CSV."""
    events = rec.ratings_to_events(t.ratings(spark, data_dir))
    write_csv(events, outputs(spark, "rating_events_csv"), header=True)
    return events


def write_ragged_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent actions as 'user,item|time,...' text lines, written and returned."""
    lists = rec.collect_ranked(rec.recent_actions(t.ratings(spark, data_dir)))
    lines = materialize(ragged_lines(lists, "idx_user", "actions", ("idx_movie", "time")))
    lines.write.text(outputs(spark, "recent_actions_lines"))
    return lines


def write_packed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre profiles as 'user','genre:share|...' CSV rows, written and returned."""
    profile = fa.user_profile(spread_ratings(spark, data_dir), t.movies(spark, data_dir), "genres")
    lists = rec.collect_ranked(profile, "idx_user", "profile", ("rank", "value", "share"))
    rows = materialize(packed_rows(lists, "idx_user", "profile", ("value", "share")))
    rows.write.options(**CSV_EXACT).csv(outputs(spark, "genre_profile_packed"))
    return rows


# DuckDB references for the export jobs above.
WRITE_CSV_SQL = pop.ITEM_COUNTS_SQL

WRITE_RAGGED_LISTS_SQL = f"""
SELECT CAST(idx_user AS VARCHAR) || ',' ||
       string_agg(CAST(idx_movie AS VARCHAR) || '|' || CAST(time AS VARCHAR), ',' ORDER BY rank, idx_movie, time) AS line
FROM ({rec.RECENT_ACTIONS_SQL}) GROUP BY idx_user
"""

WRITE_PACKED_LISTS_SQL = f"""
SELECT CAST(idx_user AS VARCHAR) AS key,
       string_agg(value || ':' || regexp_replace(regexp_replace(CAST(CAST(share AS DECIMAL(38, 3)) AS VARCHAR),
                  '0+$', ''), '[.]$', '.0'), '|' ORDER BY rank) AS packed
FROM ({fa.USER_GENRE_PROFILE_SQL}) GROUP BY idx_user
"""
