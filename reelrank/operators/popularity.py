"""Item popularity: rating rows per item and the most-rated catalog items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.events import VALID_EVENTS_SQL

POPULAR_K = 25


def item_counts(ratings: DataFrame, rated: bool = False) -> DataFrame:
    """Rating rows per item over the whole history; repeats count, values ignored.

    With ``rated``, a column of that name says how many of them have a value.

    A plain ``groupBy``: Spark aggregates partially before the shuffle, so a hot
    item costs one partial row per input partition.
    """
    values = [F.count("rating").alias("rated")] if rated else []
    return ratings.groupBy("idx_movie").agg(F.count(F.lit(1)).alias("views"), *values)


def attach_item_ids(counts: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner-join per-item counts to the catalog to get the external id.

    Aggregating before the join keeps the join at one row per item.
    """
    catalog = movies.select(F.col("idx").alias("idx_movie"), "movie_id")
    return counts.join(catalog, "idx_movie", "inner").select("idx_movie", "movie_id", "views")


def most_viewed(counts: DataFrame, movies: DataFrame, k: int = POPULAR_K) -> DataFrame:
    """The ``k`` catalog items with the largest counts: rank, movie_id, idx, views.

    Ties go to the smaller movie_id, then the smaller idx.  ``orderBy().limit()``
    plans as a distributed top-k (TakeOrderedAndProject), never a full sort.
    """
    top = (attach_item_ids(counts, movies)
           .withColumnRenamed("idx_movie", "idx")
           .orderBy(F.desc("views"), "movie_id", "idx")
           .limit(k))
    order = Window.orderBy(F.desc("views"), "movie_id", "idx")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "movie_id", "idx", "views")


def popular_items(ratings: DataFrame, movies: DataFrame, k: int = POPULAR_K, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most-rated catalog items over the whole history; ``counts`` are its ``item_counts``, if known."""
    return most_viewed(item_counts(ratings) if counts is None else counts, movies, k)


# DuckDB reference for item_counts over the raw tables.
ITEM_COUNTS_SQL = """
SELECT idx_movie, count(*) AS views FROM ratings GROUP BY idx_movie
"""

# DuckDB reference for attach_item_ids.
ATTACH_ITEM_IDS_SQL = """
SELECT c.idx_movie, m.movie_id, c.views
FROM (SELECT idx_movie, count(*) AS views FROM ratings GROUP BY idx_movie) c
JOIN movies m ON m.idx = c.idx_movie
"""

# DuckDB reference for popular_items.
POPULAR_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.views DESC, m.movie_id, m.idx) AS INTEGER) AS rank,
       m.movie_id, m.idx, c.views
FROM (SELECT idx_movie, count(*) AS views FROM ratings GROUP BY idx_movie) c
JOIN movies m ON m.idx = c.idx_movie
QUALIFY rank <= 25
"""

# DuckDB reference for the popularity kept current from the topic.
LIVE_POPULAR_ITEMS_SQL = f"""
WITH c AS (SELECT idx_movie, count(*) AS views FROM (
    SELECT idx_movie FROM ratings
    UNION ALL SELECT idx_movie FROM ({VALID_EVENTS_SQL}) WHERE type_event = 'rating' AND value IS NOT NULL) GROUP BY idx_movie)
SELECT CAST(row_number() OVER (ORDER BY c.views DESC, m.movie_id, m.idx) AS INTEGER) AS rank,
       m.movie_id, m.idx, c.views
FROM c JOIN movies m ON m.idx = c.idx_movie
QUALIFY rank <= 25
"""
