"""Facets (genres, directors, writers, actors): user taste profiles and
best-rated items per facet value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import parse_number, round_ratio_half_even, split_list
from reelrank.operators.joins import bounded_broadcast
from reelrank.sources.tables import FACETS

PROFILE_K = 10
TOP_ITEMS_K = 25

# Singular facet names, and the order in which per-facet lists are loaded
# into the one shared lookup table (a later facet overwrites an earlier one).
FACET_SINGULAR = {"actors": "actor", "writers": "writer", "genres": "genre", "directors": "director"}
FACET_LOAD_ORDER = ("actors", "writers", "genres", "directors")


def explode_facets(movies: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """One row per facet token: idx, facet, pos (1-based), value.

    Tokens are kept exactly as written; a name written twice gives two rows.
    All facets come out of one scan of the catalog.
    """
    per_facet = F.array(*[
        F.struct(F.lit(f).alias("facet"), split_list(f).alias("vals")) for f in facets])
    return (movies.select("idx", F.explode(per_facet).alias("f"))
            .select("idx", F.col("f.facet").alias("facet"), F.posexplode("f.vals"))
            .select("idx", "facet", (F.col("pos") + 1).cast("int").alias("pos"),
                    F.col("col").alias("value")))


def movie_facet_values(movies: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """(idx_movie, facet, value) occurrences, ready to join to ratings."""
    return explode_facets(movies, facets).select(
        F.col("idx").alias("idx_movie"), "facet", "value")


def attach_facets(ratings: DataFrame, movies: DataFrame, facet: str = "genres") -> DataFrame:
    """Each rating joined to each value of its movie's facet (a multiset)."""
    values = bounded_broadcast(movie_facet_values(movies, [facet]).drop("facet"))
    return (ratings.select("idx_user", "idx_movie", "time")
            .join(values, "idx_movie", "inner")
            .select("idx_user", "idx_movie", "time", "value"))


def user_facet_value_counts(ratings: DataFrame, movies: DataFrame,
                            facets: Sequence[str] = FACETS, coded: bool = True) -> DataFrame:
    """(idx_user, facet, value, n): how often each user met each facet value.

    The catalog side (items x facet values) has a bounded size and is broadcast
    after a row-count check, so the ratings are never shuffled for the join and
    a hot item causes no skew.  The count aggregates partially before the
    shuffle on (user, value), which also spreads heavy users.

    The large aggregation runs on a 64-bit code of (facet, value) rather than
    on strings.  The codes are checked to be distinct over the catalog's facet
    values; if two values ever share a code, the strings are used instead, so
    the counts are exact either way (``coded=False`` always uses strings).
    """
    values = movie_facet_values(movies, facets)
    dictionary = values.select("facet", "value").distinct().withColumn("code", F.xxhash64("facet", "value"))
    sizes = dictionary.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("code").alias("codes")).first()
    rated = ratings.select("idx_user", "idx_movie")
    if not coded or sizes["n"] != sizes["codes"]:
        return (rated.join(bounded_broadcast(values), "idx_movie", "inner")
                .groupBy("idx_user", "facet", "value")
                .agg(F.count(F.lit(1)).alias("n")))
    coded = bounded_broadcast(values.select("idx_movie", F.xxhash64("facet", "value").alias("code")))
    counts = (rated.join(coded, "idx_movie", "inner")
              .groupBy("idx_user", "code").agg(F.count(F.lit(1)).alias("n")))
    return (counts.join(bounded_broadcast(dictionary), "code", "inner")
            .select("idx_user", "facet", "value", "n"))


def user_facet_counts(ratings: DataFrame, movies: DataFrame, facet: str = "genres") -> DataFrame:
    return user_facet_value_counts(ratings, movies, [facet]).select("idx_user", "value", "n")


def user_facet_totals(ratings: DataFrame, movies: DataFrame, facet: str = "genres") -> DataFrame:
    """Total facet occurrences per user; an item with three genres adds three.

    Needs only the number of values per item, so the join side is one row per item.
    """
    sizes = bounded_broadcast(
        movies.select(F.col("idx").alias("idx_movie"), F.size(split_list(facet)).alias("k"))
        .where("k > 0"))
    return (ratings.select("idx_user", "idx_movie")
            .join(sizes, "idx_movie", "inner")
            .groupBy("idx_user").agg(F.sum("k").alias("total")))


def with_shares(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``share`` = 100 * n / group total, rounded half-even to 3 decimals."""
    total = F.sum("n").over(Window.partitionBy(*group))
    return counts.withColumn("share", round_ratio_half_even(F.col("n"), total))


def facet_shares(ratings: DataFrame, movies: DataFrame, facet: str = "genres") -> DataFrame:
    """Every facet share of every user, before any top-k cut."""
    return with_shares(user_facet_counts(ratings, movies, facet), ["idx_user"]).select(
        "idx_user", "value", "n", "share")


def top_shares(shares: DataFrame, group: Sequence[str], k: int = PROFILE_K) -> DataFrame:
    """Keep each group's ``k`` largest shares, ties by value; adds rank.

    Filtering right after ``row_number`` lets Spark insert a partial group
    limit before the shuffle.
    """
    order = Window.partitionBy(*group).orderBy(F.desc("share"), F.asc("value"))
    return (shares.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k))


def user_profile(ratings: DataFrame, movies: DataFrame, facet: str = "genres",
                 k: int = PROFILE_K) -> DataFrame:
    """Each user's ``k`` largest shares of one facet: idx_user, value, share, rank."""
    shares = with_shares(user_facet_counts(ratings, movies, facet), ["idx_user"])
    return top_shares(shares, ["idx_user"], k).select("idx_user", "value", "share", "rank")


def user_facet_profiles(ratings: DataFrame, movies: DataFrame,
                        facets: Sequence[str] = FACETS, k: int = PROFILE_K) -> DataFrame:
    """All facet profiles in one job over one scan of ratings and catalog."""
    shares = with_shares(user_facet_value_counts(ratings, movies, facets), ["idx_user", "facet"])
    return top_shares(shares, ["idx_user", "facet"], k).select(
        "idx_user", "facet", "value", "share", "rank")


def rated_facet_items(movies: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """(facet, value, idx, movie_id, rating): distinct values per movie, rating 0 if missing."""
    per_facet = F.array(*[
        F.struct(F.lit(f).alias("facet"), F.array_distinct(split_list(f)).alias("vals"))
        for f in facets])
    return (movies.select("idx", "movie_id",
                          F.coalesce(parse_number("rating"), F.lit(0.0)).alias("rating"),
                          F.explode(per_facet).alias("f"))
            .select(F.col("f.facet").alias("facet"), F.explode("f.vals").alias("value"),
                    "idx", "movie_id", "rating"))


def top_items_by_facets(movies: DataFrame, facets: Sequence[str] = FACETS,
                        k: int = TOP_ITEMS_K) -> DataFrame:
    """Per (facet, value), the ``k`` highest-rated catalog movies with rank.

    A hot value (a genre on a third of the catalog) is cut to ``k`` per input
    partition by the partial window group limit before it is shuffled.
    """
    order = Window.partitionBy("facet", "value").orderBy(
        F.desc("rating"), F.asc("movie_id"), F.asc("idx"))
    return (rated_facet_items(movies, facets)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k))


def top_items_by_facet(movies: DataFrame, facet: str, k: int = TOP_ITEMS_K) -> DataFrame:
    """Per value of one facet: value, idx, movie_id, rating, rank."""
    return top_items_by_facets(movies, [facet], k).select("value", "idx", "movie_id", "rating", "rank")


def facet_index(movies: DataFrame, k: int = TOP_ITEMS_K) -> DataFrame:
    """One lookup keyed by facet value; a value in several facets keeps the
    list of the facet loaded last (actors, writers, genres, then directors)."""
    precedence = F.create_map(*[x for i, f in enumerate(FACET_LOAD_ORDER)
                                for x in (F.lit(f), F.lit(i))])
    tops = top_items_by_facets(movies, FACET_LOAD_ORDER, k).withColumn(
        "prec", precedence[F.col("facet")])
    winner = F.max("prec").over(Window.partitionBy("value"))
    singular = F.create_map(*[x for f, s in FACET_SINGULAR.items() for x in (F.lit(f), F.lit(s))])
    return (tops.withColumn("winner", winner).where(F.col("prec") == F.col("winner"))
            .select("value", singular[F.col("facet")].alias("facet"), "idx", "movie_id",
                    "rating", "rank"))


# ---------------------------------------------------------------------------
# DuckDB references.  The tables are registered as views under their names.

# A '|'-joined field as a list: empty tokens dropped, blank or null -> [].
_LIST = ("CASE WHEN {c} IS NULL OR regexp_matches({c}, '^\\s*$') THEN []::VARCHAR[] "
         "ELSE list_filter(string_split({c}, '|'), lambda t: t <> '') END")
# 100 * n / total rounded half-even to 3 decimals, in whole numbers.
_SHARE = ("((100000 * n) // total + CASE WHEN 2 * ((100000 * n) % total) > total "
          "OR (2 * ((100000 * n) % total) = total AND ((100000 * n) // total) % 2 = 1) "
          "THEN 1 ELSE 0 END) / 1000.0")
# Catalog rating text as a number, 0.0 when missing or not numeric.
_RATING0 = ("COALESCE(CASE WHEN regexp_matches(rating, '^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*$') "
            "THEN TRY_CAST(trim(rating) AS DOUBLE) END, 0.0)")


def _counts_sql(facet: str) -> str:
    return f"""
    SELECT r.idx_user, f.value, count(*) AS n
    FROM ratings r
    JOIN (SELECT idx, unnest({_LIST.format(c=facet)}) AS value FROM movies) f ON f.idx = r.idx_movie
    GROUP BY r.idx_user, f.value"""


def _profile_sql(facet: str) -> str:
    return f"""
WITH c AS ({_counts_sql(facet)}),
t AS (SELECT *, CAST(sum(n) OVER (PARTITION BY idx_user) AS BIGINT) AS total FROM c),
s AS (SELECT idx_user, value, {_SHARE} AS share FROM t)
SELECT idx_user, value, share,
       CAST(row_number() OVER (PARTITION BY idx_user ORDER BY share DESC, value) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
"""


def _top_items_sql(facet: str) -> str:
    return f"""
WITH v AS (SELECT idx, movie_id, {_RATING0} AS rating,
                  unnest(list_distinct({_LIST.format(c=facet)})) AS value FROM movies)
SELECT value, idx, movie_id, rating,
       CAST(row_number() OVER (PARTITION BY value ORDER BY rating DESC, movie_id, idx) AS INTEGER) AS rank
FROM v QUALIFY rank <= 25
"""


EXPLODE_FACETS_SQL = "\nUNION ALL\n".join(
    f"SELECT idx, '{f}' AS facet, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS value "
    f"FROM (SELECT idx, {_LIST.format(c=f)} AS l FROM movies)" for f in FACETS)

ATTACH_FACETS_SQL = f"""
SELECT r.idx_user, r.idx_movie, r.time, f.value
FROM ratings r
JOIN (SELECT idx, unnest({_LIST.format(c='genres')}) AS value FROM movies) f ON f.idx = r.idx_movie
"""

USER_FACET_COUNTS_SQL = _counts_sql("genres")

USER_FACET_TOTALS_SQL = f"""
SELECT idx_user, CAST(sum(n) AS BIGINT) AS total FROM ({_counts_sql('genres')}) GROUP BY idx_user
"""

FACET_SHARES_SQL = f"""
WITH c AS ({_counts_sql('genres')}),
t AS (SELECT *, CAST(sum(n) OVER (PARTITION BY idx_user) AS BIGINT) AS total FROM c)
SELECT idx_user, value, n, {_SHARE} AS share FROM t
"""

USER_GENRE_PROFILE_SQL = _profile_sql("genres")
USER_DIRECTOR_PROFILE_SQL = _profile_sql("directors")
USER_WRITER_PROFILE_SQL = _profile_sql("writers")
USER_ACTOR_PROFILE_SQL = _profile_sql("actors")

USER_FACET_PROFILES_SQL = "\nUNION ALL\n".join(
    f"SELECT idx_user, '{f}' AS facet, value, share, rank FROM ({_profile_sql(f)})" for f in FACETS)

TOP_ITEMS_BY_GENRE_SQL = _top_items_sql("genres")
TOP_ITEMS_BY_DIRECTOR_SQL = _top_items_sql("directors")
TOP_ITEMS_BY_WRITER_SQL = _top_items_sql("writers")
TOP_ITEMS_BY_ACTOR_SQL = _top_items_sql("actors")

FACET_INDEX_SQL = f"""
WITH a AS (
  SELECT *, 0 AS prec, 'actor' AS facet FROM ({_top_items_sql('actors')})
  UNION ALL SELECT *, 1, 'writer' FROM ({_top_items_sql('writers')})
  UNION ALL SELECT *, 2, 'genre' FROM ({_top_items_sql('genres')})
  UNION ALL SELECT *, 3, 'director' FROM ({_top_items_sql('directors')}))
SELECT value, facet, idx, movie_id, rating, rank FROM a
QUALIFY prec = max(prec) OVER (PARTITION BY value)
"""
