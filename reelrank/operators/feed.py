"""The crawler's scraped item feed: mapping to the catalog, new items,
trending ranks, posters and cleaned fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import (blank_to_null, is_blank, parse_number, parse_whole,
                                        split_list, trim_ws)
from reelrank.operators.catalog import normalize_catalog
from reelrank.operators.joins import bounded_broadcast
from reelrank.operators.sequence import number_in_order
from reelrank.sources.tables import CATALOG_COLUMNS, FEED_COLUMNS

# Catalog column <- feed column, for the 15 catalog columns a feed row fills.
FEED_TO_CATALOG = {
    "movie_id": "id", "title": "title", "genres": "genres", "directors": "directors",
    "writers": "writers", "actors": "actors", "description": "description", "year": "year",
    "countries": "countries", "release": "release_date1", "runtime": "runtime",
    "rating": "rating", "keywords": "keywords", "poster": "image_urls", "slate": "file_urls",
}
FEED_LIST_FIELDS = ("genres", "directors", "writers", "actors", "countries", "keywords")
POSTER_FILE_SUFFIX = ".jpg"
TRAILER_FILE_SUFFIX = ".mp4"


def feed_to_catalog(feed: DataFrame) -> DataFrame:
    """Map each feed row onto the catalog's 15 columns (lists split on ',')."""
    cols = []
    for target, source in FEED_TO_CATALOG.items():
        if target in FEED_LIST_FIELDS:
            cols.append(split_list(source, ",").alias(target))
        elif target == "rating":
            cols.append(parse_number(source).alias(target))
        else:
            cols.append(blank_to_null(source).alias(target))
    return feed.select(*cols)


def feed_order(feed: DataFrame) -> F.Column:
    """Feed order: numeric rank ascending (blank last), then the row's text."""
    rank = parse_whole("idx")
    return F.struct(rank.isNull().alias("_blank"), rank.alias("_rank"),
                    *[F.coalesce(F.col(c), F.lit("")).alias("_" + c) for c in FEED_COLUMNS])


def first_per_id(feed: DataFrame) -> DataFrame:
    """One feed row per non-blank id: the first in feed order."""
    return (feed.where(~is_blank("id"))
            .groupBy("id")
            .agg(F.min_by(F.struct(*FEED_COLUMNS), feed_order(feed)).alias("_r"))
            .select("_r.*"))


def catalog_ids(movies: DataFrame) -> DataFrame:
    return movies.select(F.col("movie_id").alias("id")).distinct()


def unseen_items(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Feed items whose id is not yet in the catalog, one per id, as catalog rows.

    The anti-join runs against the catalog's distinct ids, broadcast when
    their count is within the bound.
    """
    new = first_per_id(feed).join(bounded_broadcast(catalog_ids(movies)), "id", "left_anti")
    return feed_to_catalog(new)


def assign_item_index(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """New ids numbered after the catalog's largest idx, in id order, no gaps."""
    new_ids = (feed.where(~is_blank("id")).select("id").distinct()
               .join(bounded_broadcast(catalog_ids(movies)), "id", "left_anti")
               .withColumnRenamed("id", "movie_id"))
    top = movies.agg(F.max("idx")).first()[0] or 0
    return number_in_order(new_ids, ["movie_id"], start=top, name="idx").select("movie_id", "idx")


def new_items(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Feed items that the catalog lacks, as catalog rows with new indexes."""
    return (unseen_items(feed, movies).join(assign_item_index(feed, movies), "movie_id")
            .select(*CATALOG_COLUMNS))


def extend_catalog(movies: DataFrame, feed: DataFrame) -> DataFrame:
    """Existing catalog rows unchanged plus unseen feed items with new indexes."""
    return normalize_catalog(movies).unionByName(new_items(feed, movies))


def trending_chart(feed: DataFrame, bucket: int = 0) -> DataFrame:
    """Chart ranks copied from the feed: (bucket, rank, movie_id), gaps kept."""
    rank = parse_whole("idx")
    return (feed.where(~is_blank("id") & (rank > 0))
            .select(F.lit(bucket).cast("int").alias("bucket"), rank.try_cast("int").alias("rank"),
                    F.col("id").alias("movie_id"))
            .where(F.col("rank").isNotNull())
            .distinct())


def charted_items(feed: DataFrame, movies: DataFrame, added: DataFrame) -> DataFrame:
    """(rank, movie_id, idx, added) of the chart; ``added`` holds the items new to the catalog."""
    known = movies.groupBy("movie_id").agg(F.max("idx").alias("idx")).withColumn("added", F.lit(False))
    index = known.unionByName(added.select("movie_id", "idx", F.lit(True).alias("added")))
    return trending_chart(feed).join(index, "movie_id").select("rank", "movie_id", "idx", "added")


def has_poster() -> F.Column:
    return F.exists(F.split(F.col("image_urls"), ","), lambda u: u.rlike(r"\S"))


def require_poster(feed: DataFrame) -> DataFrame:
    """Feed rows with at least one non-blank poster URL; repeats stay."""
    return feed.where(F.coalesce(has_poster(), F.lit(False))).select(*FEED_COLUMNS)


def media_manifest(feed: DataFrame, trailers: bool = False) -> DataFrame:
    """One download entry per distinct (item, media URL) with its stored file name.

    Posters come from image_urls and are stored as '<id>.jpg'.  Trailer
    downloads (file_urls, stored as '<id>.mp4') are switched off unless
    ``trailers`` is set.
    """
    def urls(col: str, suffix: str) -> DataFrame:
        split = F.transform(F.split(F.col(col), ","), lambda u: trim_ws(u))
        return (feed.where(~is_blank("id"))
                .select(F.col("id").alias("item_id"), F.explode(split).alias("url"))
                .where(F.col("url") != "")
                .select("item_id", "url", F.concat("item_id", F.lit(suffix)).alias("file_name")))
    out = urls("image_urls", POSTER_FILE_SUFFIX)
    if trailers:
        out = out.unionByName(urls("file_urls", TRAILER_FILE_SUFFIX))
    return out.distinct()


def attach_stored_posters(feed: DataFrame, media: DataFrame) -> DataFrame:
    """Feed items with at least one stored image, with their sorted distinct paths."""
    stored = media.where(F.col("ok") & (F.col("kind") == "image") & F.col("path").isNotNull())
    ids = feed.where(~is_blank("id")).select(F.col("id").alias("item_id")).distinct()
    return (stored.join(ids, "item_id", "left_semi")
            .groupBy(F.col("item_id").alias("id"))
            .agg(F.sort_array(F.collect_set("path")).alias("paths")))


def clean_item_fields(feed: DataFrame) -> DataFrame:
    """Cleaned text fields of scraped items (nulls read as '')."""
    def text(c):
        return F.coalesce(F.col(c), F.lit(""))
    release = trim_ws(F.substring_index(text("release_date"), "(", 1))
    year = trim_ws(text("year"))
    return feed.select(
        "id",
        trim_ws(text("title")).alias("title"),
        F.regexp_replace(trim_ws(text("description")), '"', "").alias("description"),
        F.regexp_extract(text("popularity"), "[0-9]+", 0).alias("popularity"),
        release.alias("release_date"),
        F.when(year != "", year).otherwise(F.substring_index(release, " ", -1)).alias("year"),
        trim_ws(text("runtime")).alias("runtime"))


# ---------------------------------------------------------------------------
# DuckDB references.

_BLANK = "({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"
_LIST = ("CASE WHEN " + _BLANK + " THEN []::VARCHAR[] "
         "ELSE list_filter(string_split({c}, ','), lambda t: t <> '') END")
_NUM = ("CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*$') "
        "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_NULLIF_BLANK = "CASE WHEN " + _BLANK + " THEN NULL ELSE {c} END"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_RANK = "CASE WHEN regexp_matches(trim(idx), '^[0-9]+$') THEN TRY_CAST(trim(idx) AS BIGINT) END"


def _mapped_select() -> str:
    out = []
    for target, source in FEED_TO_CATALOG.items():
        if target in FEED_LIST_FIELDS:
            out.append(_LIST.format(c=source) + f" AS {target}")
        elif target == "rating":
            out.append(_NUM.format(c=source) + " AS rating")
        else:
            out.append(_NULLIF_BLANK.format(c=source) + f" AS {target}")
    return ", ".join(out)


FEED_TO_CATALOG_SQL = f"SELECT {_mapped_select()} FROM scraped_feed"

_FIRST_NEW = f"""
SELECT * FROM scraped_feed
WHERE NOT {_BLANK.format(c='id')} AND id NOT IN (SELECT movie_id FROM movies)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ({_RANK}) IS NULL, {_RANK},
  {', '.join(f"COALESCE({c}, '')" for c in FEED_COLUMNS)}) = 1"""

UNSEEN_ITEMS_SQL = f"SELECT {_mapped_select()} FROM ({_FIRST_NEW})"

ASSIGN_ITEM_INDEX_SQL = """
SELECT id AS movie_id, (SELECT max(idx) FROM movies) + row_number() OVER (ORDER BY id) AS idx
FROM (SELECT DISTINCT id FROM scraped_feed
      WHERE NOT (id IS NULL OR regexp_matches(id, '^\\s*$')) AND id NOT IN (SELECT movie_id FROM movies))
"""


def _extend_sql() -> str:
    from reelrank.operators.catalog import NORMALIZE_CATALOG_SQL
    cols = ", ".join(CATALOG_COLUMNS)
    return f"""
SELECT {cols} FROM ({NORMALIZE_CATALOG_SQL})
UNION ALL
SELECT {cols} FROM (SELECT u.*, a.idx FROM ({UNSEEN_ITEMS_SQL}) u JOIN ({ASSIGN_ITEM_INDEX_SQL}) a USING (movie_id))
"""


EXTEND_CATALOG_SQL = _extend_sql()

TRENDING_CHART_SQL = f"""
SELECT DISTINCT CAST(0 AS INTEGER) AS bucket, CAST({_RANK} AS INTEGER) AS rank, id AS movie_id
FROM scraped_feed WHERE NOT {_BLANK.format(c='id')} AND {_RANK} > 0 AND {_RANK} <= 2147483647
"""

CHARTED_ITEMS_SQL = f"""
SELECT rank, movie_id, COALESCE(m.idx, a.idx) AS idx, m.idx IS NULL AS added
FROM ({TRENDING_CHART_SQL}) LEFT JOIN (SELECT movie_id, max(idx) AS idx FROM movies GROUP BY movie_id) m USING (movie_id)
LEFT JOIN ({ASSIGN_ITEM_INDEX_SQL}) a USING (movie_id)
"""

REQUIRE_POSTER_SQL = """
SELECT * FROM scraped_feed
WHERE len(list_filter(string_split(image_urls, ','), lambda u: regexp_matches(u, '\\S'))) > 0
"""

_URL = "unnest(string_split(image_urls, ','))"
MEDIA_MANIFEST_SQL = f"""
SELECT DISTINCT item_id, {_TRIM.format(c='u')} AS url, item_id || '.jpg' AS file_name FROM (
  SELECT id AS item_id, {_URL} AS u
  FROM scraped_feed WHERE NOT {_BLANK.format(c='id')}) WHERE {_TRIM.format(c='u')} <> ''
"""

ATTACH_STORED_POSTERS_SQL = """
SELECT item_id AS id, list_sort(list(DISTINCT path)) AS paths
FROM media_downloads
WHERE ok AND kind = 'image' AND path IS NOT NULL
  AND item_id IN (SELECT id FROM scraped_feed WHERE NOT regexp_matches(id, '^\\s*$'))
GROUP BY item_id
"""

CLEAN_ITEM_FIELDS_SQL = f"""
SELECT id, {_TRIM.format(c="COALESCE(title, '')")} AS title,
  replace({_TRIM.format(c="COALESCE(description, '')")}, '"', '') AS description,
  COALESCE(regexp_extract(COALESCE(popularity, ''), '[0-9]+', 0), '') AS popularity,
  rd AS release_date,
  CASE WHEN yr <> '' THEN yr ELSE string_split(rd, ' ')[-1] END AS year,
  {_TRIM.format(c="COALESCE(runtime, '')")} AS runtime
FROM (SELECT *, {_TRIM.format(c="split_part(COALESCE(release_date, ''), '(', 1)")} AS rd,
             {_TRIM.format(c="COALESCE(year, '')")} AS yr FROM scraped_feed)
"""
