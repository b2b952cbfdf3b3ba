"""The movie catalog: typing, defaults, list fields, URLs and lookup keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import blank_to_null, parse_number, split_list
from reelrank.functions.urls import (DEFAULT_SITE, absolute_link, poster_urls, slug,
                                     subtitle, suggest_path)
from reelrank.sources.tables import CATALOG_COLUMNS, LIST_FIELDS


def normalize_catalog(movies: DataFrame) -> DataFrame:
    """Typed catalog: list fields as arrays, rating as a number, blanks null.

    Empty list tokens are dropped; a null or blank list is an empty array.
    A real title 'None' stays as written.
    """
    cols = []
    for c in CATALOG_COLUMNS:
        if c in ("idx", "movie_id"):
            cols.append(F.col(c))
        elif c in LIST_FIELDS:
            cols.append(split_list(c).alias(c))
        elif c == "rating":
            cols.append(parse_number(c).alias(c))
        else:
            cols.append(blank_to_null(c).alias(c))
    return movies.select(*cols)


def latest_per_movie_id(catalog: DataFrame) -> DataFrame:
    """One row per movie_id: the one with the greatest idx."""
    others = [c for c in catalog.columns if c != "movie_id"]
    return (catalog.groupBy("movie_id")
            .agg(F.max_by(F.struct(*others), F.col("idx")).alias("_r"))
            .select("movie_id", "_r.*")
            .select(*catalog.columns))


def fill_defaults(movies: DataFrame) -> DataFrame:
    """Nulls replaced by defaults: '' for text, 0.0 for the rating."""
    cols = []
    for c in CATALOG_COLUMNS:
        if c == "idx":
            cols.append(F.col(c))
        elif c == "rating":
            cols.append(F.coalesce(parse_number(c), F.lit(0.0)).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
    return movies.select(*cols)


def list_columns(movies: DataFrame, fields=LIST_FIELDS, out_sep: str = ",") -> DataFrame:
    """Each list field as an array (<f>_list) and joined back for export (<f>_text)."""
    cols = [F.col("idx")]
    for f in fields:
        arr = split_list(f)
        cols += [arr.alias(f + "_list"), F.array_join(arr, out_sep).alias(f + "_text")]
    return movies.select(*cols)


def canonical_urls(movies: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Canonical poster URL list and absolute trailer link per movie."""
    return movies.select("idx", poster_urls("poster").alias("poster_urls"),
                         absolute_link("slate", site).alias("slate_url"))


def title_keys(movies: DataFrame) -> DataFrame:
    """Suggestion lookup keys per title: slug, path, and the subtitle retry."""
    s = slug("title")
    r = slug(subtitle("title"))
    return movies.select("idx", s.alias("slug"), suggest_path(s).alias("path"),
                         r.alias("retry_slug"), suggest_path(r).alias("retry_path"))


def item_text(movies: DataFrame) -> DataFrame:
    """Title, genres, directors and writers joined by single spaces (null as '')."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("title", "genres", "directors", "writers")]
    return movies.select("idx", F.concat_ws(" ", *parts).alias("text"))


# ---------------------------------------------------------------------------
# DuckDB references.

_BLANK = "({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"
_LIST = ("CASE WHEN " + _BLANK + " THEN []::VARCHAR[] "
         "ELSE list_filter(string_split({c}, '{sep}'), lambda t: t <> '') END")
_NUM = ("CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*$') "
        "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_NULLIF_BLANK = "CASE WHEN " + _BLANK + " THEN NULL ELSE {c} END"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _normalized_select() -> str:
    out = []
    for c in CATALOG_COLUMNS:
        if c in ("idx", "movie_id"):
            out.append(c)
        elif c in LIST_FIELDS:
            out.append(_LIST.format(c=c, sep="|") + f" AS {c}")
        elif c == "rating":
            out.append(_NUM.format(c=c) + " AS rating")
        else:
            out.append(_NULLIF_BLANK.format(c=c) + f" AS {c}")
    return ", ".join(out)


NORMALIZE_CATALOG_SQL = f"SELECT {_normalized_select()} FROM movies"

LOAD_CATALOG_SQL = f"""
SELECT {_normalized_select()} FROM movies
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY idx DESC) = 1
"""

FILL_DEFAULTS_SQL = "SELECT " + ", ".join(
    "idx" if c == "idx" else
    f"COALESCE({_NUM.format(c=c)}, 0.0) AS rating" if c == "rating" else
    f"COALESCE({c}, '') AS {c}" for c in CATALOG_COLUMNS) + " FROM movies"

LIST_COLUMNS_SQL = "SELECT idx, " + ", ".join(
    f"{_LIST.format(c=f, sep='|')} AS {f}_list, array_to_string({_LIST.format(c=f, sep='|')}, ',') AS {f}_text"
    for f in LIST_FIELDS) + " FROM movies"

CANONICAL_URLS_SQL = f"""
SELECT idx,
  CASE WHEN {_BLANK.format(c='poster')} THEN []::VARCHAR[]
       ELSE [split_part({_TRIM.format(c='poster')}, '_V1_', 1) || '_V1_.jpg'] END AS poster_urls,
  CASE WHEN {_BLANK.format(c='slate')} THEN NULL
       WHEN starts_with(slate, '/') THEN 'https://films.example.test' || slate ELSE slate END AS slate_url
FROM movies
"""

_SLUG = ("NULLIF(replace(regexp_replace(" + _TRIM + ", '[^A-Za-z0-9 ]', '', 'g'), ' ', '_'), '')")
_PATH = "lower(left({s}, 1)) || '/' || {s} || '.json'"

TITLE_KEYS_SQL = f"""
SELECT idx, slug, {_PATH.format(s='slug')} AS path, retry_slug, {_PATH.format(s='retry_slug')} AS retry_path
FROM (SELECT idx, {_SLUG.format(c='title')} AS slug,
             {_SLUG.format(c="string_split(title, ':')[2]")} AS retry_slug FROM movies)
"""

ITEM_TEXT_SQL = """
SELECT idx, concat_ws(' ', COALESCE(title, ''), COALESCE(genres, ''), COALESCE(directors, ''),
                      COALESCE(writers, '')) AS text FROM movies
"""
