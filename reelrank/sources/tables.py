"""The project's Parquet tables, addressed by name inside one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven tables of the recommender back end.
TABLES = (
    "movies",
    "ratings",
    "event_messages",
    "crawled_pages",
    "suggest_responses",
    "media_downloads",
    "scraped_feed",
)

# The 16 catalog columns in export order.
CATALOG_COLUMNS = (
    "idx", "movie_id", "title", "genres", "directors", "writers", "actors",
    "description", "year", "countries", "release", "runtime", "rating",
    "keywords", "poster", "slate",
)

# The six catalog fields holding '|'-joined lists.
LIST_FIELDS = ("genres", "directors", "writers", "actors", "countries", "keywords")

# The four facets used by profiles and per-facet rankings.
FACETS = ("genres", "directors", "writers", "actors")

# The scraped feed's 24 columns in export order.
FEED_COLUMNS = (
    "idx", "id", "title", "year", "genres", "directors", "writers", "actors",
    "countries", "release_date", "release_date1", "release_date2", "runtime",
    "rating", "rating_count", "popularity", "meta_score", "people_may_like",
    "keywords", "link", "description", "image_urls", "file_urls", "image_paths",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movies")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "event_messages")


def crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crawled_pages")


def suggest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "suggest_responses")


def media_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "media_downloads")


def scraped_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scraped_feed")


def panel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "panel_ratings")


def site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_pages")


def site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_rules")
