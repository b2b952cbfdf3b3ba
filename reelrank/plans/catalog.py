"""Jobs over the catalog and the scraped feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import feed as fd
from reelrank.plans.common import materialize, outputs, store
from reelrank.sinks.files import write_item_feed
from reelrank.sinks.tables import NAMESPACE, publish_append, publish_replace, publish_upsert
from reelrank.sources import tables as t
from reelrank.sources.files import read_catalog, read_item_feed


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.normalize_catalog(t.movies(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.fill_defaults(t.movies(spark, data_dir))


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.list_columns(t.movies(spark, data_dir))


def canonical_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.canonical_urls(t.movies(spark, data_dir))


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.title_keys(t.movies(spark, data_dir))


def item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.item_text(t.movies(spark, data_dir))


def load_catalog_file(spark: SparkSession, csv_path: str, namespace: str = "reelrank") -> DataFrame:
    """Load a catalog CSV export into the movie table keyed by movie_id.

    Rows are typed, a repeated movie_id keeps its greatest idx, and the upsert
    leaves stored movies absent from the export in place.
    """
    typed = cat.latest_per_movie_id(cat.normalize_catalog(read_catalog(spark, csv_path)))
    return publish_upsert(materialize(typed), "movie_model", ["movie_id"], store(spark), namespace)


def feed_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.feed_to_catalog(t.scraped_feed(spark, data_dir))


def unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.unseen_items(t.scraped_feed(spark, data_dir), t.movies(spark, data_dir))


def assign_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.assign_item_index(t.scraped_feed(spark, data_dir), t.movies(spark, data_dir))


def extend_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing catalog plus new feed items.

    The items that the stored movie table lacks are appended to it, numbered
    after its own largest index; its existing rows and files stay as they are.
    """
    movies, feed = t.movies(spark, data_dir), t.scraped_feed(spark, data_dir)
    extended = materialize(fd.extend_catalog(movies, feed))
    if not spark.catalog.tableExists(f"{NAMESPACE}.movie_model"):
        known = materialize(cat.latest_per_movie_id(cat.normalize_catalog(movies)))
        publish_upsert(known, "movie_model", ["movie_id"], store(spark))
    publish_append(lambda stored: materialize(fd.new_items(feed, stored)), "movie_model", ["movie_id"], store(spark))
    return extended


def trending_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart ranks from the feed; replaces the trend table as one snapshot."""
    chart = materialize(fd.trending_chart(t.scraped_feed(spark, data_dir)))
    publish_replace(chart, "trend_model", store(spark))
    return chart


def trending_refresh(spark: SparkSession, data_dir: str, catalog_csv: str | None = None,
                     namespace: str = NAMESPACE) -> DataFrame:
    """Publish a new trending crawl so that every charted item has a catalog index.

    Items of the feed that the stored movie table lacks are appended to it with
    indexes after its largest; stored rows stay.  ``catalog_csv`` is a catalog
    export to load into the table first.
    """
    feed = t.scraped_feed(spark, data_dir)
    if catalog_csv:
        load_catalog_file(spark, catalog_csv, namespace)
    charts = []

    def add(stored: DataFrame) -> DataFrame:
        added = materialize(fd.new_items(feed, stored))
        charts.append(materialize(fd.charted_items(feed, stored, added)))
        return added

    publish_append(add, "movie_model", ["movie_id"], store(spark), namespace)
    chart = charts[-1]
    publish_replace(fd.trending_chart(feed), "trend_model", store(spark), namespace)
    return chart


def require_poster(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.require_poster(t.scraped_feed(spark, data_dir))


def clean_item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.clean_item_fields(t.scraped_feed(spark, data_dir))


def media_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.media_manifest(t.scraped_feed(spark, data_dir))


def attach_stored_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.attach_stored_posters(t.scraped_feed(spark, data_dir), t.media_downloads(spark, data_dir))


def export_item_feed(feed: DataFrame, out: str) -> DataFrame:
    """Write the feed (items with posters) and a fully quoted copy of all items,
    then read the feed file back."""
    write_item_feed(feed, out + "/all_items_quoted", t.FEED_COLUMNS, quote_all=True)
    write_item_feed(fd.require_poster(feed), out + "/feed", t.FEED_COLUMNS)
    return read_item_feed(feed.sparkSession, out + "/feed", t.FEED_COLUMNS)


def write_item_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_item_feed(t.scraped_feed(spark, data_dir), outputs(spark, "item_feed"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per project table and whether it is empty (one job, metadata counts)."""
    parts = [t.load_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(name).alias("table_name"), "n") for name in t.TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("empty", F.col("n") == 0)
