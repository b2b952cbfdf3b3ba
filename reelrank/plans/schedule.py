"""The scheduled refresh of all published tables."""

from __future__ import annotations

import logging
import time
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.popularity import item_counts
from reelrank.plans import catalog, models, ranking
from reelrank.plans.common import materialize, store
from reelrank.sinks.tables import publish_upsert, read_published
from reelrank.sources import tables as t

LOG = logging.getLogger(__name__)
# Each job with the table that it publishes and the name under which that is reported.
JOBS = {
    "popular_items": (ranking.popular_items, "popular_items"),
    "recommendations": (models.als_recommendations, "recommendations"),
    "recent_actions": (ranking.recent_actions, "recent_actions"),
    "similar_items": (models.similar_items, "similar_items"),
    "trending": (catalog.trending_chart, "trend_model"),
}


def refresh_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled jobs and count the entries of each table as published.

    The table ``job_runs`` gets one row per run: job, start, seconds, and the
    error if it failed.  A failed job leaves its old table readable and doesn't
    keep the others from running; once all have run, the first error is raised.
    """
    @cache
    def counts() -> DataFrame:
        return materialize(item_counts(t.ratings(spark, data_dir), rated=True))

    # Two jobs count ratings; both counts come from one scan.
    known = {"popular_items": lambda: {"counts": counts()},
             "recommendations": lambda: {"rated": counts().agg(F.coalesce(F.sum("rated"), F.lit(0))).first()[0]}}
    runs, failed = [], []
    for name, (job, _) in JOBS.items():
        started = time.time()
        try:
            job(spark, data_dir, **known.get(name, dict)())
            error = None
        except Exception as problem:  # logged here and raised below
            LOG.exception("job %s failed", name)
            failed.append(problem)
            error = str(problem)[:1000]
        runs.append((name, started, time.time() - started, error))
    log = spark.createDataFrame(runs, "job string, started double, seconds double, error string")
    publish_upsert(log.withColumn("started", F.timestamp_seconds("started")), "job_runs", ["job", "started"], store(spark))
    if failed:
        raise failed[0]
    return spark.createDataFrame([(name, read_published(spark, table).count()) for name, (_, table) in JOBS.items()],
                                 "table_name string, entries bigint")


REFRESHED_TABLES_SQL = """
SELECT 'popular_items' AS table_name, least(25, count(*)) AS entries
FROM movies WHERE idx IN (SELECT idx_movie FROM ratings)
UNION ALL SELECT 'recommendations', count(DISTINCT idx_user) FROM ratings WHERE rating IS NOT NULL
UNION ALL SELECT 'recent_actions', count(DISTINCT idx_user) FROM ratings
UNION ALL SELECT 'similar_items', count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'trending', count(*) FROM (
    SELECT DISTINCT CAST(trim(idx) AS BIGINT), id FROM scraped_feed
    WHERE regexp_full_match(trim(idx), '[0-9]+') AND CAST(trim(idx) AS BIGINT) > 0 AND trim(id) <> '')
"""
