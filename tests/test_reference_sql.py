"""Every job with a reference query returns exactly the rows that the DuckDB
query states, on the sf0.01 tables and on the copy with odd rows."""

from __future__ import annotations

import os
import uuid

import pytest
from reelrank.operators import events as event_ops
from reelrank.operators import feed as feed_ops
from reelrank.plans import catalog, events
from reelrank.session import run_dir
from reelrank.sinks.files import CSV_EXACT
from reelrank.sinks.tables import read_published
from reelrank.sources.tables import CATALOG_COLUMNS
from tests.conftest import assert_same_rows, duck_views


# Jobs that keep their progress; each data folder gets a namespace of its own.
LASTING = [
    (events.ingest_events, event_ops.INGEST_EVENTS_SQL),
    (events.stream_last_like, event_ops.STREAM_LAST_LIKE_SQL),
    (events.stream_recent_watches, event_ops.RECENT_WATCHES_SQL),
    (events.live_user_state, event_ops.USER_STATE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck_views(folder)


@pytest.mark.parametrize("job,sql", LASTING, ids=[job.__name__ for job, _ in LASTING])
def test_lasting_job_matches_reference(spark, folder, con, job, sql):
    namespace = "lasting_" + uuid.uuid4().hex[:8]
    for _ in range(2):  # the second run finds nothing new
        result = job(spark, folder, namespace)
    assert_same_rows(result, con, sql)


def test_trending_refresh(spark, folder, con):
    """A rerun keeps every index and adds nothing."""
    namespace, export = "trend_" + uuid.uuid4().hex[:8], run_dir(spark, "catalog")
    (spark.read.parquet(f"{folder}/movies.parquet").select(*CATALOG_COLUMNS)
     .write.option("header", "true").options(**CSV_EXACT).csv(export))
    first = catalog.trending_refresh(spark, folder, export, namespace)
    assert_same_rows(first, con, feed_ops.CHARTED_ITEMS_SQL)
    size = read_published(spark, "movie_model", namespace).count()
    again = catalog.trending_refresh(spark, folder, namespace=namespace)
    assert again.where("added").isEmpty() and read_published(spark, "movie_model", namespace).count() == size
    assert sorted(first.drop("added").collect()) == sorted(again.drop("added").collect())


def test_item_feed_round_trip(spark, folder, con):
    """The exported feed reads back unchanged (nulls as empty text)."""
    sql = ("SELECT * REPLACE (" + ", ".join(f"COALESCE({c}, '') AS {c}" for c in feed_ops.FEED_COLUMNS)
           + f") FROM ({feed_ops.REQUIRE_POSTER_SQL})")
    assert_same_rows(catalog.write_item_feed_job(spark, folder), con, sql)
