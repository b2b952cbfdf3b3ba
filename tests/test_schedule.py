"""The scheduled refresh: entries as published, a log of runs, and a job that fails."""

from __future__ import annotations

import pytest

from reelrank.operators import als
from reelrank.operators.popularity import item_counts
from reelrank.plans import schedule
from reelrank.sinks.tables import read_published
from reelrank.sources import tables as t
from tests.conftest import assert_same_rows, duck_views


def test_item_counts_tell_rows_and_values(spark):
    ratings = spark.createDataFrame([(1, 5.0), (1, None), (1, 5.0), (2, None), (None, 3.0)], "idx_movie long, rating double")
    assert {tuple(r) for r in item_counts(ratings, rated=True).collect()} == {(1, 3, 2), (2, 1, 0), (None, 1, 1)}


def test_refresh_counts_what_is_published(spark, sf_dir, monkeypatch):
    fits, fit = [], als.fit_als
    monkeypatch.setattr(als, "fit_als", lambda obs, **settings: fits.append(settings) or fit(obs, **settings))
    # Few ratings make a block here, so that their number shows.
    monkeypatch.setattr(als, "RATINGS_PER_BLOCK", 5_000)
    assert_same_rows(schedule.refresh_published_tables(spark, sf_dir), duck_views(sf_dir), schedule.REFRESHED_TABLES_SQL)
    # The fit gets its number of blocks and doesn't count the ratings again.
    rated = t.ratings(spark, sf_dir).where("rating IS NOT NULL").count()
    assert fits == [{"blocks": als.als_blocks(rated, spark.sparkContext.defaultParallelism)}]

    def broken(*_):
        raise ValueError("no input")

    before = read_published(spark, "trend_model").count()
    monkeypatch.setattr(schedule, "JOBS", {"trending": (broken, "trend_model")})
    with pytest.raises(ValueError):
        schedule.refresh_published_tables(spark, sf_dir)
    assert read_published(spark, "trend_model").count() == before > 0
    runs = read_published(spark, "job_runs")
    assert runs.count() == 6 and [r["error"] for r in runs.where("error IS NOT NULL").collect()] == ["no input"]
