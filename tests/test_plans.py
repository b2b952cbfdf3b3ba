"""Plan shape: filters and columns reach the scan, per-group top-k cuts run
before the shuffle, and the hot paths stay in the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.operators import events as ev, facets as fa, popularity as pop, recency as rec
from reelrank.operators.joins import bounded_broadcast
from reelrank.plans import ranking
from reelrank.sources import tables as t


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_popularity_prunes_columns_and_uses_top_k(spark, sf_dir):
    p = plan(pop.popular_items(t.ratings(spark, sf_dir), t.movies(spark, sf_dir)))
    assert "ReadSchema: struct<idx_movie:bigint>" in p
    assert "TakeOrderedAndProject" in p or "Limit" in p


def test_recent_actions_limit_before_shuffle(spark, sf_dir):
    p = plan(rec.recent_actions(t.ratings(spark, sf_dir)))
    assert "WindowGroupLimit" in p


def test_profiles_broadcast_the_catalog_side(spark, sf_dir):
    p = plan(fa.user_facet_profiles(t.ratings(spark, sf_dir), t.movies(spark, sf_dir)))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_rating_filters_reach_the_scan(spark, sf_dir):
    df = t.ratings(spark, sf_dir).where(F.col("time") < 1483228800).select("idx_user")
    assert "PushedFilters: [IsNotNull(time), LessThan(time,1483228800)]" in plan(df)


def test_event_parsing_has_no_python(spark, sf_dir):
    p = plan(ev.valid_events(t.event_messages(spark, sf_dir)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_broadcasts_are_bounded_by_rows_and_bytes(spark):
    side = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("some ids"))
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(bounded_broadcast(side))
    assert not hinted(bounded_broadcast(side, max_bytes=100_000)) and not hinted(bounded_broadcast(side, max_rows=99))
    assert hinted(bounded_broadcast(side.where("id < 0"), max_rows=0))


def test_facet_jobs_bound_the_ratings_of_a_task(spark, sf_dir, monkeypatch):
    ratings = t.ratings(spark, sf_dir)
    monkeypatch.setattr(ranking, "RATINGS_PER_TASK", ratings.count() // 50)
    dealt = ranking.spread_ratings(spark, sf_dir)
    assert dealt.rdd.getNumPartitions() >= 50 and dealt.exceptAll(ratings).isEmpty() and dealt.count() == ratings.count()


def test_a_facet_task_fits_a_small_executor():
    """At the 300 bytes that a rating takes while its facet values are counted."""
    assert ranking.RATINGS_PER_TASK * 300 <= 512 << 20
