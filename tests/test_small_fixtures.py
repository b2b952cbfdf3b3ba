"""Small hand-made inputs with known answers: ties, blanks, repeats, unknown
ids, a trailing delimiter, an accent and one name in several roles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelrank.operators import als, events as ev, facets as fa, popularity as pop
from reelrank.operators import recency as rec, similarity as sim
from reelrank.sources.tables import CATALOG_COLUMNS

CATALOG = [
    (1, "m1", "The Red Planet", "Action|Sci-Fi", "Ann Lee", "Bo Kim", "Ann Lee|Di Fox", "8.1"),
    (2, "m2", "Red Planet, Again", "Action", "Ann Lee", "Ann Lee", "Di Fox|", "6.5"),
    (3, "m3", "Amélie", "Drama", "Cy Roe", "Bo Kim", "Di Fox", None),
    (4, "m4", "X", None, None, None, None, "7.0"),
]
RATINGS = [(1, 1, 5.0, 100), (1, 2, 3.0, 200), (1, 3, 4.0, 200), (2, 1, 4.0, 150),
           (2, 1, 2.0, 160), (2, 4, 1.0, 170), (3, 2, 5.0, 300), (3, 9, 5.0, 310)]
# Made-up event messages for the test, including a bad body and a missing key.
MESSAGES = [
    '{"idx_user":1,"time":86400,"idx_movie":1,"movie_id":"m1","value":5,"type_event":"rating"}',
    '{"idx_user":1,"time":90000,"idx_movie":2,"movie_id":"m2","value":5,"type_event":"rating"}',
    '{"idx_user":1,"time":95000,"idx_movie":3,"movie_id":"m3","value":4.5,"type_event":"rating"}',
    '{"idx_user":2,"time":172800,"idx_movie":1,"movie_id":"m1","value":5,"type_event":"rating"}',
    '{"idx_user":2,"time":90000,"idx_movie":2,"movie_id":"m2","value":null,"type_event":"watched"}',
    '{"idx_user":2,"time":50,"idx_movie":3,"movie_id":"m3","value":null,"type_event":"watched","extra":1}',
    '{"idx_user":3,"time":90000}',
    '{bad',
]


@pytest.fixture(scope="module")
def movies(spark):
    rows = [r[:7] + (None,) * 5 + (r[7],) + (None,) * 3 for r in CATALOG]
    cols = ", ".join(f"{c} {'BIGINT' if c == 'idx' else 'STRING'}" for c in CATALOG_COLUMNS)
    return spark.createDataFrame(rows, cols)


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "idx_user BIGINT, idx_movie BIGINT, rating DOUBLE, time BIGINT")


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(i, None, v) for i, v in enumerate(MESSAGES)]
    return (spark.createDataFrame(rows, "msg_offset BIGINT, received STRING, value STRING")
            .withColumn("received", F.to_timestamp(F.lit("2017-12-01 00:00:00")) + F.expr("make_interval(0,0,0,0,0,0,msg_offset)")))


def profile(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["idx_user"], {})[r["value"]] = r["share"]
    return out


def test_popularity_drops_unknown_items(ratings, movies):
    got = [(r.movie_id, r.views) for r in pop.popular_items(ratings, movies).orderBy("rank").collect()]
    assert got == [("m1", 3), ("m2", 2), ("m3", 1), ("m4", 1)]


def test_genre_profile(ratings, movies):
    assert profile(fa.user_profile(ratings, movies, "genres")) == {
        1: {"Action": 50.0, "Drama": 25.0, "Sci-Fi": 25.0},
        2: {"Action": 50.0, "Sci-Fi": 50.0},
        3: {"Action": 100.0}}


def test_director_and_actor_profiles(ratings, movies):
    assert profile(fa.user_profile(ratings, movies, "directors")) == {
        1: {"Ann Lee": 66.667, "Cy Roe": 33.333}, 2: {"Ann Lee": 100.0}, 3: {"Ann Lee": 100.0}}
    assert profile(fa.user_profile(ratings, movies, "actors")) == {
        1: {"Di Fox": 75.0, "Ann Lee": 25.0}, 2: {"Ann Lee": 50.0, "Di Fox": 50.0}, 3: {"Di Fox": 100.0}}


def test_shares_round_half_even_exactly(spark):
    df = spark.createDataFrame([(1, 64), (1, 8000), (3, 8)], "n BIGINT, total BIGINT")
    from reelrank.functions.columns import round_ratio_half_even
    got = [r[0] for r in df.select(round_ratio_half_even("n", "total")).collect()]
    assert got == [1.562, 0.012, 37.5]


def test_top_items_by_actor_counts_missing_rating_as_zero(movies):
    top = fa.top_items_by_facet(movies, "actors").orderBy("value", "rank").collect()
    got = {}
    for r in top:
        got.setdefault(r.value, []).append((r.movie_id, r.rating))
    assert got == {"Ann Lee": [("m1", 8.1)], "Di Fox": [("m1", 8.1), ("m2", 6.5), ("m3", 0.0)]}


def test_facet_index_later_facet_wins(movies):
    rows = fa.facet_index(movies).where("value = 'Ann Lee'").orderBy("rank").collect()
    assert [(r.facet, r.movie_id, r.rating) for r in rows] == [("director", "m1", 8.1), ("director", "m2", 6.5)]


def test_recent_actions_keep_ties(ratings):
    got = sorted((r.idx_user, r.idx_movie, r.time) for r in rec.recent_actions(ratings, k=1).collect())
    assert got == [(1, 2, 200), (1, 3, 200), (2, 4, 170), (3, 9, 310)]


def test_term_counts(movies):
    terms = sim.item_terms(movies, stop_words=("the", "again"))
    per_item = {r.idx: r.c for r in terms.groupBy("idx").agg(F.count("*").alias("c")).collect()}
    assert terms.select("term").distinct().count() == 42
    assert per_item == {1: 24, 2: 15, 3: 15}


def test_cosine_values(movies):
    pairs = {(r.idx, r.other_idx): r.cosine
             for r in sim.cosine_pairs(movies, stop_words=("the", "again")).collect()}
    assert pairs[(1, 2)] == pytest.approx(0.407854, abs=1e-6)
    assert pairs[(1, 3)] == pytest.approx(0.113530, abs=1e-6)
    assert pairs[(2, 1)] == pairs[(1, 2)]
    assert set(pairs) == {(1, 2), (2, 1), (1, 3), (3, 1)}


def test_error_metrics_of_a_constant(ratings):
    m = als.error_metrics(ratings.withColumn("prediction", F.lit(4.0))).first()
    assert m.mse == pytest.approx(2.125)
    assert m.rmse == pytest.approx(math.sqrt(2.125))
    assert m.mae == pytest.approx(1.125)


def test_parse_events_accepts_six_rejects_two(messages):
    parsed = ev.parse_events(messages)
    assert parsed.where("ok").count() == 6
    assert parsed.where("NOT ok").count() == 2
    assert parsed.count() == len(MESSAGES)


def test_last_like_of_a_day(messages):
    got = [(r.idx_user, r.idx_movie, r.time) for r in ev.last_like(ev.valid_events(messages), "1970-01-02").collect()]
    assert got == [(1, 2, 90000)]


def test_recent_watches(messages):
    got = sorted((r.idx_user, r.movie_id, r.time, r.rank) for r in ev.recent_watches(ev.valid_events(messages)).collect())
    assert got == [(2, "m2", 90000, 1), (2, "m3", 50, 2)]


def test_latest_copy_wins(spark):
    # Two made-up copies of one event; the later receipt carries another value.
    rows = [(1, "2017-12-01 00:00:00", '{"idx_user":1,"time":5,"idx_movie":2,"movie_id":"a","value":5,"type_event":"rating"}'),
            (2, "2017-12-01 00:00:02", '{"idx_user":"1","time":5,"idx_movie":2,"movie_id":"b","value":3,"type_event":"rating"}')]
    msgs = spark.createDataFrame(rows, "msg_offset BIGINT, received STRING, value STRING").withColumn(
        "received", F.to_timestamp("received"))
    got = ev.valid_events(msgs).collect()
    assert [(r.movie_id, r.value) for r in got] == [("b", 3.0)]
    assert ev.liked_events(ev.valid_events(msgs)).count() == 0
