"""Streaming jobs equal the batch result across several micro-batches,
out-of-order input and a restart from the checkpoint."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import events as ev
from reelrank.operators.popularity import LIVE_POPULAR_ITEMS_SQL
from reelrank.plans import events as plans
from reelrank.session import ensure_checkpoint_dir, run_dir
from reelrank.sinks.tables import read_published
from reelrank.sources import tables as t
from reelrank.streaming import events as st
from tests.conftest import assert_same_rows, duck_views


@pytest.fixture(scope="module")
def landing(spark, sf_dir):
    """The topic table cut into five files, written newest first."""
    ensure_checkpoint_dir(spark)
    path = run_dir(spark, "landing")
    msgs = t.event_messages(spark, sf_dir).withColumn("part", F.pmod(F.col("msg_offset"), F.lit(5)))
    for p in [4, 3, 2, 1, 0]:
        msgs.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{path}/p{p}")
    return path


def stream(spark, landing):
    return st.read_event_stream(spark, landing + "/*", max_files_per_trigger=2)


def test_ingest_with_restart_equals_batch(spark, sf_dir, landing):
    base = run_dir(spark, "ingest")
    ck = base + "/ck"
    q = st.ingest_events(stream(spark, landing), base + "/events", base + "/rejects", ck,
                         trigger={"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    q = st.ingest_events(stream(spark, landing), base + "/events", base + "/rejects", ck)
    q.awaitTermination()
    got = st.read_event_store(spark, base + "/events")
    want = ev.valid_events(t.event_messages(spark, sf_dir))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_last_like_equals_batch(spark, sf_dir, landing):
    base = run_dir(spark, "likes")
    q = st.stream_last_like(stream(spark, landing), base, base + "/ck", namespace="likes_t")
    q.awaitTermination()
    got = read_published(spark, "last_like", "likes_t").select("idx_user", "idx_movie", "time")
    want = ev.latest_like(ev.liked_events(ev.valid_events(t.event_messages(spark, sf_dir))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_recent_watches_equals_batch(spark, sf_dir, landing):
    base = run_dir(spark, "watches")
    q = st.stream_recent_watches(stream(spark, landing), base, base + "/ck", namespace="watch_t")
    q.awaitTermination()
    got = st.recent_watch_rows(read_published(spark, "last_watch", "watch_t"))
    want = ev.recent_watches(ev.valid_events(t.event_messages(spark, sf_dir)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_store_day_prunes_and_matches(spark, sf_dir, landing):
    base = run_dir(spark, "store_day")
    q = st.ingest_events(stream(spark, landing), base + "/events", base + "/rejects", base + "/ck")
    q.awaitTermination()
    day = st.read_store_day(spark, base + "/events", "2017-12-14")
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().executedPlan().toString()
    want = ev.events_on_day(ev.valid_events(t.event_messages(spark, sf_dir)), "2017-12-14")
    assert day.exceptAll(want).count() == 0 and want.exceptAll(day).count() == 0


def test_stream_last_like_restart_and_replay(spark, sf_dir, landing):
    base = run_dir(spark, "likes_replay")
    q = st.stream_last_like(stream(spark, landing), base, base + "/ck", namespace="likes_r",
                            trigger={"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    q = st.stream_last_like(stream(spark, landing), base, base + "/ck", namespace="likes_r")
    q.awaitTermination()
    first = read_published(spark, "last_like", "likes_r").select("idx_user", "idx_movie", "time").collect()
    # Every micro-batch again, from a new checkpoint, into the same tables.
    q = st.stream_last_like(stream(spark, landing), base, base + "/ck2", namespace="likes_r")
    q.awaitTermination()
    again = read_published(spark, "last_like", "likes_r").select("idx_user", "idx_movie", "time").collect()
    want = ev.latest_like(ev.liked_events(ev.valid_events(t.event_messages(spark, sf_dir)))).collect()
    assert sorted(first) == sorted(again) == sorted(want)


def test_stream_recent_watches_replay_changes_nothing(spark, sf_dir, landing):
    base = run_dir(spark, "watch_replay")
    for ck in ("/ck", "/ck2"):
        q = st.stream_recent_watches(stream(spark, landing), base, base + ck, namespace="watch_r")
        q.awaitTermination()
    got = st.recent_watch_rows(read_published(spark, "last_watch", "watch_r"))
    want = ev.recent_watches(ev.valid_events(t.event_messages(spark, sf_dir)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_day_jobs_read_the_event_store(spark, sf_dir, landing):
    store = run_dir(spark, "day_jobs") + "/events"
    st.ingest_events(stream(spark, landing), store, store + "-rejects", store + "-ck").awaitTermination()
    for job in (plans.last_like, plans.archive_day):
        got, want = job(spark, sf_dir, "2017-12-14", store), job(spark, sf_dir, "2017-12-14")
        assert want.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_compaction_keeps_the_events(spark, landing):
    base = run_dir(spark, "compact")
    q = st.ingest_events(stream(spark, landing), base + "/events", base + "/rejects", base + "/ck")
    q.awaitTermination()
    before = st.read_event_store(spark, base + "/events")
    st.compact_event_store(spark, base + "/events", base + "/compacted")
    after = st.read_event_store(spark, base + "/compacted")
    assert after.count() == spark.read.parquet(base + "/compacted").count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_stream_rejects_equal_batch_rejects(spark, sf_dir, landing):
    base = run_dir(spark, "rejects")
    q = st.ingest_events(stream(spark, landing), base + "/events", base + "/rejects", base + "/ck")
    q.awaitTermination()
    stored = spark.read.parquet(base + "/rejects").select("msg_offset", "value", "reason").collect()
    got = sorted(tuple(r) for r in stored)
    want = sorted(tuple(r) for r in ev.rejected_messages(ev.parse_events(t.event_messages(spark, sf_dir)))
                  .select("msg_offset", "value", "reason").collect())
    assert got == want


def test_repeated_batch_stores_nothing_twice(spark, sf_dir):
    base = run_dir(spark, "repeat")
    batch = t.event_messages(spark, sf_dir)
    counts = []
    for _ in range(2):  # a new writer each time, as after a restart
        st.event_writer(base + "/events", base + "/rejects")(batch, 0)
        counts.append([spark.read.parquet(f"{base}/{part}").count() for part in ("events", "rejects")])
    assert counts[0] == counts[1] and sum(counts[0]) == batch.count()


def test_withdrawn_like_falls_back(spark):
    """Made-up events: a later copy changes a five-star rating to two stars."""
    root, ns = run_dir(spark, "withdrawn"), "withdrawn_t"
    body = '{"idx_user":%d,"time":%d,"idx_movie":%d,"movie_id":null,"value":%d,"type_event":"rating"}'
    deliveries = [[(1, 86400, 7, 5), (1, 200000, 8, 5), (2, 300000, 9, 5)], [(1, 200000, 8, 2), (2, 300000, 9, 2)]]
    offset = 0
    for delivery in deliveries:
        rows = [(offset + i, body % r) for i, r in enumerate(delivery)]
        offset += len(rows)
        (spark.createDataFrame(rows, "msg_offset long, value string")
         .selectExpr("msg_offset", "timestamp_seconds(msg_offset) AS received", "value")
         .write.mode("append").parquet(root + "/topic"))
        st.stream_last_like(st.read_event_stream(spark, root + "/topic"), root, root + "/ck", ns).awaitTermination()
    assert [tuple(r) for r in read_published(spark, "last_like", ns).collect()] == [(1, 7, 86400)]


def test_only_messages_that_can_be_likes_are_parsed(spark):
    """Made-up messages: types spelled out, with an escape, as another field's text, in other letters, and no text."""
    body = '{"idx_user":%d,"time":86400,"idx_movie":7,"movie_id":"%s","value":5,"type_event":"%s"}'
    bodies = [body % (1, "m", "rating"), body % (2, "m", "r\\u0061ting"), body % (3, "rating", "watched"), body % (4, "m", "Rating"),
              body % (5, "m", "watched"), None, "rating"]
    root, ns = run_dir(spark, "types"), "types_t"
    (spark.createDataFrame(list(enumerate(bodies)), "msg_offset long, value string")
     .selectExpr("msg_offset", "timestamp_seconds(msg_offset) AS received", "value").write.parquet(root + "/topic"))
    topic = st.read_event_stream(spark, root + "/topic")
    st.stream_last_like(topic, root, root + "/ck", ns).awaitTermination()
    assert sorted(r["idx_user"] for r in read_published(spark, "last_like", ns).collect()) == [1, 2]
    assert ev.may_hold_type(spark.read.parquet(root + "/topic"), "rating").count() == 4
    assert "contains(value" in st._changes(topic, 10, "rating")._jdf.queryExecution().analyzed().toString().lower()


def test_python_gets_only_the_columns_of_the_wanted_type(spark, sf_dir):
    """Each stream of one type keeps the same lists as the one of both types."""
    topic = st.read_event_stream(spark, plans.topic_path(sf_dir))
    plan = lambda kind: st._changes(topic, 10, kind)._jdf.queryExecution().analyzed().toString()
    read = {kind: plan(kind).split("FlatMapGroupsInPandasWithState")[1].split("Project [")[1].split("]")[0] for kind in ("rating", "watched")}
    assert not any(c in read["rating"] for c in ("movie_id", "type_event")) and "value" in read["rating"]
    assert not any(c in read["watched"] for c in ("value", "type_event")) and "movie_id" in read["watched"]
    root = run_dir(spark, "columns")
    st.maintain_user_state(topic, root, root + "/ck", "columns_both").awaitTermination()
    st.stream_last_like(topic, root, root + "/ck_likes", "columns_one").awaitTermination()
    st.stream_recent_watches(topic, root, root + "/ck_watches", "columns_one").awaitTermination()
    for table in ("last_like", "last_watch"):
        both, one = (read_published(spark, table, f"columns_{n}") for n in ("both", "one"))
        assert both.columns == one.columns and both.count() and both.exceptAll(one).isEmpty() and one.exceptAll(both).isEmpty()
    assert both.select(F.explode("watches.type_event").alias("t")).distinct().collect() == [("watched",)]


def test_popular_items_follow_the_topic(spark, sf_dir, landing):
    """The topic arrives in two runs; then a made-up copy takes back one rating and repeats another."""
    base, ns = run_dir(spark, "popular"), "popular_t"
    movies, ratings = t.movies(spark, sf_dir), t.ratings(spark, sf_dir)
    run = lambda source: st.keep_popular_items(source, ratings, movies, base + "/changes", base, base + "/ck", ns)
    messages, topic = t.event_messages(spark, sf_dir), base + "/topic"
    body = '{"idx_user":1,"time":86400,"idx_movie":7,"movie_id":null,"value":%s,"type_event":"rating"}'
    copies = [spark.createDataFrame([(10 ** 9 + i, body % value)], "msg_offset long, value string")
              .selectExpr("msg_offset", "timestamp_seconds(msg_offset) AS received", "value") for i, value in enumerate((4, "null"))]
    deliveries = [messages.where("msg_offset % 3 = 0").unionByName(copies[0]),
                  messages.where("msg_offset % 3 > 0 OR msg_offset % 30 = 0").unionByName(copies[1])]
    for delivery in deliveries:
        delivery.coalesce(1).write.mode("append").parquet(topic)
        run(st.read_event_stream(spark, topic)).awaitTermination()
    con = duck_views(sf_dir)
    assert_same_rows(read_published(spark, "popular_items", ns).drop("bucket"), con, LIVE_POPULAR_ITEMS_SQL)


def test_parsed_messages_are_read_back_in_splits(spark, sf_dir, monkeypatch):
    base, append, read = run_dir(spark, "written"), st._append, []
    monkeypatch.setattr(st, "_append", lambda rows, *rest: (read.append(rows.inputFiles()), append(rows, *rest)))
    topic = t.event_messages(spark, sf_dir).limit(100)
    st.event_writer(base + "/events", base + "/rejects")(topic, 0)
    assert read[0] and read[0] == read[1] and not set(read[0]) & set(topic.inputFiles())
