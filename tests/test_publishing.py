"""Publishing, strict parsing and exports in the cases that once lost data.

All rows are made up for the tests.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from reelrank.functions.columns import plain_double
from reelrank.operators.events import parse_events
from reelrank.plans import catalog, events, models
from reelrank.session import run_dir, store_dir
from reelrank.sinks import tables
from reelrank.sinks.files import write_archive
from tests.conftest import assert_same_rows, duck_views


def rows(spark, table, ns):
    return sorted(map(tuple, tables.read_published(spark, table, ns).collect()))


@pytest.fixture
def ns():
    return "t_" + uuid.uuid4().hex[:8]


def test_failed_upsert_leaves_the_table(spark, ns, monkeypatch):
    root = run_dir(spark, "upsert")
    old = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    tables.publish_upsert(old, "kv", ["k"], root, ns, buckets=4)
    before = rows(spark, "kv", ns)

    def broken(files):
        raise OSError("storage error")
    with monkeypatch.context() as m:
        m.setattr(tables, "_folders", broken)
        with pytest.raises(OSError):
            tables.publish_upsert(old.limit(8).withColumn("v", F.lit("new")), "kv", ["k"], root, ns)
    assert rows(spark, "kv", ns) == before
    tables.publish_upsert(old.where("k < 8").withColumn("v", F.lit("new")), "kv", ["k"], root, ns)
    assert rows(spark, "kv", ns) == [(k, "new" if k < 8 else "old") for k in range(100)]


def test_empty_first_batch_and_append(spark, ns):
    root = run_dir(spark, "append")
    frame = spark.range(5).select(F.col("id").alias("k"), F.lit("a").alias("bucket"))
    tables.publish_upsert(frame.where("k < 0"), "kv", ["k"], root, ns)
    assert rows(spark, "kv", ns) == []
    tables.publish_upsert(frame, "kv", ["k"], root, ns)
    files = set(spark.table(f"{ns}.kv").inputFiles())
    more = spark.range(3, 8).select(F.col("id").alias("k"), F.lit("b").alias("bucket"))
    for _ in range(2):  # a rerun adds nothing
        tables.publish_append(more, "kv", ["k"], root, ns)
    assert rows(spark, "kv", ns) == [(k, "a" if k < 5 else "b") for k in range(8)]
    assert files <= set(spark.table(f"{ns}.kv").inputFiles())


def test_two_writers_keep_each_others_rows(spark, ns, monkeypatch):
    root = run_dir(spark, "writers")
    frame = lambda *keys, v: spark.createDataFrame([(k, v) for k in keys], "k long, v string")
    tables.publish_upsert(frame(*range(6), v="old"), "kv", ["k"], root, ns, buckets=2)
    reader = tables.read_published(spark, "kv", ns)
    switch, others = tables._switch, [frame(1, 2, v="second"), frame(8, v="third")]

    def slow(*args):
        if others:  # another writer finishes just before this one
            tables.publish_upsert(others.pop(), "kv", ["k"], root, ns)
        return switch(*args)

    monkeypatch.setattr(tables, "_switch", slow)
    tables.publish_upsert(frame(0, 7, v="first"), "kv", ["k"], root, ns)
    want = {**dict.fromkeys(range(6), "old"), 0: "first", 7: "first", 1: "second", 2: "second", 8: "third"}
    assert dict(rows(spark, "kv", ns)) == want and len(rows(spark, "kv", ns)) == len(want)
    for i in range(9):
        tables.publish_upsert(frame(i, v="late"), "kv", ["k"], root, ns)
    assert reader.count() == 6
    tables.drop_versions(spark, "kv", 3, ns)
    assert len(tables._versions(spark, ns, "kv")) == 3 and len(rows(spark, "kv", ns)) == 9


def test_indexes_stay_unique_over_several_feeds(spark, sf_dir, ns, monkeypatch):
    monkeypatch.setattr(catalog, "NAMESPACE", ns)
    for name in ("publish_append", "publish_upsert"):
        monkeypatch.setattr(catalog, name, lambda *a, f=getattr(tables, name): f(*a, namespace=ns))
    feed = spark.read.parquet(f"{sf_dir}/scraped_feed.parquet")
    for part in (0, 1):
        monkeypatch.setattr(catalog.t, "scraped_feed", lambda *_, p=part: feed.where(F.pmod(F.xxhash64("id"), F.lit(2)) == p))
        catalog.extend_catalog(spark, sf_dir)
    stored = tables.read_published(spark, "movie_model", ns)
    new = stored.join(spark.read.parquet(f"{sf_dir}/movies.parquet").select("movie_id"), "movie_id", "left_anti")
    assert stored.count() == stored.select("idx").distinct().count() and new.count() > 1


def test_archive_keeps_line_breaks(spark, ns):
    """A made-up event whose type holds a line break reads back as one row."""
    frame = spark.createDataFrame([(1, "a\n\"b\",c", "2020-01-01")], "idx_user long, type_event string, day string")
    write_archive(frame, run_dir(spark, "archive"), ns)
    assert [tuple(r) for r in spark.table(f"{ns}.event_archive").collect()] == [(1, 'a\n"b",c', "2020-01-01")]


def test_event_bodies_are_checked_strictly(spark):
    good = '{"idx_user":%s,"time":%s,"idx_movie":3,"movie_id":null,"value":5,"type_event":"rating"}'
    bodies = [good % (1, 2), good % (-5, 2), good % ('"7"', 2), good % ('"-7"', 2), good % (1, 2) + " x", (good % (1, 2)) * 2,
              (good % (1, 2)).replace('"', "'"), good % (1, 9 * 10 ** 18), "[" + good % (1, 2) + "]", "", None,
              good % (1, 2) + "," + good % (1, 2), "  " + good % (1, 2) + "\n", '{"x":1,"x":2,' + (good % (1, 2))[1:]]
    frame = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "msg_offset long, received timestamp, value string")
    assert [r.msg_offset for r in parse_events(frame).where("ok").orderBy("msg_offset").collect()] == [0, 1, 2, 12, 13]


def test_doubles_in_plain_notation(spark):
    values = [1e-20, 1e22, -1.5e300, 0.1, 123456789.125, 5e-324, 1.7976931348623157e308, 0.0, -2.0, 1.25e7, 123456789012.5]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_double("v").alias("t")).collect()
    assert all(float(r.t) == r.v and "E" not in r.t for r in got) and got[0].t == "0." + "0" * 19 + "1"


def test_plain_numbers_are_not_taken_apart(spark):
    """Only what stands before the first THEN is computed for every number."""
    assert "regexp" not in str(plain_double("v")).split(" THEN ")[0]


def test_batch_and_stream_share_the_watch_table(spark, sf_dir):
    batch = sorted(map(str, events.recent_watches(spark, sf_dir).collect()))
    base = run_dir(spark, "watches")
    query = events.st.stream_recent_watches(events.st.read_event_stream(spark, events.topic_path(sf_dir)),
                                            store_dir(spark), base + "/ck")
    query.awaitTermination()
    after = events.st.recent_watch_rows(tables.read_published(spark, "last_watch"))
    assert sorted(map(str, after.collect())) == batch


def test_archive_keeps_one_table(spark, sf_dir):
    days = {r["day"].isoformat(): r["events"] for r in events.backfill_event_days(spark, sf_dir).collect()}
    archived = lambda: {r[0]: r[1] for r in spark.table("reelrank.event_archive").groupBy("day").count().collect()}
    for day in ("2017-12-10", "2017-12-11", "2017-12-10"):
        assert events.archive_day(spark, sf_dir, day).count() == days[day]
        assert days.items() <= archived().items()
    one = events.backfill_event_days(spark, sf_dir, "2017-12-12", "2017-12-12").collect()
    assert [(r["day"].isoformat(), r["events"]) for r in one] == [("2017-12-12", days["2017-12-12"])]
    assert days.items() <= archived().items()


def test_new_items_reach_the_movie_table(spark, sf_dir):
    extended = catalog.extend_catalog(spark, sf_dir)
    new = extended.join(spark.read.parquet(f"{sf_dir}/movies.parquet").select("idx"), "idx", "left_anti")
    assert new.count() > 0
    assert new.join(tables.read_published(spark, "movie_model"), ["idx", "movie_id"], "left_anti").isEmpty()


def test_training_tables_match_sql(spark, sf_dir):
    con = duck_views(sf_dir)
    assert_same_rows(models.recommended_user_count(spark, sf_dir), con, models.RECOMMENDED_USER_COUNT_SQL)
    assert_same_rows(models.training_history(spark, sf_dir), con, models.TRAINING_HISTORY_SQL)
