"""Jobs over the event topic: validation, day views, likes, watches, the
daily archive and the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import events as ev
from reelrank.plans.common import materialize, outputs, spread, store
from reelrank.session import ensure_checkpoint_dir
from reelrank.sinks.files import write_archive
from reelrank.sinks.tables import NAMESPACE, publish_upsert, read_published
from reelrank.sources import tables as t
from reelrank.streaming import events as st

PARSED_COLUMNS = ("msg_offset", "ok", "idx_user", "time", "idx_movie", "movie_id", "value", "type_event")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table, spread over the cores for the CPU-heavy JSON parse."""
    return spread(t.event_messages(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.valid_events(messages(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message accepted and typed, or rejected; rejects (raw value and
    reason) go to a reject table."""
    parsed = materialize(ev.parse_events(messages(spark, data_dir)))
    ev.rejected_messages(parsed).write.parquet(outputs(spark, "rejected_messages"))
    return parsed.select(*PARSED_COLUMNS)


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic messages with their raw body and the reason, for operators."""
    return ev.rejected_messages(ev.parse_events(messages(spark, data_dir))).select("msg_offset", "value", "reason")


def events_on_day(spark: SparkSession, data_dir: str, day: str = ev.DEFAULT_LIKE_DAY,
                  event_store: str | None = None) -> DataFrame:
    """The valid events of one UTC day.

    With ``event_store``, a folder that ``ingest_events`` maintains, only that
    day's files are read.  Without it, every message of the topic is parsed.
    """
    if event_store:
        return st.read_store_day(spark, event_store, day)
    return ev.events_on_day(valid_events(spark, data_dir), day)


def liked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.liked_events(valid_events(spark, data_dir))


def watched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.watched_events(valid_events(spark, data_dir))


def last_like(spark: SparkSession, data_dir: str, day: str = ev.DEFAULT_LIKE_DAY,
              event_store: str | None = None) -> DataFrame:
    """Each user's latest like of the day; upserted keyed by idx_user, later likes winning."""
    likes = materialize(ev.last_like(events_on_day(spark, data_dir, day, event_store), day))
    st.upsert_likes(likes, store(spark))
    return likes


def recent_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten latest watches; upserts one list per user."""
    copies = ev.accepted_events(ev.parse_events(spread(t.event_messages(spark, data_dir))))
    lists = materialize(st.watch_lists(copies))
    publish_upsert(lists, "last_watch", ["idx_user"], store(spark))
    return st.recent_watch_rows(lists)


def archive_day(spark: SparkSession, data_dir: str, day: str = ev.DEFAULT_ARCHIVE_DAY,
                event_store: str | None = None) -> DataFrame:
    """One UTC day of events added to the archive of all days; a rerun replaces its day."""
    rows = materialize(ev.archive_rows(events_on_day(spark, data_dir, day, event_store), day))
    write_archive(rows.withColumn("day", F.lit(day)), store(spark) + "/event_archive")
    return rows


def backfill_event_days(spark: SparkSession, data_dir: str, first: str = "0001-01-01",
                        last: str = "9999-12-31") -> DataFrame:
    """The daily jobs for all days from ``first`` to ``last`` that have events.

    Archives each day, brings the last likes up to date and logs one row per
    day.  Running a day again replaces its archive and its log row.
    """
    events = materialize(ev.with_day(valid_events(spark, data_dir)).where(F.col("day").between(first, last)))
    write_archive(events.select("idx_user", "idx_movie", F.col("value").alias("rating"), "time", "type_event",
                                F.col("day").cast("string").alias("day")), store(spark) + "/event_archive")
    st.upsert_likes(materialize(ev.latest_like(ev.liked_events(events))), store(spark))
    report = materialize(ev.day_report(events))
    publish_upsert(report, "event_day_log", ["day"], store(spark))
    return report


def topic_path(data_dir: str) -> str:
    """The message table as a file-stream path.

    The file source reads folders or globs; a single table file is addressed
    by a glob that matches only that file.
    """
    path = t.table_path(data_dir, "event_messages")
    return path[:-1] + "[" + path[-1] + "]"


def _topic_job(spark: SparkSession, data_dir: str, name: str, namespace: str) -> tuple[DataFrame, str, str]:
    """The topic as a stream, and the job's lasting folder and checkpoint.

    A job with the same name and namespace resumes where the last run stopped.
    """
    ensure_checkpoint_dir(spark)
    base = f"{store(spark)}/streams/{namespace}/{name}"
    return st.read_event_stream(spark, topic_path(data_dir)), base, base + "/_checkpoint"


def ingest_events(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Take in the topic's new messages, then read the event store."""
    stream, base, checkpoint = _topic_job(spark, data_dir, "ingest_events", namespace)
    st.ingest_events(stream, base + "/events", base + "/rejects", checkpoint).awaitTermination()
    return st.read_event_store(spark, base + "/events", ev.EVENT_COLUMNS + ("day",))


def stream_last_like(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Bring the last-like table up to date with the topic's new messages."""
    stream, _, checkpoint = _topic_job(spark, data_dir, "stream_last_like", namespace)
    st.stream_last_like(stream, store(spark), checkpoint, namespace).awaitTermination()
    return read_published(spark, "last_like", namespace).select("idx_user", "idx_movie", "time")


def stream_recent_watches(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Bring the watch lists up to date with the topic's new messages."""
    stream, _, checkpoint = _topic_job(spark, data_dir, "stream_recent_watches", namespace)
    st.stream_recent_watches(stream, store(spark), checkpoint, namespace).awaitTermination()
    return st.recent_watch_rows(read_published(spark, "last_watch", namespace))


def live_user_state(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Take in the topic's new messages, then show each user's last like and recent watches."""
    stream, base, checkpoint = _topic_job(spark, data_dir, "live_user_state", namespace)
    st.ingest_events(stream, base + "/events", base + "/rejects", checkpoint).awaitTermination()
    st.maintain_user_state(stream, store(spark), checkpoint + "_state", namespace).awaitTermination()
    return st.user_state(read_published(spark, "last_like", namespace), read_published(spark, "last_watch", namespace))


def live_popular_items(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Take in the topic's new messages, then show the 25 most-rated items of history and topic."""
    stream, base, checkpoint = _topic_job(spark, data_dir, "live_popular_items", namespace)
    st.keep_popular_items(stream, t.ratings(spark, data_dir), t.movies(spark, data_dir), base + "/changes", store(spark), checkpoint,
                          namespace).awaitTermination()
    return read_published(spark, "popular_items", namespace).select("rank", "movie_id", "idx", "views")


def preview_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` events of each micro-batch, read from the topic's start on every run."""
    ensure_checkpoint_dir(spark)
    base = outputs(spark, "preview_events")
    st.preview_events(st.read_event_stream(spark, topic_path(data_dir)), base + "/preview",
                      base + "/_checkpoint", n).awaitTermination()
    return spark.read.parquet(base + "/preview")
