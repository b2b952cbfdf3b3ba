"""Streaming jobs over the event topic.

Every job reads the topic with an explicit message schema, validates messages
with the batch parser and writes through ``foreachBatch`` with a checkpoint,
so a restart resumes from the last committed offsets.  Writes are idempotent:
a micro-batch that runs again after a failure adds only what is not stored yet
and merges to the same table.  No watermark is set: late events are kept and
counted by their own time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.events import (EVENT_COLUMNS, RECENT_K, accepted_events, latest_copies, latest_like,
                                       may_hold_type, parse_events, rank_recent, rejected_messages, with_day)
from reelrank.functions.columns import day_bounds_literal
from reelrank.operators.popularity import item_counts, most_viewed
from reelrank.plans.common import materialize
from reelrank.sinks.tables import NAMESPACE, publish_replace, publish_upsert, read_published
from reelrank.streaming.state import changed_likes, changed_watches, rating_changes, user_changes

# The topic's message layout: offset, broker receipt time, JSON body.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def read_event_stream(spark: SparkSession, path: str | None = None,
                      kafka: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The event topic as a stream of (msg_offset, received, value).

    With ``kafka`` options it reads the topic through the Kafka source (the
    connector must be on the classpath); otherwise it reads message files
    (Parquet with the message schema) landing in ``path``.
    """
    if kafka:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("received"),
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str, mode: str = "append"):
    writer = stream.writeStream.foreachBatch(fn).outputMode(mode).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _spread(batch: DataFrame) -> DataFrame:
    """Spread a micro-batch that arrives in few partitions (one topic partition,
    one small file) over the cores before parsing."""
    want = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < want:
        return batch.repartition(want, F.monotonically_increasing_id())
    return batch


def _append(rows: DataFrame, path: str, epoch_id: int, again: bool, by: tuple[str, ...] = ()) -> None:
    """Append a micro-batch's rows to ``path``; with ``again``, only those that it lacks."""
    rows = rows.withColumn("epoch", F.lit(epoch_id).cast("long"))
    if again:
        try:
            stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
            rows = rows.exceptAll(stored.where(F.col("epoch") == epoch_id).select(*rows.columns))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    (rows.hint("rebalance", *by) if by else rows).write.mode("append").partitionBy(*by).parquet(path)


def event_writer(store: str, rejects: str):
    """A micro-batch function: store accepted copies by event day and rejects as they are.

    Only the first micro-batch after a start can have run before, so only that
    one is compared with what is stored.
    """
    done: list[int] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Written, not cached: a cached partition is many times its split of the topic, and one task reads it whole.
        parsed = materialize(parse_events(_spread(batch)))
        _append(rejected_messages(parsed), rejects, epoch_id, not done)
        _append(with_day(accepted_events(parsed)), store, epoch_id, not done, ("day",))
        done[:] = [epoch_id]

    return write


def ingest_events(stream: DataFrame, store: str, rejects: str, checkpoint: str,
                  trigger: dict | None = None):
    """Validate every message and keep the event store and the reject table.

    The store holds accepted copies partitioned by event day;
    ``read_event_store`` folds copies to one row per event.
    """
    return _run(stream, event_writer(store, rejects), checkpoint, trigger, "ingest_events")


def read_event_store(spark: SparkSession, store: str,
                     columns: tuple[str, ...] = EVENT_COLUMNS, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """The stored events, one row per event identity, with the chosen columns.

    Works on a store of raw accepted copies (folded to the latest copy) and on
    a store that already holds one row per event, in any format Spark reads
    (``fmt`` and ``options``; a keyed-store connector takes its table options
    there and an empty ``store``).  Only the chosen columns are read.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(store) if store else reader.load()
    if "received" in df.columns:
        extra = [c for c in ("day",) if c in df.columns]
        df = latest_copies(df.select(*EVENT_COLUMNS, "received", "msg_offset", *extra))
    return df.select(*columns)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The stored rejects, one row per message even if the topic was read again from its start."""
    return spark.read.parquet(rejects).drop("epoch").distinct()


def compact_event_store(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Fold an append-only store into one row per event, written by day to a new folder.

    The compacted store keeps receipt time and offset, so further copies
    can still be folded against it; ``read_event_store`` reads either form.
    Nothing in ``store`` is changed: readers switch to ``out`` when it is complete.
    """
    folded = latest_copies(spark.read.parquet(store).select(*EVENT_COLUMNS, "received", "msg_offset", "day"))
    folded.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(out)
    return spark.read.parquet(out)


def read_store_day(spark: SparkSession, store: str, day: str,
                   columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """One UTC day of the event store, read through partition pruning.

    The day predicate selects the day's folder; the time bounds keep the
    result exact.  Copies of an event share its time and so its day, so
    folding copies within the day is exact.
    """
    lo, hi = day_bounds_literal(day)
    df = (spark.read.parquet(store)
          .where((F.col("day") == F.lit(day).cast("date")) & (F.col("time") >= lo) & (F.col("time") < hi)))
    if "received" in df.columns:
        df = latest_copies(df.select(*EVENT_COLUMNS, "received", "msg_offset"))
    return df.select(*columns)


def upsert_likes(likes: DataFrame, root: str, namespace: str = NAMESPACE, table: str = "last_like") -> None:
    """Merge (idx_user, idx_movie, time) into the last-like table; a later stored like stays."""
    spark = likes.sparkSession
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        stored = read_published(spark, table, namespace)
        known = stored.join(likes.select("idx_user"), "idx_user", "left_semi").select(*likes.columns)
        likes = materialize(latest_like(likes.unionByName(known)).join(stored, likes.columns, "left_anti"))
    publish_upsert(likes, table, ["idx_user"], root, namespace)


def _publish_changes(root: str, namespace: str, likes: str | None, watches: str | None):
    """A micro-batch function: bring the users' rows in the published tables up to date."""
    def publish(changes: DataFrame, epoch_id: int) -> None:
        changes = materialize(changes)
        if likes:
            publish_upsert(changed_likes(changes), likes, ["idx_user"], root, namespace,
                           deletes=changes.where("time IS NULL").select("idx_user"))
        if watches:
            publish_upsert(changed_watches(changes), watches, ["idx_user"], root, namespace)

    return publish


def _changes(stream: DataFrame, k: int, kind: str | None = None) -> DataFrame:
    copies = accepted_events(parse_events(may_hold_type(stream, kind) if kind else stream))
    return user_changes(copies, k, kind)


def stream_last_like(stream: DataFrame, root: str, checkpoint: str, namespace: str = NAMESPACE,
                     table: str = "last_like", trigger: dict | None = None):
    """Keep each user's latest five-star rating current across all days.

    A later copy of an event can withdraw a like; the one before it then
    counts again.  A user whose likes were all withdrawn loses the row.
    """
    return _run(_changes(stream, RECENT_K, "rating"), _publish_changes(root, namespace, table, None), checkpoint, trigger,
                "stream_last_like", "update")


WATCH_FIELDS = ("rank", "movie_id", "time", "idx_movie", "type_event", "received", "msg_offset")


def watch_lists(copies: DataFrame, k: int = RECENT_K) -> DataFrame:
    """Each user's ``k`` latest watches as one list, with what later copies are compared by."""
    watched = copies.where(F.col("type_event") == "watched").select(
        "idx_user", "idx_movie", "movie_id", "time", "type_event", "received", "msg_offset")
    return rank_recent(latest_copies(watched), k).groupBy("idx_user").agg(
        F.sort_array(F.collect_list(F.struct(*WATCH_FIELDS))).alias("watches"))


def stream_recent_watches(stream: DataFrame, root: str, checkpoint: str, namespace: str = NAMESPACE,
                          table: str = "last_watch", k: int = RECENT_K, trigger: dict | None = None):
    """Keep each user's ``k`` most recent watches current.

    New events can only push old ones down, and copies fold to one event, so a
    replayed batch changes nothing.
    """
    return _run(_changes(stream, k, "watched"), _publish_changes(root, namespace, None, table), checkpoint, trigger,
                "stream_recent_watches", "update")


def maintain_user_state(stream: DataFrame, root: str, checkpoint: str, namespace: str = NAMESPACE, k: int = RECENT_K,
                        trigger: dict | None = None):
    """Keep both tables of the batch jobs, last likes and recent watches, in one stream."""
    return _run(_changes(stream, k), _publish_changes(root, namespace, "last_like", "last_watch"), checkpoint, trigger,
                "maintain_user_state", "update")


def keep_popular_items(stream: DataFrame, ratings: DataFrame, movies: DataFrame, changes: str, root: str, checkpoint: str,
                       namespace: str = NAMESPACE, trigger: dict | None = None):
    """Keep the most-rated items current: the counts of the rating history plus those of the topic.

    Each micro-batch stores the changes that it makes under ``changes`` and
    replaces the published table.  A repeated micro-batch stores nothing twice.
    """
    history = materialize(item_counts(ratings))
    done: list[int] = []

    def publish(batch: DataFrame, epoch_id: int) -> None:
        _append(materialize(batch.groupBy("idx_movie").agg(F.sum("change").alias("change"))), changes, epoch_id, not done)
        live = batch.sparkSession.read.schema("idx_movie long, change long, epoch long").parquet(changes)
        counts = (history.unionByName(live.select("idx_movie", F.col("change").alias("views")))
                  .groupBy("idx_movie").agg(F.sum("views").alias("views")).where("views > 0"))
        publish_replace(most_viewed(counts, movies).withColumn("bucket", F.lit(0)), "popular_items", root, namespace)
        done[:] = [epoch_id]

    return _run(rating_changes(accepted_events(parse_events(stream))), publish, checkpoint, trigger, "keep_popular_items", "update")


def user_state(likes: DataFrame, watches: DataFrame) -> DataFrame:
    """One row per user with a last like or watches: the like, and the watches latest first."""
    # Times fall; ids rise, null last.
    order = F.transform("watches", lambda w: F.struct(
        (-w["time"]).alias("t"), w["movie_id"].isNull().alias("none"), w["movie_id"].alias("movie_id")))
    listed = F.transform(F.array_sort(order), lambda w: F.struct(w["movie_id"].alias("movie_id"), (-w["t"]).alias("time")))
    return (likes.select("idx_user", F.col("idx_movie").alias("liked_idx_movie"), F.col("time").alias("liked_time"))
            .join(watches.select("idx_user", listed.alias("watches")), "idx_user", "full")
            .withColumn("watches", F.coalesce("watches", F.array().cast("array<struct<movie_id:string,time:bigint>>"))))


def recent_watch_rows(lists: DataFrame) -> DataFrame:
    """The published watch lists as rows: idx_user, movie_id, time, rank."""
    return (lists.select("idx_user", F.explode("watches").alias("w"))
            .select("idx_user", "w.movie_id", "w.time", "w.rank"))


def preview_batch(batch: DataFrame, epoch_id: int, out: str, n: int) -> None:
    parsed = parse_events(_spread(batch)).where("ok")
    first = parsed.orderBy("msg_offset").limit(n)
    (first.select(F.lit(epoch_id).alias("batch_id"), *EVENT_COLUMNS, "msg_offset")
     .write.mode("append").parquet(out))


def preview_events(stream: DataFrame, out: str, checkpoint: str, n: int = 10,
                   trigger: dict | None = None):
    """The first ``n`` parsed events of each micro-batch, for operators.

    Written per batch to ``out`` (a console sink can be used the same way);
    this is a sample by design.
    """
    return _run(stream, lambda df, eid: preview_batch(df, eid, out, n), checkpoint, trigger,
                "preview_events")
