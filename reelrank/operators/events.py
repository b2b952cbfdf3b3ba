"""User events from the topic: validation, de-duplication and simple views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import DIGITS_PATTERN, day_bounds_literal, epoch_day, is_json_object

# The six keys every event message must hold.
EVENT_KEYS = ("idx_user", "time", "idx_movie", "movie_id", "value", "type_event")
# Keys that must be whole numbers (or digit strings).
ID_KEYS = ("idx_user", "time", "idx_movie")
# What identifies one event; copies with the same key are one event.
EVENT_IDENTITY = ("idx_user", "time", "idx_movie", "type_event")
EVENT_COLUMNS = ("idx_user", "time", "idx_movie", "movie_id", "value", "type_event")

# The message body read as text fields, so that numbers, digit strings and
# nulls can all be told apart from bad values before typing.
MESSAGE_TEXT_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in EVENT_KEYS])

# Typed event fields after validation.
EVENT_SCHEMA = T.StructType([
    T.StructField("idx_user", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("idx_movie", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("type_event", T.StringType()),
])

DEFAULT_LIKE_DAY = "2017-12-14"
DEFAULT_ARCHIVE_DAY = "2017-12-10"
LIKE_VALUE = 5.0
RECENT_K = 10


def parse_events(messages: DataFrame) -> DataFrame:
    """Validate each raw message and type its fields.

    Keeps every input row.  Adds ``ok`` and ``reason``; accepted rows carry the
    six typed fields, rejected rows nulls.  ``msg_offset``, ``received`` and the
    raw ``value`` (as ``raw``) pass through.

    Each body is parsed once (its key list and its fields).  The checks are
    produced by a generator, so a later filter on ``ok`` stays above it
    instead of being pushed down and re-parsing the body per condition.
    """
    keys = F.when(is_json_object("value"), F.expr("json_object_keys(value)"))
    body = F.from_json(F.col("value"), MESSAGE_TEXT_SCHEMA)
    parsed = messages.select("msg_offset", "received", F.col("value").alias("raw"),
                             keys.alias("_keys"), body.alias("_b"))
    # Each check is computed once, in its own step, and referenced by name.
    has_all = F.lit(True)
    for k in EVENT_KEYS:
        has_all = has_all & F.array_contains("_keys", k)
    # A number may have a sign; text must be digits only.
    whole = lambda k: (F.col(f"_b.{k}").rlike(DIGITS_PATTERN)
                       | F.col(f"_b.{k}").rlike(r"^-[0-9]+$") & F.col("raw").rlike(rf'"{k}"\s*:\s*-'))
    typed = [F.when(whole(k), F.col(f"_b.{k}").try_cast("bigint")).alias(k) for k in ID_KEYS]
    step = parsed.select("msg_offset", "received", "raw", F.col("_keys").isNull().alias("_not_object"),
                         has_all.alias("_has_all"), *typed,
                         F.col("_b.movie_id").alias("movie_id"),
                         F.col("_b.value").try_cast("double").alias("value"),
                         F.col("_b.type_event").alias("type_event"))
    # A time without a calendar day can't be stored by day.
    ids_ok = F.col("idx_user").isNotNull() & epoch_day("time").isNotNull() & F.col("idx_movie").isNotNull()
    reason = (F.when(F.col("_not_object"), F.lit("not a JSON object"))
              .when(~F.col("_has_all"), F.lit("missing key"))
              .when(~ids_ok, F.lit("bad id or time")))
    step = step.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    checked = F.struct(F.col("ok"), *[F.when(F.col("ok"), F.col(c)).alias(c) for c in EVENT_COLUMNS],
                       F.col("reason"))
    out = step.select("msg_offset", "received", "raw", F.inline(F.array(checked)))
    return out.select("msg_offset", "ok", "idx_user", "time", "idx_movie", "movie_id", "value",
                      "type_event", "received", "raw", "reason")


def may_hold_type(messages: DataFrame, kind: str) -> DataFrame:
    """The raw messages that can hold an event of this type, found without parsing them.

    JSON text spells a plain word out, unless it has an escape.  Others may
    name the word too, so the type is still checked after parsing.
    """
    return messages.where(F.col("value").contains(kind) | F.col("value").contains("\\"))


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their raw value and the reason."""
    return parsed.where(~F.col("ok")).select("msg_offset", "received", F.col("raw").alias("value"),
                                             "reason")


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Accepted messages with the columns needed to pick the latest copy."""
    return parsed.where("ok").select(*EVENT_COLUMNS, "received", "msg_offset")


def latest_copies(events: DataFrame) -> DataFrame:
    """One row per event identity: the copy with the latest (received, msg_offset).

    ``max_by`` aggregates partially before the shuffle, so producer retries
    collapse map-side.
    """
    other = [c for c in events.columns if c not in EVENT_IDENTITY]
    return (events.groupBy(*EVENT_IDENTITY)
            .agg(F.max_by(F.struct(*other), F.struct("received", "msg_offset")).alias("_l"))
            .select(*EVENT_IDENTITY, "_l.*")
            .select(*events.columns))


def valid_events(messages: DataFrame) -> DataFrame:
    """The de-duplicated event store: six typed fields per distinct event."""
    return latest_copies(accepted_events(parse_events(messages))).select(*EVENT_COLUMNS)


def with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", epoch_day("time"))


def events_on_day(events: DataFrame, day: str = DEFAULT_LIKE_DAY) -> DataFrame:
    """Events whose own time falls on the UTC day; receipt time plays no part."""
    lo, hi = day_bounds_literal(day)
    return events.where((F.col("time") >= lo) & (F.col("time") < hi))


def liked_events(events: DataFrame, value: float = LIKE_VALUE) -> DataFrame:
    """Five-star ratings: type exactly 'rating', value equal to 5."""
    return (events.where((F.col("type_event") == "rating") & (F.col("value") == value))
            .select("idx_user", "idx_movie", "time"))


def watched_events(events: DataFrame) -> DataFrame:
    """Watched events of any day: user, item index, external id, time."""
    return (events.where(F.col("type_event") == "watched")
            .select("idx_user", "idx_movie", "movie_id", "time"))


def latest_like(likes: DataFrame) -> DataFrame:
    """Per user the like with the greatest time, ties to the greater item."""
    return (likes.groupBy("idx_user")
            .agg(F.max(F.struct("time", "idx_movie")).alias("_m"))
            .select("idx_user", F.col("_m.idx_movie").alias("idx_movie"), F.col("_m.time").alias("time")))


def last_like(events: DataFrame, day: str = DEFAULT_LIKE_DAY) -> DataFrame:
    """Each user's latest five-star rating of one UTC day."""
    return latest_like(liked_events(events_on_day(events, day)))


def rank_recent(df: DataFrame, k: int = RECENT_K, user: str = "idx_user",
                time: str = "time") -> DataFrame:
    """Rank each user's rows by time descending, ties sharing a rank; keep rank <= k.

    ``rank`` followed by the filter becomes a window group limit that runs
    before the shuffle, so a heavy user sends only its top rows per partition.
    """
    order = Window.partitionBy(user).orderBy(F.desc(time))
    return df.withColumn("rank", F.rank().over(order).cast("int")).where(F.col("rank") <= k)


def recent_watches(events: DataFrame, k: int = RECENT_K) -> DataFrame:
    """Each user's ``k`` most recent watched events over all days, ties kept."""
    return rank_recent(watched_events(events), k).select("idx_user", "movie_id", "time", "rank")


def archive_rows(events: DataFrame, day: str = DEFAULT_ARCHIVE_DAY) -> DataFrame:
    """One UTC day of events in the archive layout (value exported as rating)."""
    return events_on_day(events, day).select(
        "idx_user", "idx_movie", F.col("value").alias("rating"), "time", "type_event")


def day_report(events: DataFrame, value: float = LIKE_VALUE) -> DataFrame:
    """Per day: events of any type, users with one, and users with a five-star rating.

    Events are first counted per user, so a busy day is not one task's work.
    """
    like = ((F.col("type_event") == "rating") & (F.col("value") == value)).cast("int")
    users = events.groupBy("day", "idx_user").agg(F.count(F.lit(1)).alias("events"), F.max(like).alias("likes"))
    return users.groupBy("day").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("users"),
                                    F.coalesce(F.sum("likes"), F.lit(0)).alias("likes"))


# ---------------------------------------------------------------------------
# DuckDB references.

# Messages with validation; ids typed only when they are digit text.
_PARSED = """
SELECT msg_offset, received, value AS raw,
  CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys,
  CASE WHEN json_type(j) = 'OBJECT' THEN j END AS body
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM event_messages)"""

_TYPED = f"""
SELECT msg_offset, received,
  list_has_all(keys, ['idx_user','time','idx_movie','movie_id','value','type_event']) AS has_all,
  CASE WHEN regexp_matches(json_extract_string(body, '$.idx_user'), '^[0-9]+$')
       THEN TRY_CAST(json_extract_string(body, '$.idx_user') AS BIGINT) END AS idx_user,
  CASE WHEN regexp_matches(json_extract_string(body, '$.time'), '^[0-9]+$')
       THEN TRY_CAST(json_extract_string(body, '$.time') AS BIGINT) END AS time,
  CASE WHEN regexp_matches(json_extract_string(body, '$.idx_movie'), '^[0-9]+$')
       THEN TRY_CAST(json_extract_string(body, '$.idx_movie') AS BIGINT) END AS idx_movie,
  json_extract_string(body, '$.movie_id') AS movie_id,
  TRY_CAST(json_extract_string(body, '$.value') AS DOUBLE) AS value,
  json_extract_string(body, '$.type_event') AS type_event
FROM ({_PARSED})"""

_OK = "(COALESCE(has_all, false) AND idx_user IS NOT NULL AND time IS NOT NULL AND idx_movie IS NOT NULL)"

PARSE_EVENTS_SQL = f"""
SELECT msg_offset, {_OK} AS ok,
  CASE WHEN {_OK} THEN idx_user END AS idx_user,
  CASE WHEN {_OK} THEN time END AS time,
  CASE WHEN {_OK} THEN idx_movie END AS idx_movie,
  CASE WHEN {_OK} THEN movie_id END AS movie_id,
  CASE WHEN {_OK} THEN value END AS value,
  CASE WHEN {_OK} THEN type_event END AS type_event
FROM ({_TYPED})
"""

# The de-duplicated valid events.
VALID_EVENTS_SQL = f"""
SELECT idx_user, time, idx_movie, movie_id, value, type_event FROM ({_TYPED})
WHERE {_OK}
QUALIFY row_number() OVER (PARTITION BY idx_user, time, idx_movie, type_event
                           ORDER BY received DESC, msg_offset DESC) = 1
"""

EVENTS_ON_DAY_SQL = f"""
SELECT * FROM ({VALID_EVENTS_SQL}) WHERE time >= 1513209600 AND time < 1513296000
"""

LIKED_EVENTS_SQL = f"""
SELECT idx_user, idx_movie, time FROM ({VALID_EVENTS_SQL}) WHERE type_event = 'rating' AND value = 5
"""

WATCHED_EVENTS_SQL = f"""
SELECT idx_user, idx_movie, movie_id, time FROM ({VALID_EVENTS_SQL}) WHERE type_event = 'watched'
"""

LAST_LIKE_SQL = f"""
SELECT idx_user, idx_movie, time FROM ({LIKED_EVENTS_SQL})
WHERE time >= 1513209600 AND time < 1513296000
QUALIFY row_number() OVER (PARTITION BY idx_user ORDER BY time DESC, idx_movie DESC) = 1
"""

RECENT_WATCHES_SQL = f"""
SELECT idx_user, movie_id, time, CAST(rank() OVER (PARTITION BY idx_user ORDER BY time DESC) AS INTEGER) AS rank
FROM ({WATCHED_EVENTS_SQL}) QUALIFY rank <= 10
"""

STREAM_LAST_LIKE_SQL = f"""
SELECT idx_user, idx_movie, time FROM ({LIKED_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY idx_user ORDER BY time DESC, idx_movie DESC) = 1
"""

ARCHIVE_DAY_SQL = f"""
SELECT idx_user, idx_movie, value AS rating, time, type_event FROM ({VALID_EVENTS_SQL})
WHERE time >= 1512864000 AND time < 1512950400
"""

INGEST_EVENTS_SQL = f"""
SELECT *, CAST(to_timestamp(time) AS DATE) AS day FROM ({VALID_EVENTS_SQL})
"""

EVENT_REJECTS_SQL = f"""
SELECT msg_offset, raw AS value,
  CASE WHEN keys IS NULL THEN 'not a JSON object'
       WHEN NOT list_has_all(keys, ['idx_user','time','idx_movie','movie_id','value','type_event']) THEN 'missing key'
       ELSE 'bad id or time' END AS reason
FROM (SELECT t.*, p.keys, p.raw FROM ({_TYPED}) t JOIN ({_PARSED}) p USING (msg_offset))
WHERE NOT {_OK}
"""

DAY_REPORT_SQL = f"""
SELECT day, COUNT(*) AS events, COUNT(DISTINCT idx_user) AS users,
  COUNT(DISTINCT CASE WHEN type_event = 'rating' AND value = 5 THEN idx_user END) AS likes
FROM ({INGEST_EVENTS_SQL}) GROUP BY day
"""

USER_STATE_SQL = f"""
WITH w AS (SELECT idx_user, list({{'movie_id': movie_id, 'time': time}} ORDER BY time DESC, movie_id NULLS LAST) AS watches
           FROM ({RECENT_WATCHES_SQL}) GROUP BY idx_user)
SELECT idx_user, l.idx_movie AS liked_idx_movie, l.time AS liked_time, COALESCE(watches, []) AS watches
FROM ({STREAM_LAST_LIKE_SQL}) l FULL JOIN w USING (idx_user)
"""
