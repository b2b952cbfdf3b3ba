"""Published tables: immutable snapshots behind one pointer.

A published name is a view over a version table, and switching the view is the
only step that readers notice.  They see the old table or the new one, never
an empty, partial or mixed one, and a run that fails before the switch changes
nothing.  A replace writes all rows to a new snapshot folder.  A keyed table is
hash-partitioned on its key: an upsert writes only the buckets that the batch
touches, an append only the new rows, and the next version refers to the other
folders where they are.

Versions are numbered, and the catalog admits each number once.  A writer that
finds its number taken merges its rows into the version that took it, so two
writers never lose each other's rows.  Old versions and folders stay for readers
that still use them; removing them is a retention task (``drop_versions``).
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMESPACE = "reelrank"
# Bucket count of a keyed table, chosen when it is created: about this many
# rows per bucket.  Stored as a property of the view.
ROWS_PER_BUCKET = 200_000
MIN_BUCKETS = 8
BUCKETS_PROPERTY = "reelrank.buckets"
VERSION_PROPERTY = "reelrank.version"
# Ends the names of numbered versions: table__n0000000012.
NUMBER = "__n"


def _stamp() -> str:
    return f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def ensure_namespace(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} "
              f"LOCATION '{root.rstrip('/')}/{namespace}.db'")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _versions(spark: SparkSession, namespace: str, table: str) -> list[int]:
    """The numbers of all versions, oldest first."""
    if not spark.catalog.databaseExists(namespace):
        return []
    names = [r[1] for r in spark.sql(f"SHOW VIEWS IN {namespace} LIKE '{table}{NUMBER}*'").collect()]
    return sorted(int(name.rsplit(NUMBER, 1)[1]) for name in names)


def _latest(spark: SparkSession, namespace: str, table: str) -> tuple[int, dict[str, str]]:
    """The newest version's number and properties; 0 and none before the first."""
    numbers = _versions(spark, namespace, table)
    if not numbers:
        return 0, {}
    name = f"{namespace}.{table}{NUMBER}{numbers[-1]:010d}"
    return numbers[-1], {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _switch(spark: SparkSession, namespace: str, table: str, base: int, version: str, columns: Sequence[str],
            buckets: int | None = None) -> bool:
    """Make a complete version the one after ``base``; False if another writer was first."""
    properties = {VERSION_PROPERTY: version} | ({BUCKETS_PROPERTY: str(buckets)} if buckets else {})
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    select = f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM "
    try:
        spark.sql(f"CREATE VIEW {namespace}.{table}{NUMBER}{base + 1:010d} TBLPROPERTIES ({listed}) AS {select}{version}")
    except AnalysisException as taken:
        if taken.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        return False
    # A slower writer may point the name back, so each points it at the newest version until that stands.
    shown = 0
    while shown != (newest := _latest(spark, namespace, table))[0]:
        shown, known = newest
        view = spark.table(f"{namespace}.{table}{NUMBER}{shown:010d}")
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{table} AS "
                  f"SELECT {', '.join(f'`{c}`' for c in view.columns)} FROM {known[VERSION_PROPERTY]}")
    return True


def drop_versions(spark: SparkSession, table: str, keep: int, namespace: str = NAMESPACE) -> None:
    """Retention: forget all but the newest ``keep`` versions.  Their files stay.

    Readers that started on a forgotten version may fail, so keep more versions
    than are published during the longest read.
    """
    for number in _versions(spark, namespace, table)[:-max(keep, 1)]:
        name = f"{namespace}.{table}{NUMBER}{number:010d}"
        version = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}[VERSION_PROPERTY]
        spark.sql(f"DROP VIEW {name}")
        spark.sql(f"DROP TABLE IF EXISTS {version}")


def publish_replace(df: DataFrame, table: str, root: str,
                    namespace: str = NAMESPACE) -> DataFrame:
    """Replace ``namespace.table`` by ``df`` as one complete snapshot."""
    spark = df.sparkSession
    ensure_namespace(spark, root, namespace)
    stamp = _stamp()
    snapshot = f"{root.rstrip('/')}/{namespace}.db/{table}/snapshot-{stamp}"
    df.hint("rebalance").write.mode("errorifexists").parquet(snapshot)
    version = f"{namespace}.{table}__v{stamp}"
    spark.sql(f"CREATE TABLE {version} ({_ddl(df.schema)}) USING parquet LOCATION '{snapshot}'")
    while not _switch(spark, namespace, table, _latest(spark, namespace, table)[0], version, df.columns):
        pass
    return spark.table(f"{namespace}.{table}")


def key_bucket(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _folders(files: Iterable[str]) -> dict[tuple[int, str], str]:
    """(bucket, run) and location of every bucket folder among data files."""
    found = {}
    for file in files:
        folder = file.rsplit("/", 1)[0]
        head, _, bucket = folder.rpartition("/_bucket=")
        found[int(bucket), head.rsplit("/snapshot-", 1)[1]] = folder
    return found


def _publish_buckets(rows: DataFrame, table: str, root: str, namespace: str, base: int, buckets: int,
                     kept: dict[tuple[int, str], str]) -> bool:
    """Write ``rows`` (with ``_bucket``) and publish them with the ``kept`` folders, as the version after ``base``."""
    spark = rows.sparkSession
    stamp = _stamp()
    snapshot = f"{root.rstrip('/')}/{namespace}.db/{table}/snapshot-{stamp}"
    rows.hint("rebalance", "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(snapshot)
    # With the schema given, a folder without files is an empty table, and a failed listing is an error.
    folders = kept | _folders(spark.read.schema(rows.schema).parquet(snapshot).inputFiles())
    columns = [c for c in rows.columns if c != "_bucket"]
    version = f"{namespace}.{table}__v{stamp}"
    spark.sql(f"CREATE TABLE {version} ({_ddl(rows.select(*columns).schema)}, _bucket INT, _run STRING) "
              f"USING parquet PARTITIONED BY (_bucket, _run) LOCATION '{snapshot}'")
    if folders:
        parts = " ".join(f"PARTITION (_bucket={b}, _run='{run}') LOCATION '{path}'" for (b, run), path in folders.items())
        spark.sql(f"ALTER TABLE {version} ADD {parts}")
    return _switch(spark, namespace, table, base, version, columns, buckets)


def publish_upsert(batch: DataFrame, table: str, keys: Sequence[str], root: str,
                   namespace: str = NAMESPACE, buckets: int | None = None,
                   bucket_by: Sequence[str] | None = None,
                   deletes: DataFrame | None = None) -> DataFrame:
    """Merge ``batch`` into a keyed table: batch rows replace stored rows with the
    same key, other stored rows survive; keys in ``deletes`` are removed.

    The table is hash-partitioned on ``bucket_by`` (default: the key), and only
    the buckets present in the batch or the deletes are read and rewritten.
    The bucket count is fixed when the table is created: ``buckets``, or one
    bucket per ``ROWS_PER_BUCKET`` rows of the first batch, which may be empty.
    A key may hold several rows (a list stored long); all of them are replaced.
    Applying the same batch again gives the same table.  The batch is read
    more than once, so pass a materialized (written or checkpointed) frame.
    """
    spark = batch.sparkSession
    ensure_namespace(spark, root, namespace)
    by = list(bucket_by or keys)
    while not _merge(batch, table, keys, by, root, namespace, buckets, deletes):
        pass  # another writer was first: merge into its version
    return spark.table(f"{namespace}.{table}")


def _merge(batch: DataFrame, table: str, keys: Sequence[str], by: list[str], root: str, namespace: str,
           buckets: int | None, deletes: DataFrame | None) -> bool:
    spark = batch.sparkSession
    base, known = _latest(spark, namespace, table)
    if BUCKETS_PROPERTY not in known:
        if known:  # a snapshot: its other rows are dealt into buckets too
            gone = batch.select(*keys) if deletes is None else batch.select(*keys).unionByName(deletes.select(*keys))
            stored = spark.table(known[VERSION_PROPERTY])
            batch = stored.join(gone.distinct(), list(keys), "left_anti").unionByName(batch)
        n = buckets or max(MIN_BUCKETS, math.ceil(batch.count() / ROWS_PER_BUCKET))
        return _publish_buckets(batch.withColumn("_bucket", key_bucket(by, n)), table, root, namespace, base, n, {})
    n, stored = int(known[BUCKETS_PROPERTY]), spark.table(known[VERSION_PROPERTY])
    keyed = batch.withColumn("_bucket", key_bucket(by, n))
    removed = keyed.select(*keys, "_bucket")
    if deletes is not None:
        removed = removed.unionByName(deletes.select(*keys).withColumn("_bucket", key_bucket(by, n)))
    # The touched bucket ids are at most ``n`` small integers.
    touched = {r[0] for r in removed.select("_bucket").distinct().collect()}
    if not touched:
        return True
    merged = (stored.where(F.col("_bucket").isin(sorted(touched))).drop("_run")
              .join(removed.select(*keys).distinct(), list(keys), "left_anti").unionByName(keyed))
    kept = {part: path for part, path in _folders(stored.inputFiles()).items() if part[0] not in touched}
    columns = [c for c in stored.columns if c not in ("_bucket", "_run")]
    return _publish_buckets(merged.select(*columns, "_bucket"), table, root, namespace, base, n, kept)


def publish_append(rows: DataFrame | Callable[[DataFrame], DataFrame], table: str, keys: Sequence[str], root: str,
                   namespace: str = NAMESPACE) -> DataFrame:
    """Add rows with new keys to a keyed table; stored files stay as they are.

    Rows whose key is already stored are left out, so a rerun adds nothing.
    ``rows`` can be a function of the stored table, for rows numbered after
    those stored; it is called again if another writer comes first.
    """
    spark = SparkSession.active()
    while True:
        base, known = _latest(spark, namespace, table)
        n, stored = int(known[BUCKETS_PROPERTY]), spark.table(known[VERSION_PROPERTY])
        columns = [c for c in stored.columns if c != "_run"]
        added = rows(stored.select(*columns).drop("_bucket")) if callable(rows) else rows
        new = added.join(stored.select(*keys), list(keys), "left_anti").withColumn("_bucket", key_bucket(keys, n))
        if _publish_buckets(new.select(*columns), table, root, namespace, base, n, _folders(stored.inputFiles())):
            return spark.table(f"{namespace}.{table}")


def read_published(spark: SparkSession, table: str, namespace: str = NAMESPACE) -> DataFrame:
    return spark.table(f"{namespace}.{table}")
