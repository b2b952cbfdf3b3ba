"""File exports: flat CSV, list files, the item feed and the daily archive."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import plain_decimal, plain_double

# CSV writer options that keep fields exactly as they are: quotes doubled
# inside quoted fields, and leading or trailing spaces not trimmed.
CSV_EXACT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def plain_numbers(df: DataFrame) -> DataFrame:
    """Floating-point columns as plain decimal text (no exponent)."""
    cols = [plain_double(f.name).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as CSV into a new folder ``path``; floats in plain notation.

    The folder must not exist yet, so a read returns exactly this result and
    nothing left from earlier runs; nothing is ever deleted.
    """
    (plain_numbers(df).write.mode("errorifexists")
     .option("header", str(header).lower()).options(**CSV_EXACT)
     .csv(path))


def ragged_lines(df: DataFrame, key: str, items: str, fields: tuple[str, str]) -> DataFrame:
    """One text line per key: key, then one 'id|value' cell per list entry."""
    a, b = fields
    cells = F.transform(F.col(items), lambda e: F.concat(e[a].cast("string"), F.lit("|"),
                                                          e[b].cast("string")))
    return df.select(F.concat_ws(",", F.col(key).cast("string"), cells).alias("line"))


def write_ragged_lists(df: DataFrame, path: str, key: str, items: str,
                       fields: tuple[str, str]) -> None:
    ragged_lines(df, key, items, fields).write.mode("errorifexists").text(path)


def packed_rows(df: DataFrame, key: str, items: str, fields: tuple[str, str],
                scale: int = 3) -> DataFrame:
    """(key, 'name:value|name:value') with values as plain decimals."""
    a, b = fields
    pairs = F.transform(F.col(items), lambda e: F.concat(e[a], F.lit(":"), plain_decimal(e[b], scale)))
    return df.select(F.col(key).cast("string").alias("key"), F.array_join(pairs, "|").alias("packed"))


def write_packed_lists(df: DataFrame, path: str, key: str, items: str,
                       fields: tuple[str, str], scale: int = 3) -> None:
    (packed_rows(df, key, items, fields, scale).write.mode("errorifexists")
     .options(**CSV_EXACT).csv(path))


def write_item_feed(feed: DataFrame, path: str, columns: Sequence[str],
                    quote_all: bool = False) -> None:
    """The feed as UTF-8 CSV with a header in a fixed column order.

    Quotes are doubled inside quoted fields, so commas, quotes and line
    breaks survive a round trip; nulls are written as empty fields.
    """
    (feed.select(*columns).write.mode("errorifexists")
     .option("header", "true").options(**CSV_EXACT).option("quoteAll", str(quote_all).lower())
     .option("encoding", "UTF-8").csv(path))


def write_archive(rows: DataFrame, root: str, namespace: str = "reelrank", table: str = "event_archive") -> list[str]:
    """Archive events as headed CSV by their ``day`` (YYYY-MM-DD), in a new folder under ``root``.

    The archive is a catalog table partitioned by day.  The partitions are
    pointed at the new folder once it is complete, so a rerun replaces only
    its days and nothing is deleted.  A day without rows writes nothing.
    Returns the days written.  ``rows`` is read twice: pass a written table.
    """
    days = sorted(r[0] for r in rows.select("day").distinct().collect())
    if not days:
        return days
    spark = rows.sparkSession
    folder = f"{root.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (rows.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day")
     .option("header", "true").options(**CSV_EXACT).csv(folder))
    name = f"{namespace}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("day").schema.fields)
        spark.sql(f"CREATE TABLE {name} ({cols}, day STRING) USING csv "
                  f"OPTIONS (header 'true', escape '\"', multiLine 'true') PARTITIONED BY (day) LOCATION '{root}'")
    stored = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    new = [day for day in days if f"day={day}" not in stored]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(
            f"PARTITION (day='{day}') LOCATION '{folder}/day={day}'" for day in new))
    for day in sorted(set(days) - set(new)):
        spark.sql(f"ALTER TABLE {name} PARTITION (day='{day}') SET LOCATION '{folder}/day={day}'")
    spark.sql(f"REFRESH TABLE {name}")
    return days
