"""Sharding in random order by a two-pass external shuffle.

The first pass scatters records over memory-sized buckets by seeded hashes.
The second shuffles each bucket in memory (Fisher-Yates) and writes it.  The
buckets of a shard, one after the other, hold its records in random order.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from reelrank.llm.common import documents
from reelrank.session import shared_dir

SHARDS = 8
BUCKET_BYTES = 16 << 20
SEED = 3


def choose_shard(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose seeded hash with the key is highest.

    With one more shard, a key either keeps its shard or moves to the new one.
    """
    draws = F.array(*[F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard"))
                      for s in range(shards)])
    return F.array_max(draws)["shard"]


def shuffle_to_shards(docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES,
                      seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Write ``docs`` to ``shards`` folders of Parquet files under ``path`` in random order.

    Returns the written records and their buckets.  Records have all columns of
    ``docs``, then ``_shard``, ``_bucket`` and ``_at``, the place in the bucket.
    Buckets have ``_shard``, ``_bucket`` and ``_first``, the place in the shard
    of their first record; places count from 0 without gaps.  Join the two on
    the columns that are needed, as the texts are large.

    The shard follows from doc_id alone, so rows that repeat an id share a
    shard.  A null text has no bytes, and a text longer than a bucket stays
    whole.  A rerun gives the same order.  A column of ``docs`` with one of the
    new names comes back with "column" before it.
    """
    spark = docs.sparkSession
    docs = docs.toDF(*[f"column{c}" if c.lower() in ("_shard", "_bucket", "_at", "_tie") else c for c in docs.columns])
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(total / bucket_bytes / shards) or 1
    dealt = (docs.withColumn("_shard", choose_shard(F.col("doc_id"), shards, seed))
             .withColumn("_tie", F.xxhash64("doc_id", "text"))
             .withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), "_tie"), F.lit(buckets)).cast("int")))

    def fisher_yates(rows: pa.Table) -> pa.Table:
        """Order the bucket by content, so that a retried task starts alike, then shuffle it."""
        rows = rows.sort_by("_tie")
        place = (rows["_shard"][0].as_py(), rows["_bucket"][0].as_py())
        order = np.random.default_rng((seed, *place)).permutation(rows.num_rows)
        return rows.drop_columns("_tie").take(pa.array(order)).append_column("_at", pa.array(np.arange(rows.num_rows)))

    schema = (StructType([*docs.schema.fields]).add("_shard", IntegerType()).add("_bucket", IntegerType())
              .add("_at", LongType()))
    (dealt.select(*docs.columns, "_shard", "_bucket", "_tie").groupBy("_shard", "_bucket")
     .applyInArrow(fisher_yates, schema).write.partitionBy("_shard").parquet(path))
    written = spark.read.schema(schema).parquet(path)
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (written.groupBy("_shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("_shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    return written, firsts


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document of the table lies in the written shards.

    ``size`` is the UTF-8 length of the text plus one, ``slot`` the place in
    the shard, and ``grown_shard`` the shard with one shard more.
    """
    path = f"{shared_dir(spark)}/reelrank-results/shards-{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    records, buckets = shuffle_to_shards(documents(spark, data_dir).select("doc_id", "text"), path)
    return (records.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                           F.crc32(text.cast("binary")).alias("text_crc32"), "_shard", "_bucket", "_at")
            .join(buckets, ["_shard", "_bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("_shard").alias("shard"),
                    (F.col("_first") + F.col("_at")).alias("slot"),
                    choose_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard")))
