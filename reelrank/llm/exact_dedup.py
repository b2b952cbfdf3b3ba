"""Exact duplicate removal through an extendible-hash index on shared files.

Documents hash to 64-bit keys.  A directory maps the leading bits of a key to
a bucket; it doubles until no bucket holds more than its capacity, or to its
full depth, beyond which a bucket simply grows.  The index has one chain entry
per distinct text: within a bucket, texts that collide on their key are told
apart by their bytes.  Copies are merged before the shuffle, so a text that
fills a third of the corpus costs each task one row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import documents, keeps_columns, materialize, squeezed
from reelrank.session import shared_dir

MAX_DEPTH = 12
BUCKET_KEYS = 200_000

# Reference SQL for the decisions.
EXACT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(COALESCE(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents)
SELECT doc_id, MIN(doc_id) OVER w AS keep_id, COUNT(*) OVER w AS group_size,
       doc_id = MIN(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""


def split_directory(cells: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The directory for the given keys per cell (leading ``max_depth`` bits).

    It starts with one bucket and doubles while a bucket is overfull.  An entry
    holds its bucket's first cell as the bucket's name.  The list has 2^depth
    entries, at most 2^max_depth whatever the corpus size.
    """
    depth, buckets = 0, [(0, 0)]  # (local depth, leading bits)
    done: list[tuple[int, int]] = []
    load = lambda d, p: sum(cells.get(c, 0) for c in range(p << (max_depth - d), (p + 1) << (max_depth - d)))
    while buckets:
        overfull = []
        for d, prefix in buckets:
            if d < max_depth and load(d, prefix) > capacity:
                overfull += [(d + 1, prefix * 2), (d + 1, prefix * 2 + 1)]
                depth = max(depth, d + 1)
            else:
                done.append((d, prefix))
        buckets = overfull
    directory = [0] * (1 << depth)
    for d, prefix in done:
        for entry in range(prefix << (depth - d), (prefix + 1) << (depth - d)):
            directory[entry] = prefix << (max_depth - d)
    return directory


def _leading(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after squeezing white space; null counts as
    empty.  The smallest id of each group stays.  Rows that repeat an id and
    its text are one document stored twice: both count and both are marked
    kept.  A null id is never the smallest unless the group has no other.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), squeezed(F.col(text_col)).alias("norm"))
    texts = texts.withColumn("key", F.xxhash64("norm"))
    entries = materialize(texts.select("doc_id", "key", F.sha2("norm", 256).alias("text_sha256")))

    # At most 2^MAX_DEPTH counts reach the driver.
    cells = {r[0]: r[1] for r in entries.select("key").distinct()
             .groupBy(_leading(F.col("key"), MAX_DEPTH)).count().collect()}
    directory = split_directory(cells, bucket_keys)
    depth = len(directory).bit_length() - 1
    table = F.array(*[F.lit(b) for b in directory])
    bucket = lambda: F.get(table, _leading(F.col("key"), depth)).alias("bucket")

    chains = (texts.groupBy("key", "norm").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(bucket(), "key", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size"))
    path = f"{shared_dir(spark)}/reelrank-results/copy-index-{uuid.uuid4().hex}"
    (chains.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(path))
    index = spark.read.schema("key long, text_sha256 string, keep_id " + dict(texts.dtypes)["doc_id"]
                              + ", group_size long, bucket int").parquet(path)
    return (entries.withColumn("bucket", bucket()).join(index, ["bucket", "key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


@keeps_columns
def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns as they were."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    kept = materialize(kept.distinct())
    marked = docs.withColumn("_sha", F.sha2(squeezed(F.col("text")), 256))
    joined = marked.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k._id"))
                                    & (F.col("d._sha") == F.col("k._sha")), "left_semi")
    # Only rows that repeat both id and text are left to merge.
    return joined.dropDuplicates(["doc_id", "_sha"]).select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text of the document table."""
    return find_copies(documents(spark, data_dir))
