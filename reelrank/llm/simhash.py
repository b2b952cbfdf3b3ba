"""SimHash near-duplicate detection by meet-in-the-middle ball hashing.

Two fingerprints at most two bits apart have a value within one bit of each in
common.  Every distinct fingerprint is therefore sent to itself and to its 64
one-bit neighbours, and fingerprints that meet there are linked.  All that
meet at one value lie within two bits of each other, so linking each to the
smallest of them loses no connection and makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.common import documents, keeps_columns, materialize, slices, spread
from reelrank.llm.components import components

SHINGLE_WORDS = 3
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """Majority bits of the hashes of all word shingles; zero for a text without words.

    A-Z count as a-z.  A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxh64_intdigest(b" ".join(r), seed) for r in rows], ">u8")
    # Sum in blocks, so that a very long text doesn't unfold to 64 bytes a shingle at once.
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``text_hash`` and the 64-bit fingerprint ``mark`` (as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            marks = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                     for t in part["text"].combine_chunks().cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), part["text_hash"].combine_chunks(),
                 pa.array(np.array(marks, np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "mark"])

    return (spread(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"))
            .mapInArrow(run, "doc_id long, text_hash long, mark long"))


def near_links(marks: DataFrame) -> DataFrame:
    """Links (u, v) that connect all ``mark`` values at most two bits apart.

    What arrives at a value is known from the bit that was flipped, so a group
    is kept as one 64-bit mask, which also merges repeats.
    """
    flips = F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")
    flipped = F.when(F.col("bit") >= 0, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).otherwise(0)
    # A few megabytes of fingerprints unfold 65 times: spread them first.
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = (marks.distinct().repartition(tasks, F.hash("mark")).select("mark", flips)
            .select(flipped.alias("flip"), F.col("mark").bitwiseXOR(flipped).alias("value")))
    met = (sent.groupBy("value").agg(F.bit_or("flip").alias("flips"), F.max((F.col("flip") == 0).cast("int")).alias("own"))
           .where(F.bit_count("flips") + F.col("own") > 1))
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.expr("flips").bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), b)) != 0)
    others = F.transform(bits, lambda b: F.expr("value").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)))
    members = F.when(F.col("own") == 1, F.concat(others, F.array("value"))).otherwise(others)
    return (met.select(members.alias("members")).select(F.array_min("members").alias("v"), F.explode("members").alias("u"))
            .where((F.col("u") != F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= 2)).distinct())


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked at two or fewer differing bits.

    Returns one row per input row: doc_id, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest doc_id reachable over links, ``kept``, true
    for the one document that stands for its group, and ``text_hash``, which
    tells apart rows that repeat an id.  Texts without words (null ones too)
    share fingerprint zero and are linked like others.  Other columns of
    ``docs`` are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    firsts = marked.groupBy("mark").agg(F.min(row).alias("candidate"))
    roots = components(near_links(marked.select("mark")))
    rooted = (firsts.join(roots.select(F.col("u").alias("mark"), F.col("v").alias("root")), "mark", "left")
              .withColumn("root", F.coalesce("root", "mark")))
    groups = rooted.groupBy("root").agg(F.min("candidate").alias("first"))
    named = rooted.join(groups, "root").select("mark", "first")
    return (marked.join(named, "mark")
            .select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"), row.eqNullSafe(F.col("first")).alias("kept"), "text_hash"))


@keeps_columns
def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were.

    The smallest doc_id stays.  A row stored twice, text included, stays twice.
    """
    kept = near_groups(docs, shingle_words).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(kept.distinct(), docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")),
                     "left_semi")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the document table."""
    return near_groups(documents(spark, data_dir))
