"""Exact top-k search by inner product with MaxScore.

Vectors are quantised to integers, and each dimension is a term.  Within a
shard, a term can add at most its bound to a score.  Terms are taken from the
largest bound down: the essential ones open the scores, the others are probed
only for vectors that can still reach the k-th best score.  The best of every
shard are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import materialize
from reelrank.sources.tables import load_table

SCALE = 256
TOP = 5
QUERY_EVERY = 50
SHARD_VECTORS = 4096
TERMS_AT_ONCE = 8
PACKED = "part int, width int, ids binary, terms binary"


def _whole(x: Column) -> Column:
    """The number rounded down, as a double; from 2^52 on, doubles have no fraction."""
    return F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["terms"], np.float64).reshape(-1, row["width"])


def max_score(query: np.ndarray, own: int, ids: np.ndarray, terms: np.ndarray, highs: np.ndarray, lows: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``k`` best vectors of a shard; ties go to the smaller id."""
    bounds = np.maximum(query * highs, query * lows)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    alive = np.flatnonzero(ids != own)
    scores, least = np.zeros(len(alive), terms.dtype), None
    for at in range(0, len(order), TERMS_AT_ONCE):
        part = order[at:at + TERMS_AT_ONCE]
        scores = scores + terms[np.ix_(alive, part)] @ query[part]
        if least is None and len(alive) > k:
            # Full scores of the most promising vectors give the first threshold.
            seeds = alive[np.argpartition(-scores, k)[:4 * k]]
            least = np.sort(terms[seeds] @ query)[-k]
        if least is not None:
            able = scores + rest[min(at + TERMS_AT_ONCE, len(order))] >= least
            alive, scores = alive[able], scores[able]
    if scores.dtype == object:
        best = np.array(sorted(range(len(alive)), key=lambda i: (-scores[i], ids[alive[i]]))[:k], np.int64)
    else:
        best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE,
                shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    ``vectors`` has columns vec_id and embedding; components become
    floor(scale * x).  Returns query_id, rank (from 1), vec_id and score, fewer
    than ``k`` rows where there are fewer vectors.  Vectors that are null or
    hold null or non-finite components take no part.  A score beyond 64 bits
    counts as the nearest 64-bit number.  Vectors of unequal length are never compared.  Of rows that repeat an id,
    the smallest vector counts.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fit & (F.size("embedding") > 0))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
              .select("vec_id", F.transform("embedding", lambda x: _whole(x.cast("double") * scale)).alias("terms"),
                      F.size("embedding").alias("width"), is_query.alias("asks")))
    usable = materialize(usable)

    def packed(rows: DataFrame) -> DataFrame:
        parts = math.ceil(rows.count() / shard_vectors) or 1

        def pack(part: pa.Table) -> pa.Table:
            part = part.sort_by("vec_id")
            return pa.table([part["part"][:1], part["width"][:1],
                             pa.array([part["vec_id"].to_numpy().tobytes()]),
                             pa.array([part["terms"].combine_chunks().flatten().to_numpy().tobytes()])],
                            names=["part", "width", "ids", "terms"])

        # Vectors with large components need slower arithmetic, so they have shards of their own.
        shard = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        large = F.exists("terms", lambda x: F.abs(x) * F.sqrt("width") >= 2.0 ** 26)
        dealt = rows.withColumn("part", F.when(large, -1 - shard).otherwise(shard))
        return materialize(dealt.groupBy("width", "part").applyInArrow(pack, PACKED))

    queries = packed(usable.where("asks"))
    blocks = queries.select("width", "part").distinct()
    shards = packed(usable).withColumnRenamed("part", "shard")
    # Each shard meets each block of queries of its width once.
    pairs = (shards.join(blocks, "width").repartition("shard", "part")
             .join(queries.select("width", "part", F.col("ids").alias("query_ids"), F.col("terms").alias("query_terms")),
                   ["width", "part"])
             .select("width", "ids", "terms", "query_ids", "query_terms"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, terms = _unpack(row)
                query_ids, queries_ = _unpack({"ids": row["query_ids"], "terms": row["query_terms"], "width": row["width"]})
                bound = np.abs(terms).max() * np.abs(queries_).max() * row["width"]
                if bound >= 2 ** 52:
                    # Beyond the exact range of doubles: slower whole numbers, of any size if need be.
                    whole = np.int64 if bound < 2 ** 62 else np.vectorize(int, otypes=[object])
                    terms, queries_ = (a.astype(whole) if whole is np.int64 else whole(a) for a in (terms, queries_))
                highs, lows = terms.max(0), terms.min(0)
                found = [(q, *max_score(v, q, ids, terms, highs, lows, k)) for q, v in zip(query_ids, queries_)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(r) for _, r, _ in found])),
                     pa.array(ids[np.concatenate([r for _, r, _ in found])]),
                     pa.array([min(max(int(x), -2 ** 63), 2 ** 63 - 1) for _, _, s in found for x in s], pa.int64())],
                    names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every fiftieth vector id of the embedding table."""
    vectors = load_table(spark, data_dir, "embeddings")
    return top_matches(vectors, F.col("vec_id") % QUERY_EVERY == 0)
