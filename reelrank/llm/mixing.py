"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times.  The
expected copies are summed along the source, one random offset is added, and
a document is emitted once for each whole number that its step crosses.  The
documents stand in order of size, which keeps the words taken within about one
document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import SPACE, documents, keeps_columns, materialize, number_within

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
SEED = 20


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   cap: float = MAX_COPIES) -> DataFrame:
    """Words wanted of each source: ``src`` (a struct), ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` times all words.  No target exceeds ``cap`` times its
    source; the excess goes to the others by weight.  That is a common level
    per unit of weight, found as the largest level over all ways to cap the
    sources that fill first.  The windows hold one row per source.
    """
    totals = sizes.groupBy("src").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("src")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    whole = Window.partitionBy()
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), "src")
    open_ = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = fills.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(whole) * share
    level = (wanted - F.coalesce(F.sum("source_size").over(full), F.lit(0)) * cap) / F.sum("weight").over(open_)
    return (totals.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("src", "source_size",
                    F.least(F.col("source_size") * F.lit(float(cap)), F.col("level") * F.col("weight")).alias("target")))


def sample_copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                  cap: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: doc_id, source, ``size`` (words; null text: 0),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words).  A null
    source is a source of its own.  Reruns give the same copies.  Other columns
    of ``docs`` are ignored.
    """
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), SPACE), lambda w: w != ""))
    src = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    sizes = materialize(docs.select("doc_id", src.alias("src"), words.cast("long").alias("size")))
    targets = source_targets(sizes, weights, share, cap)

    # Place of a document in its source by size: rows of smaller sizes, plus its place among equals.
    smaller = Window.partitionBy("src").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    steps = (sizes.groupBy("src", "size").agg(F.count(F.lit(1)).alias("rows"))
             .select("src", "size", F.coalesce(F.sum("rows").over(smaller), F.lit(0)).alias("smaller")))
    # The offset is a multiple of 1/2048, so that sums with whole rates stay exact.
    offset = (F.pmod(F.xxhash64(F.lit(seed), "src"), F.lit(1024)) + 0.5) / 1024
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    levels = (steps.join(targets, "src")
              .select("src", "size", "smaller", "source_size", "target", rate.alias("rate"), offset.alias("offset")))
    placed = number_within(sizes, ["src", "size"], ["doc_id"], "place").join(levels, ["src", "size"])
    at = F.col("smaller") + F.col("place")
    copies = F.floor((at + 1) * F.col("rate") + F.col("offset")) - F.floor(at * F.col("rate") + F.col("offset"))
    return placed.select("doc_id", F.when(~F.col("src.none"), F.col("src.name")).alias("source"), "size", "source_size", "target",
                         copies.alias("copies"), (copies * F.col("size")).alias("taken"))


@keeps_columns
def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they were.

    Rows that repeat an id take the copies of one of them.
    """
    copies = (sample_copies(docs, **options).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the document table: words wanted and taken per document."""
    return sample_copies(documents(spark, data_dir))
