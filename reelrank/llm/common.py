"""Shared pieces: the document table, Arrow batches of bounded size, skew-safe ranks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.plans.common import materialize, spread
from reelrank.sources.tables import load_table

__all__ = ["documents", "keeps_columns", "materialize", "number_within", "slices", "split_words", "spread", "squeezed"]

# The white space that separates words: space and the controls 9 to 13.
SPACE = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 8 << 20


# The columns that operators read.
READ_COLUMNS = ("doc_id", "text", "lang", "source")


def keeps_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a step on documents name its own columns freely.

    All columns but those it reads have other names while it runs, so none of
    them can be taken for one of its own, whatever they are called.
    """
    @wraps(stage)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names = [c if c in READ_COLUMNS else f"column {i}" for i, c in enumerate(docs.columns)]
        return stage(docs.toDF(*names), *args, **options).toDF(*docs.columns)

    return run


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def squeezed(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes a piece.

    Rows stay whole: a longer value forms a piece of its own.  This bounds the
    working memory of vectorised text steps whatever the row lengths are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield pa.Table.from_batches([batch.slice(lo, hi - lo)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words: (words per text, code of each word, distinct words).

    Null texts have no words.  Equal words share one code, so later steps work
    once per distinct word and fan out with array operations.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # edges of a text give empty parts
    before = np.concatenate([[0], np.cumsum(real)])
    encoded = words.filter(pa.array(real)).dictionary_encode()
    return np.diff(before[offsets]), encoded.indices.to_numpy(), encoded.dictionary


def number_within(df: DataFrame, keys: Sequence[str], ties: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each key group 0, 1, ... without one task per group.

    Rows are hashed on ``ties`` into about sqrt(n) cells, n being all rows.
    The cells of a group are numbered by their own windows and shifted by the
    rows of the cells before them, so neither a window over rows nor one over
    cells holds more than about sqrt(n) rows.  Keys must not be null.  ``df``
    is read several times: pass a written table.
    """
    keys = list(keys)
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*ties), F.lit(math.isqrt(df.count()) + 1)))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (dealt.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
             .select(*keys, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys, "_cell").orderBy(*ties)
    return (dealt.join(cells, [*keys, "_cell"])
            .withColumn(name, F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_cell", "_before"))
