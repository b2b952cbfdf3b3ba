"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast.  A catalog-sized dimension
# (items with their facet values) stays far below it.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest side in bytes of text, numbers counting as their digits.
BROADCAST_BYTE_LIMIT = 256 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it is small in both rows and bytes.

    Both are summed over all tasks, which moves no rows.  Above a bound the
    frame is returned unmarked, so Spark plans a shuffle join and adaptive
    execution splits skewed keys.
    """
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)).cast("long") for c in df.columns),
                F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
