"""Consecutive numbering in a global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir


def number_in_order(df: DataFrame, order: Sequence[str], start: int, name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending ``order`` (unique keys).

    Rows are range-partitioned on the order key, so partition ids follow the
    order; each partition is numbered by its own window and shifted by the
    rows of all earlier partitions.  The per-partition counts are one row per
    partition, which bounds the broadcast.  The range assignment is
    checkpointed once so that both uses see the same partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_part").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.lit(start) + F.col("_off") + F.row_number().over(inner)).cast("bigint"))
            .drop("_part", "_off"))
