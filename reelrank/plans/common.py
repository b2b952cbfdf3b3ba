"""Shared pieces of the jobs: materialising results and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from reelrank.session import run_dir, shared_dir, store_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    This cuts the lineage: publishing steps and the returned result read the
    same files, and a lost executor does not force the whole job to be
    recomputed.  Parquet keeps the result columnar and gives the optimizer
    its real size.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/reelrank-results/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def outputs(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's file outputs."""
    return run_dir(spark, name)


def store(spark: SparkSession) -> str:
    """Root of the published tables."""
    return store_dir(spark)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a thinly split input over the cluster before CPU-heavy steps.

    A small table stored in few row groups scans as one or two tasks; parsing
    JSON or HTML then runs on one or two cores.  Large inputs already arrive
    in many splits and are left as they are (no extra shuffle).

    Rows are hashed on their position in the scan: the spread is even even
    when many rows are identical copies, needs no sort (as round-robin does),
    and sends each row to the same place when a scan task is re-run.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, F.monotonically_increasing_id())
    return df
