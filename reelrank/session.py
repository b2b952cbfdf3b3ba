"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day arithmetic, adaptive execution with
# skew handling (hot items and heavy users), and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A JSON object that repeats a key is still valid.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

STORE_CONF = "reelrank.store.dir"


def build_session(master: str | None = None, app_name: str = "reelrank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a
    machine-local temporary folder: on a cluster that would lose data when
    an executor goes away.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ck = spark.sparkContext.getCheckpointDir()
    if ck:
        return ck.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and ALS checkpoints have a home."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def store_dir(spark: SparkSession) -> str:
    """Root folder of published tables and exports.

    ``reelrank.store.dir`` wins; otherwise a ``reelrank-store`` folder inside
    the shared folder.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return shared_dir(spark) + "/reelrank-store"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the store root for one run's outputs."""
    return f"{store_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
