"""Spark session settings and shared working folders.

Jobs that write (label builds, trade loads, CSV exports) put their output
under a folder of their own inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller names a destination.  Nothing here
ever falls back to a machine-local temporary folder: on a cluster every
executor must see the same path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast only when the measured
# side is small), replace-only-what-you-write partitioned output and zstd.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Label stages expand each candle into H values: keep small shuffles spread
    # over the cores instead of coalescing them into one or two tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "candlelake", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their "
            "staging and output; set it on the session or pass explicit locations"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the configured checkpoint folder (for ``checkpoint()``)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/candlelake/{name}-{uuid.uuid4().hex}"
