"""Spark session and scratch locations.

Checkpoints, stream state and intermediate tables live under the folder that
``spark.checkpoint.dir`` names, which on a cluster is shared storage.  A local
run that has not set it gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "matchlake", **conf) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans shuffles at run time (partition coalescing and
    skew-join splitting), and the session time zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streaming state (seen numbers, per-id trackers) kept off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    defaults.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new temporary one for local runs that set none.

    On a cluster every executor would write a temporary folder to its own disk,
    so there the setting is required.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="matchlake-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint folder for one run of one job; Spark makes the folder as it writes."""
    return os.path.join(ensure_checkpoint_dir(spark), "matchlake", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written_table(df, purpose: str):
    """df written as Parquet to a new folder under the checkpoint folder, and read back.

    For steps that repeat: a checkpoint keeps what Spark has inferred about its columns, which
    grows with every step computed from the last one, while a table starts afresh.
    """
    path = os.path.join(scratch_dir(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df):
    """Materialise df in the checkpoint folder and cut its lineage.

    Used where a result feeds several later steps, so the expensive work
    behind it (parsing JSON, for one) runs once, and where iterative jobs
    would otherwise grow an ever longer plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
