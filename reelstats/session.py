"""Session helpers: building a session for command-line use and locating shared folders.

Library jobs never change session settings.  Folders that jobs write to, and
reliable checkpoints that cut long lineages, live under the checkpoint folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


# Session settings for command-line runs.  Adaptive execution re-plans joins
# from measured sizes, splits skewed join partitions and coalesces small
# shuffle partitions toward the advisory size, so a generous initial partition
# count suits both small and very large inputs.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelstats") -> SparkSession:
    """A new session with :data:`SESSION_DEFAULTS`; a session already running is returned as is."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Taken from the running context or from ``spark.checkpoint.dir``.  A local
    session with neither gets a new private folder; a cluster session with
    neither is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(
        CHECKPOINT_SETTING, None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-"))
    else:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder shared by the cluster before running jobs"
        )
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of job ``name`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark).rstrip('/')}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
