"""Spark session helpers and per-run working folders.

Jobs that persist tables (quarantines, stored ratings, models) write under
the shared folder the cluster names in ``spark.checkpoint.dir``.  The value is
read from the running session; a folder is only created here when the
session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a local session gets from :func:`local_session`.
LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "reelrank", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a local session with the settings the library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's checkpoint directory or ``spark.checkpoint.dir``.  Only
    a local-mode session without either gets a fresh temporary folder, which is
    then also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "checkpoints and written tables")
    folder = tempfile.mkdtemp(prefix="reelrank-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` under the shared root.

    Returned as a URI Spark can read and write.  On a local file system the
    folder is created eagerly so Python helpers can use it too.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/reelrank-runs/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:") or "://" not in path:
        os.makedirs(_strip_scheme(path), exist_ok=True)
    return path
