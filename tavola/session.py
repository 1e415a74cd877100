"""Spark session and work-folder helpers."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tavola",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution is on so that join strategies, shuffle partition
    counts and skewed partitions are re-planned from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, quarantines and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tavola-work-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for tables that later applications find again.

    Spark gives every application a folder of its own inside ``spark.checkpoint.dir``; this is the
    folder around it.
    """
    return work_dir(spark).rsplit("/", 1)[0]


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
