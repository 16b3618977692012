"""Spark session defaults and the shared work folder.

Jobs that write tables (sinks, streaming checkpoints, upsert targets) place
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; a local session that
lacks it gets a fresh private folder so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app_name: str = "gridwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings every job here relies on.

    UTC session time (all telemetry times are UTC), adaptive execution with
    skew-join splitting and partition coalescing, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All parsing and formatting here assumes a UTC session clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this library writes.

    Read from ``spark.checkpoint.dir``. A local-mode session without the
    setting gets a private folder, created once per session; any other
    session without it is a configuration error, because a machine-local
    folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="gridwatch-")
        sc.setCheckpointDir(path)
        _LOCAL_FALLBACK[key] = path
    return _LOCAL_FALLBACK[key]


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one job run."""
    return os.path.join(shared_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes under the shared root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None, idle_batches: bool = True):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``.

    A streaming query copies the session settings when it starts, and a
    stateful one keeps its state partition count for its whole life, so
    starting it inside this block fixes that count without changing the
    session for anything else. ``None`` leaves the setting alone.
    ``idle_batches=False`` also turns off the extra micro-batch Spark runs
    when only the watermark moved; an update-mode query drained once
    (available-now) emits nothing in it, while append-mode queries need it
    to emit their last closed windows.
    """
    settings = {}
    if n is not None:
        settings["spark.sql.shuffle.partitions"] = str(n)
    if not idle_batches:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


#: Stored bytes of telemetry that one task sums up; their windows take a few hundred MB of its memory.
BYTES_PER_TASK = 8 << 20


@contextmanager
def small_splits(spark: SparkSession):
    """Read stored files in splits of at most ``BYTES_PER_TASK`` within the block, also in streams that start in it."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BYTES_PER_TASK))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def state_partitions(spark: SparkSession) -> int:
    """A state partition count matched to the cluster: twice its task slots."""
    return 2 * spark.sparkContext.defaultParallelism
