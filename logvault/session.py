"""Session settings the lake's jobs rely on, and where jobs keep working files.

All lake times are UTC, so jobs pin the session time zone. Intermediate tables
(landed copies, checkpoints) go under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def lake_session(app_name: str = "logvault", master: str | None = None, **conf) -> SparkSession:
    """Build (or get) a session configured for the lake's jobs.

    Adaptive execution stays on so that shuffles are coalesced and skewed
    partitions split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make dates and hours derived by Spark SQL follow UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def _setting(spark: SparkSession, name: str, value: int, default: str) -> Iterator[None]:
    before = spark.conf.get(name, default)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_writes(spark: SparkSession, open_files: int):
    """Let tasks keep a file open for each of up to ``open_files`` partitions, instead of sorting their rows by partition first.

    Large sorts spill to disk. Only a task that meets more partitions still sorts the rest of its rows.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", open_files, "0")


def listed_at_once(spark: SparkSession):
    """Let one job list a dataset's directories, a task for each of the first level that has several.

    By default only levels of more than 32 directories are listed by tasks. Where those lie below smaller levels, each
    directory above them takes a job of its own, one after another.
    """
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", 1, "32")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session. Only a local-mode session without one gets a
    fresh folder of its own, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="logvault-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's working files under the checkpoint root."""
    return f"{checkpoint_root(spark)}/logvault-work/{name}-{uuid.uuid4().hex[:12]}"
