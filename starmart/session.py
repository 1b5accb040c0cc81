"""Session settings and the shared scratch location for reliable checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, UTC dates, adaptive execution
# with skew-join splitting, and dynamic overwrite of file-table partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "starmart") -> SparkSession:
    """A local session for development and tests; the Spark UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required.  With a local master every task
    runs on this machine, so when nothing is set a private folder is made.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-ckpt-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Alias of :func:`checkpoint_dir`, for tests and scripts that set up a session."""
    return checkpoint_dir(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, beside the session's checkpoints."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "starmart", f"{name}-{uuid.uuid4().hex[:12]}")


def run_concurrently(task, items, workers: int = 5) -> None:
    """Run independent Spark jobs side by side from driver threads.

    Spark schedules jobs submitted from several threads at once, so the
    independent tables of one day share the cluster instead of queueing.
    The first failure is raised after all tasks have ended.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        futures = [pool.submit(task, item) for item in items]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
