"""Session and shared-folder helpers.

Operators work in whatever session they are handed.  These helpers only cover
two needs: building a local session for tests and tools, and finding the shared
folder (``spark.checkpoint.dir``) where jobs write tables, models and streaming
checkpoints so that a lost executor never loses work.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sitelens") -> SparkSession:
    """A local session with the settings the operators are designed for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming dedupe keeps every review id seen; RocksDB keeps that state off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared folder, creating a private one only for local sessions.

    On a cluster the folder must be shared storage named by the cluster's
    configuration; a machine-local folder would vanish with its executor, so a
    non-local session without the setting is an error.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="sitelens-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/sitelens/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the shared folder that every run of ``job`` over ``source`` shares, so that a run resumes the one before."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/sitelens/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:32]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def is_local_path(uri: str) -> bool:
    return "://" not in uri or uri.startswith("file:")


def makedirs(uri: str) -> None:
    if is_local_path(uri):
        os.makedirs(local_path(uri), exist_ok=True)
