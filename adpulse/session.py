"""Session settings and the shared working folder.

Jobs that write tables (report tables, cleaned interactions, stream
checkpoints) keep them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
folder of its own, which is what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

APP_SUBDIR = "adpulse"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "adpulse") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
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
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    (a local session) a fresh folder is made and registered, so that
    ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="adpulse-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for this library's tables."""
    return "/".join([checkpoint_root(spark), APP_SUBDIR, *parts])


def source_tag(base: str) -> str:
    """A folder name tied to a source folder.

    Default output folders of jobs that read ``base`` live under this name, so
    two sources never share a report table, a log or a stream checkpoint.
    """
    name = base.rstrip("/").rsplit("/", 1)[-1]
    return f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, base.rstrip('/')).hex[:10]}"


def source_path(spark: SparkSession, base: str, *parts: str) -> str:
    """Default output path of a job reading the tables under ``base``."""
    return work_path(spark, source_tag(base), *parts)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for one run's staging data."""
    return work_path(spark, "staging", *parts, uuid.uuid4().hex)


def local_dir(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None
