"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # overwrite only the partitions a write touches (per-year fact upserts)
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # streaming state (one row per cell or area-month) lives in RocksDB, off-heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "monthwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode makes bad casts and overflows fail loudly; every division in the
    library is a ``try_divide`` so zero denominators give NULL, not errors.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or streaming state put them below this
    folder so that every executor sees them and lost executors can be replaced.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # a single-machine session without a setting: its own temporary folder
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="monthwise-"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder (for one run's output)."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set.

    Meant for local runs and tests; on a cluster the setting is always present.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = spark.sparkContext.getCheckpointDir()
    return current
