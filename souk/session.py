"""Session settings the jobs rely on: checkpoint and warehouse folders, and a local builder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    It comes from the session (``spark.checkpoint.dir`` or the context's folder).
    Only a local-mode session with neither gets a fresh temporary folder; a
    cluster session without a shared folder is an error, since executors could
    not read each other's local disks.
    """
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not str(master).startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="souk-checkpoint-")
    if sc is not None:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return configured


def bound_arrow_batches(spark: SparkSession, limit: str = "4m") -> None:
    """From now on the session hands rows to Python functions in batches of at most `limit` bytes, or one row if that is larger.

    Each running task holds its batch several times: in the JVM, on the way, and in Python as objects. The results don't
    depend on it. A limit that the session already has stays.
    """
    if spark.conf.get(ARROW_BATCH, "1") == "1":
        spark.conf.set(ARROW_BATCH, limit)


def warehouse_root(spark: SparkSession, source: str) -> str:
    """Where the written layers of one source folder live.

    ``souk.warehouse.dir`` wins when set; otherwise a folder named after the
    source, next to the session's checkpoint folder (shared by the cluster).
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    explicit = spark.conf.get("souk.warehouse.dir", None)
    if explicit:
        return f"{explicit.rstrip('/')}/{digest}"
    base = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    return f"{base.rstrip('/')}/souk-warehouse/{digest}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "souk") -> SparkSession:
    """A local session configured like the tests and the timing runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
