"""Session settings the jobs rely on, and the shared folder they write intermediate tables to."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# All stored times are UTC instants; text times in the feed and the lake are UTC wall-clock times.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A feed object that repeats a key keeps its last value instead of failing the whole job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Generated code above HotSpot's 8000-byte JIT limit would run interpreted; such stages fall back to
    # per-operator code instead (the wide JSON projections of the feed jobs exceed it).
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Runtime re-planning: coalesces small shuffle partitions and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lake and archive have a folder per poll: a task lists many of them, not one each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Their day folders are listed side by side in one job, not one after the other with a job for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job assumes and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so written intermediate tables and
    checkpoints survive the loss of an executor.  Only a local session without the setting gets a fresh
    folder of its own.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="roadpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    """Create a local folder; remote stores create folders on write."""
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
