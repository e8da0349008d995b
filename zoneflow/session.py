"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC session time (simulation seconds are read as UTC
# instants), adaptive execution for runtime re-planning and skew splitting, and the RocksDB
# state store with changelog checkpoints, which keeps window and join state off the JVM
# heap and commits only the changes of each micro-batch.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_settings(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Sizing for a cluster run: about three shuffle partitions per core (and at least one
    per 256 MB of input, so a partition fits in executor memory), 256 MB scan splits, and
    skew splitting for partitions five times the median, and RocksDB state memory bounded
    per executor.  The shuffle partition count also fixes the state partitions of a new
    streaming checkpoint, so choose it before the first run.
    """
    parts = 3 * total_cores
    if input_bytes:
        parts = max(parts, -(-input_bytes // (256 << 20)))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    }


def build_session(master: str | None = None, app_name: str = "zoneflow", **extra) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; window bounds are rendered and parsed as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    In local mode, where the setting may be unset, one local folder per application is
    created and registered as the checkpoint folder.  On a cluster the setting must be present.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        context = spark.sparkContext
        if not (context.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = _LOCAL_DIRS.setdefault(context.applicationId, tempfile.mkdtemp(prefix="zoneflow-"))
        context.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
