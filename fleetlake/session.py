"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the plans in this library: adaptive execution
# re-plans joins from real shuffle sizes, coalesces small partitions and
# splits skewed join partitions (one customer, product or vehicle can carry a
# large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


MIB = 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int, shuffle_partition_bytes: int = 256 * MIB,
               scan_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Partition sizing for a job that reads about ``input_bytes`` on ``total_cores`` cores.

    Scan splits and shuffle partitions are sized so one task's slice stays a
    few hundred MiB (it fits in executor memory and spills gracefully), with
    at least two tasks per core; adaptive execution then coalesces small
    partitions and splits skewed ones from real sizes.  Large streaming state
    checkpoints only its changes (RocksDB changelog checkpointing).
    """
    partitions = max(2 * total_cores, -(-input_bytes // shuffle_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(shuffle_partition_bytes),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(app_name: str = "fleetlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage, so job outputs and
    lineage cuts written below it survive the loss of any executor.  Only
    when it is unset in a local session is a private folder created and
    registered as the checkpoint directory; on a cluster that is an error.  Either way the folder is also
    the target of ``DataFrame.checkpoint()`` afterwards.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="fleetlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, empty folder below :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/fleetlake/{label}-{uuid.uuid4().hex[:12]}"
