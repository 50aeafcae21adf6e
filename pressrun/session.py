"""Session construction and the shared working folder.

Jobs that write (raw zone, warehouse loads, streaming checkpoints) put their
files under the folder named by ``spark.checkpoint.dir``: on a cluster this is
the shared, fault-tolerant location every executor can reach, so a lost
executor never takes written data with it.  Each run takes a fresh sub-folder,
so runs never overwrite or delete each other's files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every pressrun session wants: UTC for all timestamp arithmetic,
# adaptive execution for runtime re-planning (coalescing, skew splits,
# broadcast of sides measured small at runtime), streaming state kept in
# RocksDB (on local disk, checkpointed) rather than on the JVM heap, and no
# web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pressrun",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (a laptop or a
    test), a fresh temporary folder is created and registered as the
    checkpoint directory.  On a cluster an absent setting is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) before running jobs that write")
        base = tempfile.mkdtemp(prefix="pressrun-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/pressrun/{purpose}-{uuid.uuid4().hex[:12]}"


def few_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A DataFrame of a few rows known to the caller, such as a record about a run.

    The rows are part of the plan, so that reading them needs neither a job nor
    Python workers.
    """
    def column(k: int) -> pa.Array:
        values = [row[k] for row in rows]
        if any(isinstance(v, dict) for v in values):
            return pa.array([v if v is None else list(v.items()) for v in values], pa.map_(pa.string(), pa.int64()))
        return pa.array(values)

    return spark.createDataFrame(pa.table({name: column(k) for k, name in enumerate(schema.names)}), schema)


def sized_settings(input_bytes: int, total_cores: int, shuffle_fraction: float = 0.3,
                   target_partition_bytes: int = 256 * 1024 * 1024,
                   broadcast_limit: str = "64m") -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of feed on a cluster.

    * Scan splits of ``target_partition_bytes`` keep each task's input and its
      sort buffers well inside executor memory.
    * The shuffle partition count is the expected shuffle volume (the columns
      that survive pruning, ``shuffle_fraction`` of the input) divided by the
      target size and at least two waves of cores; adaptive execution then coalesces small
      partitions and splits skewed ones at runtime.
    * A join side is broadcast only when its measured size is below
      ``broadcast_limit``; larger sides use a sort-merge join.
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = -(-shuffle_bytes // target_partition_bytes)
    partitions = max(2 * total_cores, partitions)
    target = f"{target_partition_bytes // (1024 * 1024)}m"
    return {
        "spark.sql.files.maxPartitionBytes": target,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * target_partition_bytes // (1024 * 1024)}m",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_limit,
    }
