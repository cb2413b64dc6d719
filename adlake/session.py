"""Spark session settings and the shared work folder.

``build_session`` is a convenience for local runs and tests; on a cluster use
the session you already have and call ``recommended_settings`` when building
it.  Jobs that write (imports, snapshots, published tables, streaming sinks and
checkpoints) place their output under ``work_dir``: a fresh folder inside the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def recommended_settings(shuffle_partitions: int) -> dict[str, str]:
    """Settings the engine's plans are designed for.

    Adaptive execution re-plans joins from measured sizes (broadcasting only a
    side measured below the threshold), coalesces small shuffle partitions and
    splits skewed ones, which matters because one campaign can own a large share
    of all rows.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Shuffle partitions of about 128 MB after coalescing; scans split at 256 MB.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
        "spark.sql.autoBroadcastJoinThreshold": "32MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.compression.codec": "snappy",
        # Split small inputs across all cores; large inputs still split at maxPartitionBytes.
        "spark.sql.files.openCostInBytes": str(1 << 20),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (one row per entity for the latest-state stream) grows with
        # the account; RocksDB keeps it off the JVM heap and checkpoints incrementally.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str = "local[8]", app_name: str = "adlake",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**recommended_settings(shuffle_partitions), "spark.ui.enabled": "false",
                "spark.driver.memory": "8g", **(extra or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a local folder is chosen and
    registered; on a cluster an unset value is an error, because a machine-local
    folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="adlake-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run's output inside the shared folder."""
    return os.path.join(shared_dir(spark), "adlake", f"{purpose}-{uuid.uuid4().hex}")


def _filesystem_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage Spark writes to."""
    fs, target = _filesystem_path(spark, path)
    return bool(fs.exists(target))


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this run has just written (for example an empty result table).

    Goes through Hadoop's FileSystem so it works on any storage Spark writes to.
    Only ever call it on a path the same run created.
    """
    fs, target = _filesystem_path(spark, path)
    fs.delete(target, True)
