"""Session helpers: a tuned local session and the shared work folder.

Jobs that cut lineage, save models or write standing tables need a folder
that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local-mode session without that setting gets a fresh temporary
folder, so tests and laptop runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Streaming state on local disk instead of the executor's heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(app_name: str = "logward", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.sql.variant.allowDuplicateKeys", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide work folder, from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new
    temporary folder is created and registered as the checkpoint folder.
    On a cluster the setting is required, since a machine-local folder
    would not be visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs "
                "that checkpoint or write standing tables")
        path = tempfile.mkdtemp(prefix="logward-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def cluster_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of stored messages.

    Scan splits and shuffle partitions are sized to ``partition_bytes``
    (the parsed and de-duplicated rows are about the size of the input, so
    the same count fits both); adaptive execution then merges partitions
    that come out small and splits skewed join partitions (a hot client or
    URL). Broadcasts stay at Spark's size threshold; the jobs broadcast
    their lookup tables only after counting them.
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    }


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def standing_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The path of a job's output table, the same in every run over these tables.

    A job that overwrites it leaves one copy of its rows, however often it runs.
    """
    return os.path.join(shared_dir(spark), f"{name}-{zlib.crc32(tables_dir.rstrip('/').encode()):08x}")
