"""Session-level helpers: shared work folders, table paths and scan spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from the session (``spark.checkpoint.dir``, or a directory already set
    on the SparkContext). On a cluster it must be set: work tables must live
    on storage every executor can reach, never on a machine-local folder. In
    local mode an unset value is replaced by a fresh temporary folder.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage "
                "(HDFS, S3, ...) before running jobs that write work tables"
            )
        # Local mode: every task runs on this machine, so a folder of its own
        # is shared by construction.
        value = tempfile.mkdtemp(prefix="lexitally-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/lexitally/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, table: str) -> str:
    """Location of a table stored as ``<base_dir>/<table>.parquet``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


INPUT_PARTITIONS_KEY = "spark.lexitally.inputPartitions"


def spread(df: DataFrame, key: str | None = None, partitions: int | None = None) -> DataFrame:
    """Redistribute ``df`` before work that is heavy for each row, if asked to.

    A parquet file with one row group is read by one task, so tokenizing it runs on
    one core. Set ``spark.lexitally.inputPartitions`` (or ``partitions``) to deal such
    inputs out to that many tasks. Unset, rows stay where they are read, which is
    right for inputs of many files or row groups. With ``key`` (a unique id) rows are
    hash-partitioned on it, which is deterministic on retry.
    """
    n = partitions or int(df.sparkSession.conf.get(INPUT_PARTITIONS_KEY, "0"))
    if not n:
        return df
    return df.repartition(n, key) if key else df.repartition(n)


# Settings the queries are designed for on a large cluster: adaptive execution
# (coalescing small shuffle partitions, splitting skewed join partitions, and
# converting joins to broadcasts only when measured sizes allow it), RocksDB
# for streaming state that outgrows executor memory, and UTC session time.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_SETTINGS` to a session builder; ``shuffle_partitions``
    should be about the input size divided by 256 MB (AQE coalesces the rest)."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
