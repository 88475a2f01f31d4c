"""Session helpers: table loading and a shared work folder for durable writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Start (or reuse) a session with adaptive execution on and the web UI off.

    State of streaming aggregations is kept in RocksDB on local disk with
    changelog checkpointing, so it is not bounded by executor memory and each micro-batch uploads only its changes. A stream's checkpoint
    keeps the state store it was started with, so restart an existing stream
    with the same setting.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one layer table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for job outputs that must outlive a task.

    This is the cluster's ``spark.checkpoint.dir``. Where the session names none,
    a local session registers a folder under the SQL warehouse as the checkpoint
    folder; a cluster session fails, since its machines may share no such folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    spark.sparkContext.setCheckpointDir(os.path.join(warehouse, "_ledgerflow_checkpoints"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module) -> None:
    """Send ``module``'s functions to Python workers by value rather than by name.

    Functions run by ``mapInArrow`` are then usable on executors where the package is not installed.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
