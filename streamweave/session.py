"""Session settings the jobs rely on, and the shared work folder for state and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Streaming state on RocksDB: join and dedupe state can exceed the heap.
DISK_STATE = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves its changes, not whole files of state.
    f"{ROCKSDB}.changelogCheckpointing.enabled": "true",
    # Each store has two write buffers of this size at most. Under a common bound, idle stores
    # keep the memory, and the others write ever smaller files and wait until these are merged.
    f"{ROCKSDB}.boundedMemoryUsage": "false",
    f"{ROCKSDB}.writeBufferSizeMB": "16",
    f"{ROCKSDB}.maxWriteBufferNumber": "2",
    # Counting rows would look up every key before it is written.
    f"{ROCKSDB}.trackTotalNumberOfRows": "false",
    # One store for both sides of a join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Settings every job assumes. Zone-less times in the feed are read as UTC, days and
# months are UTC, and adaptive execution re-plans shuffles and splits skewed joins.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    **DISK_STATE,
}


def build_session(master: str | None = None, app_name: str = "streamweave", **conf: str) -> SparkSession:
    """Create or fetch a session with the job settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: feed times carry no zone and are defined as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams on disk, unless the session names a store: by default it fills the heap."""
    if spark.conf.get(STATE_STORE, DISK_STATE[STATE_STORE]) != DISK_STATE[STATE_STORE]:
        return
    for key, value in DISK_STATE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 4 MB at a time, unless the session names a size.

    By default 10,000 rows go at once, however long they are, and both an executor and its
    Python workers hold on to the memory that this takes.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, from `spark.checkpoint.dir`.

    Streaming checkpoints, state and written tables must live where every node can
    read them, so on a cluster a job refuses to run without this setting rather than
    guess a machine-local folder. Only a local-mode session, whose one machine is the
    whole cluster, gets a fresh temporary folder when the setting is absent.
    """
    context = spark.sparkContext
    directory = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not context.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at storage that all nodes share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="streamweave-"))
        directory = context.getCheckpointDir()
    return directory.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/streamweave/{name}-{uuid.uuid4().hex[:12]}"
