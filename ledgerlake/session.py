"""Session construction and the shared work folder.

Stored tables, stream checkpoints and lineage cuts live under the folder the
cluster names in ``spark.checkpoint.dir``. It must be shared storage (HDFS,
S3, ...) so any executor can read what another wrote, and so a restarted job
finds its progress.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming aggregations keep per-key state on local disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Python stages get Arrow batches of at most this many bytes: a batch of
    # raw sales files holds whole file contents, so bound bytes, not rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Lets Python data sources (the SQLite reader) filter rows at the source.
    "spark.sql.python.filterPushdown.enabled": "true",
    # A service reply that repeats a key is still read; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///jobs/ledgerlake) before running stored-table jobs")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def partitions_for(spark: SparkSession, rows: int, each: int = 1_000_000) -> Iterator[None]:
    """Shuffles of queries run within have a partition for every ``each`` of ``rows`` at least.

    So a task's share, and the memory it takes, does not grow with the table.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), -(-rows // each))))
    try:
        yield
    finally:
        spark.conf.set(name, before)
