"""Writing result tables, and small commit logs for tables merged batch by batch.

Nothing here deletes or overwrites results: every write goes to a new folder (a
result path must not exist yet; a batch attempt gets a folder of its own),
and a commit only points readers at the folder that succeeded. Only a
``temporary_table`` is removed, by the block that stored it.

Spark without a table format has no MERGE. ``VersionedTable`` gives the two
guarantees the upsert jobs need on any Hadoop-compatible file system:

* a batch is applied at most once: each complete version records the batch id
  that produced it, and a batch id already committed is skipped on re-run;
* readers only see complete versions: a version counts once its number is taken in the log
  by a file that names it, written after the data. Of two writers that want one number, the
  file system lets one create the file; the other builds its version again on the new state.

Each version is a full Parquet copy of the table written by one Spark job; old
versions are left for the caller's retention policy.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import work_folder


def write_table(df: DataFrame, path: str, sort_key: str | list[str] | None = None,
                partition_by: str | list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the stored table.

    Fails if ``path`` already exists, so an existing table is never replaced.

    ``sort_key`` sorts rows within each output file so Parquet min/max
    statistics let later point lookups skip row groups; it adds no shuffle.
    """
    if sort_key:
        df = df.sortWithinPartitions(*([sort_key] if isinstance(sort_key, str) else sort_key))
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str)
                                      else partition_by))
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


@contextmanager
def temporary_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored in a new work folder, which is removed when the block ends.

    Whatever is made from it must be stored or collected within the block.
    """
    path = work_folder(df.sparkSession, name)
    try:
        yield write_table(df, path)
    finally:
        fs, jpath, _ = _fs(df.sparkSession, path)
        fs.delete(jpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a Hadoop glob ``pattern``, in one listing call per directory level."""
    fs, jpath, _ = _fs(spark, pattern)
    statuses = fs.globStatus(jpath)
    return [] if statuses is None else [status.getPath().toString() for status in statuses]


def _create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text``; False if it exists already."""
    fs, jpath, jvm = _fs(spark, path)
    try:
        stream = fs.create(jpath, False)
    except Py4JJavaError:
        if fs.exists(jpath):
            return False
        raise
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def _read_file(spark: SparkSession, path: str) -> str:
    fs, jpath, jvm = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _abandoned(spark: SparkSession, path: str, seconds: float = 60) -> bool:
    """True for a file that has stayed empty since its writer created it."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    status = fs.getFileStatus(jpath)
    return status.getLen() == 0 and status.getModificationTime() / 1000 < time.time() - seconds


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def safe_batch_id(batch_id) -> str:
    """The batch id as text, checked to be safe inside a folder name."""
    text = str(batch_id)
    if not re.fullmatch(r"[A-Za-z0-9_.\-]+", text):
        raise ValueError(f"batch id must be letters, digits, '.', '_' or '-': {batch_id!r}")
    return text


class VersionedTable:
    """A Parquet table at ``root`` that changes only by whole committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, tuple[int, str, str]] = {}

    def _versions(self) -> list[tuple[int, str, str]]:
        """(number, batch id, folder name) of complete versions, oldest first."""
        for name in list_children(self.spark, f"{self.root}/log"):
            if name.isdigit() and name not in self._known:
                batch, _, folder = _read_file(self.spark, f"{self.root}/log/{name}").partition("\n")
                if folder:  # else its writer is at work on it, or died there
                    self._known[name] = (int(name), batch, folder)
        return sorted(self._known.values())

    def committed_batches(self) -> set[str]:
        return {batch for _, batch, _ in self._versions()}

    def has_batch(self, batch_id) -> bool:
        return safe_batch_id(batch_id) in self.committed_batches()

    def current_path(self) -> str | None:
        versions = self._versions()
        return f"{self.root}/{versions[-1][2]}" if versions else None

    def current(self, empty_schema: str | None = None) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            if empty_schema is None:
                return None
            return self.spark.createDataFrame([], empty_schema)
        return self.spark.read.parquet(path)

    def superseded_paths(self) -> list[str]:
        """Complete versions older than the current one, for an external retention job.

        The library itself never deletes them.
        """
        return [f"{self.root}/{name}" for _, _, name in self._versions()[:-1]]

    def commit(self, batch_id, build: Callable[[DataFrame | None], DataFrame],
               sort_key: str | list[str] | None = None) -> bool:
        """Write ``build(current)`` as the next version unless ``batch_id`` is committed.

        Returns False when the batch was already applied. Each attempt writes
        its own folder; one that no log entry names is never read. ``build`` is
        called again when another writer has committed meanwhile.
        """
        batch = safe_batch_id(batch_id)
        while True:
            versions = self._versions()
            if batch in {b for _, b, _ in versions}:
                return False
            current = self.spark.read.parquet(f"{self.root}/{versions[-1][2]}") if versions else None
            folder = f"batch={batch}-attempt={uuid.uuid4().hex[:12]}"
            write_table(build(current), f"{self.root}/{folder}", sort_key)
            number = versions[-1][0] + 1 if versions else 1
            while _abandoned(self.spark, f"{self.root}/log/{number:09d}"):
                number += 1
            if _create_file(self.spark, f"{self.root}/log/{number:09d}", f"{batch}\n{folder}"):
                return True


class KeyedTable:
    """A table keyed by an integer column, stored in key-range buckets, merged batch by batch.

    Bucket b holds the keys in [b * width, (b + 1) * width). A batch rewrites
    only the buckets its keys fall in; the others are carried over by
    reference. Which file set is current for each bucket is recorded in a
    small VersionedTable (one row per bucket), so each batch id is applied at
    most once and a crash mid-batch leaves the previous state readable.

    With keys that grow over time (order ids, request ids) a batch of new
    rows touches only the newest buckets, so a merge costs work in proportion
    to the batch, not to the whole table. Choose ``width`` so a bucket holds
    tens to hundreds of megabytes: the bucket list is read on the driver.
    """

    TASKS_PER_BUCKET = 8

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str,
                 width: int = 1 << 22):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.width = width
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def _bucket(self):
        return F.floor(F.col(self.key) / F.lit(self.width)).cast("bigint")

    def has_batch(self, batch_id) -> bool:
        return self.manifest.has_batch(batch_id)

    def _entries(self) -> list[tuple[int, str]]:
        current = self.manifest.current("bucket bigint, path string")
        return [(r.bucket, r.path) for r in current.collect()]

    def current(self) -> DataFrame:
        paths = [path for _, path in self._entries()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def superseded_paths(self) -> list[str]:
        """Bucket folders no current bucket points to, plus superseded manifests.

        These are safe for an external retention job to remove; the library
        itself never deletes them.
        """
        def tail(path: str) -> str:
            return "/".join(path.rstrip("/").split("/")[-2:])

        current = {tail(path) for _, path in self._entries()}
        stale = glob_paths(self.spark, f"{self.root}/data/*/__bucket=*")
        return sorted(p for p in stale if tail(p) not in current) + \
            self.manifest.superseded_paths()

    def merge(self, batch_id, batch: DataFrame,
              combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> bool:
        """Apply ``combine(old rows of the touched buckets, batch)`` once per ``batch_id``.

        ``combine`` returns the complete new content of the touched buckets.
        """
        batch_name = safe_batch_id(batch_id)
        if self.manifest.has_batch(batch_name):
            return False
        batch = batch.checkpoint(eager=True)
        touched = sorted(r[0] for r in batch.select(self._bucket().alias("b")).distinct()
                         .collect())

        def build(manifest: DataFrame | None) -> DataFrame:
            entries = {r.bucket: r.path for r in manifest.collect()} if manifest is not None else {}
            old_paths = [entries[b] for b in touched if b in entries]
            old = self.spark.read.schema(self.schema).parquet(*old_paths) if old_paths else None
            merged = combine(old, batch).withColumn("__bucket", self._bucket())
            out = f"{self.root}/data/batch={batch_name}-attempt={uuid.uuid4().hex[:12]}"
            # Several tasks share a bucket, so a large one is not written by a single task.
            part = F.pmod(F.xxhash64(self.key), F.lit(self.TASKS_PER_BUCKET))
            (merged.repartition("__bucket", part).sortWithinPartitions("__bucket", self.key)
             .write.partitionBy("__bucket").parquet(out))
            present = set(list_children(self.spark, out))
            written = [(b, f"{out}/__bucket={b}") for b in touched if f"__bucket={b}" in present]
            rows = [(b, p) for b, p in entries.items() if b not in touched] + written
            return self.spark.createDataFrame(rows, "bucket bigint, path string")

        return self.manifest.commit(batch_name, build)
