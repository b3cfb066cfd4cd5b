"""Jobs over received sales files: scans, search, ingest, summaries and revenue."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.sales import line_total
from ledgerlake.operators.ranking import check_number, top_k
from ledgerlake.sinks import VersionedTable, glob_paths, safe_batch_id
from ledgerlake.sources import SALES_COLUMNS, Unreadable
from ledgerlake.sources import sales_files as sf
from ledgerlake.sources.xml_docs import find_elements, record_field

INGEST_COLUMNS = ("file_id", "path", "record_no", *SALES_COLUMNS)
ACCEPTED_DDL = ("file_id bigint, path string, record_no bigint, OrderID bigint, ProductID bigint, "
                "UnitPrice double, Quantity bigint, Discount double")


# --- scans ----------------------------------------------------------------------

def csv_scan(files: DataFrame) -> DataFrame:
    return sf.scan(files, "csv")


def csv_scan_text(files: DataFrame) -> DataFrame:
    return sf.text_records(sf.raw_records(files.where(F.col("format") == "csv")))


def tsv_scan(files: DataFrame) -> DataFrame:
    return sf.scan(files, "tsv")


def json_scan(files: DataFrame) -> DataFrame:
    return sf.scan(files, "json")


def xml_scan(files: DataFrame) -> DataFrame:
    return sf.scan(files, "xml")


def xlsx_scan(files: DataFrame) -> DataFrame:
    return sf.scan(files, "xlsx")


def whole_file_text(files: DataFrame) -> DataFrame:
    """One row per non-workbook file: its UTF-8 text (BOM dropped, bad bytes as U+FFFD)."""
    decoded = F.make_valid_utf8(F.col("content").cast("string"))
    return files.where(F.col("format") != "xlsx").select(
        "file_id", "path", "format", F.regexp_replace(decoded, r"\A\uFEFF", "").alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("bigint"))


def _search_batches(tag: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch.column("file_id").to_pylist(), batch.column("content")
            out_ids, positions, markups = [], [], []
            for i, file_id in enumerate(ids):
                try:
                    found = find_elements(contents[i].as_py() or b"", tag)
                except Unreadable:
                    continue
                for position, markup in found:
                    out_ids.append(file_id)
                    positions.append(position)
                    markups.append(markup)
            yield pa.RecordBatch.from_pydict(
                {"file_id": pa.array(out_ids, pa.int64()),
                 "position": pa.array(positions, pa.int64()),
                 "markup": pa.array(markups, pa.string())})
    return run


def xml_tag_search(files: DataFrame, tag: str = "UelSample") -> DataFrame:
    """(file_id, position, markup) of every element named ``tag`` in each XML file."""
    if not isinstance(tag, str) or not tag:
        raise TypeError("tag must be a non-empty string")
    xml = files.where(F.col("format") == "xml").select("file_id", "content")
    return xml.mapInArrow(_search_batches(tag), "file_id bigint, position bigint, markup string")


def _field_batches(index: int, field: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch.column("file_id").to_pylist(), batch.column("content")
            out_ids, values = [], []
            for i, file_id in enumerate(ids):
                try:
                    value = record_field(contents[i].as_py() or b"", index, field)
                except Unreadable:
                    continue
                out_ids.append(file_id)
                values.append(value)
            yield pa.RecordBatch.from_pydict({"file_id": pa.array(out_ids, pa.int64()),
                                              "value": pa.array(values, pa.string())})
    return run


def xml_record_field(files: DataFrame, index: int = 1, field: str = "OrderID") -> DataFrame:
    """(file_id, value): ``field`` of the record at 0-based ``index`` of each sales document."""
    if isinstance(index, bool) or not isinstance(index, int):
        raise TypeError("index must be an integer")
    xml = files.where(F.col("format") == "xml").select("file_id", "content")
    return xml.mapInArrow(_field_batches(index, field), "file_id bigint, value string")


# --- revenue straight from the files ------------------------------------------------

def file_orders_in_range(files: DataFrame, lo, hi, ascending: bool = True) -> DataFrame:
    """Orders of the accepted file records whose total lies in [lo, hi]."""
    lo, hi = check_number(lo, "lo"), check_number(hi, "hi")
    lines = sf.accepted_lines(files).where(F.col("OrderID").isNotNull())
    totals = lines.groupBy("OrderID").agg(
        F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("Total"))
    order = F.col("Total").asc() if ascending else F.col("Total").desc()
    return totals.where(F.col("Total").between(lo, hi)).orderBy(order, F.col("OrderID"))


def file_top_products(files: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the largest revenue over the accepted file records."""
    lines = sf.accepted_lines(files).where(F.col("ProductID").isNotNull())
    totals = lines.groupBy("ProductID").agg(
        F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("Total"))
    return top_k(totals, [F.col("Total").desc(), F.col("ProductID").asc()], k)


def product_name_totals(files: DataFrame) -> DataFrame:
    """Revenue and record count per trimmed ProductName of the accepted file records."""
    name = F.regexp_replace(F.col("ProductName"), r"(?U)^\s+|\s+$", "")
    lines = sf.accepted_lines(files).withColumn("name", name).where(
        F.col("name").isNotNull() & (F.col("name") != ""))
    return lines.groupBy(F.col("name").alias("ProductName")).agg(
        F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("Total"),
        F.count(F.lit(1)).alias("lines"))


# --- ingest ---------------------------------------------------------------------------

MOST_BROADCAST = 1_000_000  # file ids, about 16 MB



class SalesLineStore:
    """Accepted sales records of the latest delivery per path, kept batch by batch.

    Layout under ``root``:

    * ``records/batch=<id>-attempt=<n>/outcome=accepted|rejected`` - every record
      parsed in one attempt at a batch, each attempt in a folder of its own;
    * ``manifest`` - a VersionedTable with the active delivery of each path and
      the records folder of the attempt that committed it.

    The current table is the accepted records of the active deliveries, read
    from the folders the manifest names. A re-delivered path replaces its
    records by switching its manifest entry; nothing written is rewritten, so
    a batch costs work in proportion to its own files, and an attempt that
    never committed is never read.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def ingest(self, files: DataFrame, batch_id) -> bool:
        """Apply one batch of deliveries; returns False if ``batch_id`` was applied before."""
        batch_id = safe_batch_id(batch_id)
        if self.manifest.has_batch(batch_id):
            return False
        records_dir = f"{self.root}/records/batch={batch_id}-attempt={uuid.uuid4().hex[:12]}"
        meta = files.select("file_id", "path", "modified_at")
        key = F.struct(F.col("modified_at"), F.col("file_id"))
        newest = meta.groupBy("path").agg(F.max_by(key, key).alias("k")).select(
            "path", F.col("k.file_id").alias("file_id"),
            F.col("k.modified_at").alias("modified_at"))
        current = self.manifest.current()
        if current is None:
            current = newest.limit(0)
        stored = current.select("path", F.struct("modified_at", "file_id").alias("old"))
        winners = (newest.join(stored, "path", "left")
                   .where(F.col("old").isNull() |
                          (F.struct("modified_at", "file_id") > F.col("old")))
                   .select("path", "file_id", "modified_at",
                           F.lit(records_dir).alias("records_dir"))
                   .checkpoint(eager=True))
        wanted = winners.select("file_id")
        if wanted.count() <= MOST_BROADCAST:
            # Files that are not wanted are passed over before anything in them is read.
            outcomes = sf.record_outcomes(files.join(F.broadcast(wanted), "file_id", "left_semi"))
        else:
            # Joined after reading, so that no file content is ever shuffled.
            outcomes = sf.record_outcomes(files).join(wanted, "file_id", "left_semi")
        (outcomes.select(*INGEST_COLUMNS, "kind", "reason", "bad_columns",
                         F.when(F.col("accepted"), F.lit("accepted"))
                         .otherwise(F.lit("rejected")).alias("outcome"))
         .write.partitionBy("outcome").parquet(records_dir))

        def build(old: DataFrame | None) -> DataFrame:
            if old is None:
                return winners
            # Another writer may have stored a later delivery of a path meanwhile.
            newest = F.max_by(F.struct(*winners.columns), F.struct("modified_at", "file_id"))
            return old.unionByName(winners).groupBy("path").agg(newest.alias("at")).select("at.*")

        return self.manifest.commit(batch_id, build, sort_key="path")

    def compact(self, batch_id) -> bool:
        """Gather the records of all active deliveries into one new folder.

        A long-running ingest leaves one records folder per batch, and readers
        open every folder that still holds an active delivery. Compaction
        rewrites the active records (accepted and rejected) into a single
        folder and commits a manifest pointing there, once per ``batch_id``.
        Earlier folders are left in place for the caller's retention policy.
        """
        batch_id = safe_batch_id(batch_id)
        if self.manifest.has_batch(batch_id):
            return False
        active = self.manifest.current()
        if active is None:
            return False
        folder = f"{self.root}/records/batch={batch_id}-attempt={uuid.uuid4().hex[:12]}"
        parts = []
        for outcome in ("accepted", "rejected"):
            records, ids = self._records(outcome)
            if records is not None:
                parts.append(records.join(ids, "file_id", "left_semi")
                             .withColumn("outcome", F.lit(outcome)))
        if parts:
            combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            combined.write.partitionBy("outcome").parquet(folder)
        else:
            self.spark.createDataFrame([], "outcome string").write.parquet(folder)
        moved = active.withColumn("records_dir", F.lit(folder))
        return self.manifest.commit(batch_id, lambda _: moved, sort_key="path")

    def superseded_paths(self) -> list[str]:
        """Records folders no active delivery points to, plus superseded manifests.

        These are safe for an external retention job to remove; the library
        itself never deletes them.
        """
        def name(path: str) -> str:
            return path.rstrip("/").split("/")[-1]

        active = self.manifest.current()
        current = set() if active is None else {
            name(r[0]) for r in active.select("records_dir").distinct().collect()}
        folders = glob_paths(self.spark, f"{self.root}/records/batch=*")
        return sorted(p for p in folders if name(p) not in current) + \
            self.manifest.superseded_paths()

    def _records(self, outcome: str) -> tuple[DataFrame | None, DataFrame | None]:
        """(records of the active deliveries' folders, active file ids)."""
        active = self.manifest.current()
        if active is None:
            return None, None
        folders = [r[0] for r in active.select("records_dir").distinct().collect()]
        paths = [p for folder in folders
                 for p in glob_paths(self.spark, f"{folder}/outcome={outcome}")]
        if not paths:
            return None, None
        return self.spark.read.parquet(*paths), active.select("file_id")

    def accepted(self) -> DataFrame:
        """The current sales line table (latest delivery of each path)."""
        records, active = self._records("accepted")
        if records is None:
            return self.spark.createDataFrame([], ACCEPTED_DDL)
        return records.join(active, "file_id", "left_semi").select(*INGEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected records and unreadable files of the active deliveries, with reasons."""
        records, active = self._records("rejected")
        if records is None:
            return self.spark.createDataFrame(
                [], "file_id bigint, path string, record_no bigint, reason string")
        return (records.join(active, "file_id", "left_semi")
                .select("file_id", "path", "record_no", "reason"))
