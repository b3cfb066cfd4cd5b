"""Received sales files: one row per delivery with the file's bytes in ``content``.

Reading is split in two:

* ``raw_records`` runs one Python tokenizer per file on the executors
  (``mapInArrow``) and yields text values with record numbers; Arrow batches
  are bounded in bytes, so large files never pile up in one worker.
* ``typed_records`` types and validates those values with Spark SQL
  expressions (regex match, then cast), entirely in the JVM.

A tokenizer row has ``kind`` 'record', 'dropped' (wrong field count, still
numbered) or 'unreadable' (one row per file that cannot be read at all).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources import INTEGER_COLUMNS, SALES_COLUMNS, Unreadable
from ledgerlake.sources.delimited import delimited_records
from ledgerlake.sources.json_docs import json_records
from ledgerlake.sources.workbook import workbook_records
from ledgerlake.sources.xml_docs import sales_items

FORMATS = ("csv", "tsv", "json", "xml", "xlsx")
# Text values read as missing in CSV and tab-delimited files and in workbook cells.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "None"]
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

RAW_FIELDS = (*SALES_COLUMNS, "ProductName")
RAW_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("path", pa.string()), ("format", pa.string()),
     ("record_no", pa.int64()),
     ("kind", pa.string()), ("problem", pa.string())]
    + [(name, pa.string()) for name in RAW_FIELDS]
    + [("invalid", pa.list_(pa.string()))])
RAW_DDL = ("file_id bigint, path string, format string, record_no bigint, kind string, "
           "problem string, "
           + ", ".join(f"{name} string" for name in RAW_FIELDS) + ", invalid array<string>")


def _records_of(fmt: str, content: bytes) -> Iterator[tuple]:
    """(record_no, kind, values, invalid, problem) for each record of one file."""
    if fmt in ("csv", "tsv"):
        delimiter = "," if fmt == "csv" else "\t"
        for no, kept, values in delimited_records(content, delimiter):
            yield (no, "record", values, (), None) if kept else \
                (no, "dropped", {}, (), "field count differs from header")
    elif fmt == "json":
        for no, values, invalid in json_records(content):
            yield no, "record", values, invalid, None
    elif fmt == "xml":
        for no, values in sales_items(content):
            yield no, "record", values, (), None
    elif fmt == "xlsx":
        if not content:
            raise Unreadable("empty workbook file")
        for no, values, invalid in workbook_records(content):
            yield no, "record", values, invalid, None
    else:
        raise Unreadable(f"unknown format {fmt!r}")


def tokenize_file(file_id: int, path: str, fmt: str, content: bytes) -> Iterator[tuple]:
    """Raw rows of one file, in the column order of RAW_SCHEMA.

    A file that turns out unreadable part-way yields no records at all, only
    its 'unreadable' row, so a reader never sees half a file. Any other
    failure of a format reader on one file is reported the same way, with the
    error text, so one damaged file is quarantined instead of failing the job.
    """
    def row(record_no, kind, values, invalid, problem):
        return (file_id, path, fmt, record_no, kind, problem,
                *[values.get(name) for name in RAW_FIELDS], list(invalid))

    try:
        rows = [row(*record) for record in _records_of(fmt, content)]
    except Unreadable as exc:
        rows = [row(None, "unreadable", {}, (), str(exc))]
    except Exception as exc:
        rows = [row(None, "unreadable", {}, (), f"reader failed: {type(exc).__name__}: {exc}")]
    yield from rows


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(col), type=field.type) for col, field in zip(zip(*rows), RAW_SCHEMA)],
        schema=RAW_SCHEMA)


def _tokenize_batches(batches: Iterator[pa.RecordBatch], rows_per_batch: int = 20_000
                      ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        paths = batch.column("path").to_pylist()
        formats = batch.column("format").to_pylist()
        contents = batch.column("content")
        pending: list[tuple] = []
        for i, (file_id, path, fmt) in enumerate(zip(ids, paths, formats)):
            content = contents[i].as_py() or b""
            pending.append((file_id, path, fmt, len(content), "file", None,
                            *[None] * len(RAW_FIELDS), []))
            for raw_row in tokenize_file(file_id, path, fmt, content):
                pending.append(raw_row)
                if len(pending) >= rows_per_batch:
                    yield _to_batch(pending)
                    pending = []
            del content
        if pending:
            yield _to_batch(pending)


def raw_records(files: DataFrame) -> DataFrame:
    """Tokenize every file of ``files`` (file_id, format, content) into raw rows.

    Each file also gives one row of kind "file" with its size in bytes as record_no.
    """
    selected = files.select("file_id", "path", F.lower(F.col("format")).alias("format"),
                            "content")
    return selected.mapInArrow(_tokenize_batches, RAW_DDL)


def _typed(raw: Column, integer: bool) -> Column:
    pattern, target = (INTEGER_TEXT, "bigint") if integer else (DECIMAL_TEXT, "double")
    return F.when(raw.rlike(pattern), raw.try_cast(target))


def typed_records(raw: DataFrame) -> DataFrame:
    """Type the sales columns of raw rows and flag values that are present but invalid.

    Adds the five typed columns, ``ProductName`` (null tokens applied for CSV
    and TSV) and ``bad_columns`` (array of column names whose present value
    does not parse). Absent values and null tokens are missing, not bad.
    """
    delimited = F.col("format").isin("csv", "tsv", "xlsx")
    out = []
    bad = []
    for name in SALES_COLUMNS:
        raw_col = F.col(name)
        is_token = delimited & raw_col.isin(*NULL_TOKENS)
        present = raw_col.isNotNull() & ~is_token
        value = F.when(present, _typed(raw_col, name in INTEGER_COLUMNS))
        flagged = F.array_contains(F.col("invalid"), name)
        out.append(value.alias(name))
        bad.append(F.when(flagged | (present & value.isNull()), F.lit(name)))
    name_col = F.when(~(delimited & F.col("ProductName").isin(*NULL_TOKENS)),
                      F.col("ProductName"))
    return raw.select("file_id", "path", "format", "record_no", "kind", "problem", *out,
                      name_col.alias("ProductName"),
                      F.filter(F.array(*bad), lambda c: c.isNotNull()).alias("bad_columns"))


def text_records(raw: DataFrame) -> DataFrame:
    """Kept records with every sales value as text, null tokens read as null."""
    delimited = F.col("format").isin("csv", "tsv")
    return (raw.where(F.col("kind") == "record")
            .select("file_id", "record_no",
                    *[F.when(~(delimited & F.col(name).isin(*NULL_TOKENS)), F.col(name))
                      .alias(name) for name in SALES_COLUMNS]))


def scan(files: DataFrame, fmt: str) -> DataFrame:
    """Typed records of every delivery of one format; invalid values become null.

    Filtering on ``format`` happens before the content column is shipped to
    Python, and Parquet applies it as a pushed filter.
    """
    typed = typed_records(raw_records(files.where(F.col("format") == fmt)))
    return (typed.where(F.col("kind") == "record")
            .select("file_id", "record_no", *SALES_COLUMNS))


def latest_file_ids(files: DataFrame) -> DataFrame:
    """(file_id) of the latest delivery of each path: largest modified_at, then file_id.

    Only the small metadata columns are shuffled; the contents stay put.
    """
    newest = F.max_by(F.col("file_id"), F.struct(F.col("modified_at"), F.col("file_id")))
    return files.groupBy("path").agg(newest.alias("file_id")).select("file_id")


def of_latest_deliveries(records: DataFrame, files: DataFrame) -> DataFrame:
    """The ``records`` whose file is the latest delivery of its path.

    Superseded files are read too and their records dropped afterwards, so however many
    paths there are, no join ever moves file contents.
    """
    return records.join(latest_file_ids(files), "file_id", "left_semi")


def record_outcomes(files: DataFrame) -> DataFrame:
    """Every tokenized row of ``files`` with ``accepted`` and a rejection ``reason``.

    A record is rejected when it was dropped by its reader or any present
    value fails to parse; an unreadable file gives one row with record_no null.
    """
    return _judged(raw_records(files).where(F.col("kind") != "file"))


def _judged(raw: DataFrame) -> DataFrame:
    reason = (F.when(F.col("kind") == "unreadable",
                     F.concat(F.lit("unreadable file: "), F.col("problem")))
              .when(F.col("kind") == "dropped", F.col("problem"))
              .when(F.size("bad_columns") > 0,
                    F.concat(F.lit("unparsable value in "), F.array_join("bad_columns", ", "))))
    return typed_records(raw).withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull())


def accepted_lines(files: DataFrame) -> DataFrame:
    """Accepted records of the latest delivery of each path, as the ingest keeps them."""
    outcomes = record_outcomes(files).where(F.col("accepted"))
    return of_latest_deliveries(outcomes, files).select("file_id", "path", "record_no", *SALES_COLUMNS, "ProductName")


def file_summary(files: DataFrame) -> DataFrame:
    """Per delivery: size, whether it is the latest, readable, and accepted/rejected counts.

    One scan of the contents gives sizes and counts; a second reads only metadata.
    """
    count = lambda condition: F.count(F.when(condition, 1))
    kind, accepted = F.col("kind"), F.col("accepted")
    per_file = _judged(raw_records(files)).groupBy("file_id", "path", "format").agg(
        F.max(F.when(kind == "file", F.col("record_no"))).alias("bytes"),
        (count(kind == "unreadable") == 0).alias("readable"),
        count(accepted & (kind == "record")).alias("accepted"),
        count(~accepted & (kind != "unreadable")).alias("rejected"))
    latest = latest_file_ids(files).withColumn("latest", F.lit(True))
    return per_file.join(latest, "file_id", "left").select(
        "file_id", "path", "format", "bytes", F.coalesce("latest", F.lit(False)).alias("latest"),
        "readable", "accepted", "rejected")
