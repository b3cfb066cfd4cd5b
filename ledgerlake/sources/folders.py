"""Sales files and text files read straight from a folder instead of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.sales_files import FORMATS

# File name extensions and the sales file format each one holds.
EXTENSIONS = {"csv": "csv", "tsv": "tsv", "txt": "tsv", "json": "json", "xml": "xml",
              "xlsx": "xlsx"}


def sales_files_from_folder(spark: SparkSession, path: str, recursive: bool = True
                            ) -> DataFrame:
    """Files under ``path`` in the shape of the received-files table.

    Columns: file_id (a stable 64-bit hash of path and modification time, so
    a re-delivery gets a new id), path, format (from the extension), encoding,
    modified_at and content. Every reader and the ingest accept the result.
    Files are listed and read by Spark's ``binaryFile`` source, split across
    tasks one file per row; files with other extensions are left out.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
           .load(path))
    ext = F.lower(F.regexp_extract(F.col("path"), r"\.([A-Za-z0-9]+)$", 1))
    mapping = F.create_map(*[F.lit(x) for pair in EXTENSIONS.items() for x in pair])
    fmt = mapping[ext]
    return (raw.select(
        F.xxhash64(F.col("path"), F.col("modificationTime")).alias("file_id"),
        "path", fmt.alias("format"),
        F.when(F.substring("content", 1, 3) == F.unhex(F.lit("EFBBBF")), F.lit("utf-8-sig"))
        .otherwise(F.lit("utf-8")).alias("encoding"),
        F.col("modificationTime").alias("modified_at"), "content")
        .where(F.col("format").isin(*FORMATS)))


def whole_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text file under ``path``: (path, text), the whole content in one value."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
