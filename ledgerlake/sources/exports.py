"""Folders of large delimited text files, read in splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export(spark: SparkSession, folder: str, delimiter: str, schema: str) -> DataFrame:
    """Records of every UTF-8 text file in ``folder``, with the caller's column names and types.

    Each file starts with a header line, which must name the columns of ``schema`` in order; a
    file that does not stops the read. Large files are split among tasks, so a value cannot hold
    a line break. Empty, unparsable and NaN values are null.
    """
    rows = spark.read.csv(folder, schema=schema, sep=delimiter, header=True, enforceSchema=False,
                          escape='"')
    return rows.select([F.when(~F.isnan(name), F.col(name)).alias(name)
                        if kind in ("double", "float") else F.col(name) for name, kind in rows.dtypes])


def read_exports(spark: SparkSession, folders: dict[str, str], schema: str) -> DataFrame:
    """Records of several folders, given with the delimiter of each, as one table."""
    return reduce(DataFrame.unionByName, [read_export(spark, folder, delimiter, schema)
                                          for folder, delimiter in folders.items()])
