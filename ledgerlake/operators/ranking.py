"""Sorting, top-k and global positions."""

from __future__ import annotations

import numbers

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def check_count(n, what: str = "n") -> int:
    """Accept a Python integer (not a bool); raise TypeError on anything else."""
    if isinstance(n, bool) or not isinstance(n, numbers.Integral):
        raise TypeError(f"{what} must be an integer, got {n!r}")
    return int(n)


def check_number(x, what: str) -> float:
    """Accept a real, non-NaN number (not a bool); raise TypeError otherwise."""
    if isinstance(x, bool) or not isinstance(x, numbers.Real):
        raise TypeError(f"{what} must be a number, got {x!r}")
    x = float(x)
    if x != x:
        raise ValueError(f"{what} must not be NaN")
    return x


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; k <= 0 gives no rows.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best rows and only those reach the final merge, no full sort.
    """
    k = check_count(k, "k")
    return df.orderBy(*order).limit(max(k, 0))


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; n = 0 gives none, a negative n gives all."""
    n = check_count(n, "n")
    ordered = df.orderBy(*order)
    return ordered if n < 0 else ordered.limit(n)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort by ``order`` (which must be total) and add the 1-based global position.

    A window ``row_number() OVER (ORDER BY ...)`` would pull every row into one
    task. Instead the range-partitioned sort numbers rows within partitions; a
    tiny per-partition count table (one row per partition, broadcast) turns
    those into global offsets. The sorted, numbered rows are checkpointed to
    the shared checkpoint folder first, so the count and the numbering read the
    same partitions even if adaptive execution or a retry would re-split them.
    The join streams these partitions, so rows stay in order without another sort.
    """
    mono = "__mono"
    sorted_df = (df.orderBy(*order).withColumn(mono, F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col(mono), _PART_BITS)
    counts = (sorted_df.select(part.alias("__part")).groupBy("__part")
              .agg(F.count(F.lit(1)).alias("__n")))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")
                           .rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"))
    local = F.col(mono).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return (sorted_df.join(F.broadcast(offsets), part == F.col("__part"), "left")
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + local + 1)
            .drop(mono, "__part", "__offset"))


def range_filter(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose ``column`` lies in the closed range [lo, hi]; lo > hi gives no rows.

    Applied after an aggregation it acts as HAVING; on a stored column Spark
    pushes it into the Parquet scan.
    """
    lo, hi = check_number(lo, "lo"), check_number(hi, "hi")
    return df.where(F.col(column).between(lo, hi))


def row_at(df: DataFrame, order: list[Column], index: int) -> DataFrame:
    """The row at 0-based ``index`` in ``order`` (which must be total); empty when out of range.

    ``offset`` + ``limit`` keeps the sort bounded: each task keeps only its
    first index + 1 rows before the final merge.
    """
    index = check_count(index, "index")
    if index < 0:
        raise ValueError("index must not be negative")
    return df.orderBy(*order).offset(index).limit(1)
