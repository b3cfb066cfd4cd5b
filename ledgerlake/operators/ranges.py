"""Sums over many ranges of a number, and exact quantiles, without sorting the rows.

A sorted list of edges divides all numbers into cells: every edge is one, and so is every gap
between two. Each row finds its cell by binary search, and only cells are summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import ROUND_CEILING, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import check_number
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table

STEPS = 256  # parts into which a cell is divided while looking for a quantile


def cell_of(value: Column, edges: Sequence[float]) -> Column:
    """The cell of ``value``: 2i + 1 on the edge number i, and 2i in the gap before it."""
    if not len(edges):
        return F.lit(0)
    listed = F.lit(np.array(edges, float))
    steps = F.lit(np.array([1 << i for i in reversed(range(len(edges).bit_length()))], np.int32))
    passed = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(edges)) & (F.get(listed, at + step - 1) <= value), at + step).otherwise(at))
    return F.transform(F.array(passed), lambda at: at * 2 - F.when(
        F.get(listed, at - 1) == value, 1).otherwise(0))[0]


def _blocks(first: int, last: int) -> Iterable[tuple[int, int]]:
    """The few (level, number) blocks of 2 ** level cells that make up ``first`` to ``last``."""
    level = 0
    while first <= last:
        if first % 2:
            yield level, first
            first += 1
        if last % 2 == 0:
            yield level, last
            last -= 1
        first, last, level = first // 2, last // 2, level + 1


def range_totals(values: DataFrame, column: str, ranges: Sequence[tuple[float, float]]) -> DataFrame:
    """``id`` (place in ``ranges``), ``n`` and ``total`` of the values in each closed range.

    Ranges may overlap; those without values have no row. Rows are summed by cell and cells by
    blocks of two, four and so on, of which each range needs a few. So the work doesn't grow
    with rows times ranges, and no total comes from the difference of two large ones.
    """
    edges = sorted({x for lo, hi in ranges if lo <= hi for x in (lo, hi)})
    at = {x: 2 * i + 1 for i, x in enumerate(edges)}
    parts = [(i, *block) for i, (lo, hi) in enumerate(ranges) if lo <= hi for block in _blocks(at[lo], at[hi])]
    sums = lambda: (F.sum("n").alias("n"), F.sum("total").alias("total"))
    cells = values.select(cell_of(F.col(column), edges).alias("cell"), F.col(column).alias("value")).groupBy(
        "cell").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    levels = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit((2 * len(edges) + 1).bit_length())),
                                      lambda i: F.floor(F.col("cell") / F.pow(F.lit(2), i)).cast("int")))
    blocks = cells.select(levels.alias("level", "block"), "n", "total").groupBy("level", "block").agg(*sums())
    wanted = values.sparkSession.createDataFrame(parts, "id int, level int, block int")
    return wanted.join(blocks, ["level", "block"]).groupBy("id").agg(*sums())


def exact_quantiles(values: DataFrame, column: str, shares: Iterable[float]) -> list[tuple[float, int, float]]:
    """(share, place, value) for each distinct share of the values sorted in ascending order.

    ``place`` is the share of the number of values, rounded up, and at least 1. Every round
    divides the gap that holds a wanted place at estimated quantiles and counts exactly, until
    each place falls on an edge. Null and NaN are left out. Without values the list is empty.
    """
    shares = sorted({check_number(s, "share") for s in shares})
    if any(not 0 <= s <= 1 for s in shares):
        raise ValueError("shares lie between 0 and 1")
    value = F.col(column).cast("double")
    stored = write_table(values.select(value.alias("value")).where("value IS NOT NULL AND NOT isnan(value)"),
                         work_folder(values.sparkSession, "quantile-values"))
    edges: list[float] = []
    while True:
        placed = stored.select("value", cell_of(F.col("value"), edges).alias("cell"))
        counts = sorted(map(tuple, placed.groupBy("cell").count().collect()))
        if not counts:
            return []
        ends = np.cumsum([n for _, n in counts])
        places = [max(1, int((Decimal(repr(s)) * int(ends[-1])).to_integral_value(ROUND_CEILING))) for s in shares]
        cells = [counts[i][0] for i in np.searchsorted(ends, places)]
        gaps = {c for c in cells if c % 2 == 0}
        if not gaps:
            return [(s, p, edges[c // 2]) for s, p, c in zip(shares, places, cells, strict=True)]
        parts = F.percentile_approx("value", [i / STEPS for i in range(STEPS + 1)], 100 * STEPS)
        found = placed.where(F.col("cell").isin(*gaps)).groupBy("cell").agg(parts.alias("parts")).collect()
        edges = sorted({*edges, *(x for row in found for x in row.parts)})
