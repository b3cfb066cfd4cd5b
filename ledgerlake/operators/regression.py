"""Filling gaps in numeric columns from the other columns of the same row."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.sales import present
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table

MOST_COLUMNS = 10


def _weights(covariance: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every pattern of gaps, the weights that estimate each column from those present.

    Bit i of a pattern is set if column i is missing. The last weight is a constant. Also
    returns what remains uncertain: the covariance of the missing columns given the others.
    """
    size = len(mean)
    weights, left = np.zeros((1 << size, size, size + 1)), np.zeros((1 << size, size, size))
    for pattern in range(1 << size):
        gap = np.array([bool(pattern >> i & 1) for i in range(size)])
        known = np.linalg.pinv(covariance[np.ix_(~gap, ~gap)], rcond=1e-9, hermitian=True)
        slope = covariance[np.ix_(gap, ~gap)] @ known
        weights[pattern][np.ix_(gap, np.append(~gap, False))] = slope
        weights[pattern, gap, -1] = mean[gap] - slope @ mean[~gap]
        weights[pattern, ~gap, np.flatnonzero(~gap)] = 1
        left[pattern][np.ix_(gap, gap)] = covariance[np.ix_(gap, gap)] - slope @ covariance[np.ix_(~gap, gap)]
    return weights, left


def _estimates(values: list[Column], pattern: Column, weights: np.ndarray) -> list[Column]:
    """Every column where present, else its estimate. The weights are one constant of the plan."""
    size, flat = len(values), F.lit(weights.ravel())
    at = lambda i, j: F.get(flat, (pattern * size + i) * (size + 1) + j)
    return [F.when(v.isNotNull(), v).otherwise(sum(
        (F.coalesce(x, F.lit(0.0)) * at(i, j) for j, x in enumerate(values)), at(i, size))) for i, v in enumerate(values)]


def fill_from_others(df: DataFrame, columns: list[str], rounds: int = 20, settled: float = 1e-3) -> DataFrame:
    """``df`` with each gap in ``columns`` filled by linear regression on the columns present.

    Null and NaN are gaps. Means and covariances are estimated from all rows, those with gaps
    included, by expectation maximisation: each round fills the gaps with the estimates so far
    and sums cross products anew, in one pass that leaves a row per pattern of gaps. It ends
    when no correlation moves by more than ``settled``, or after ``rounds``. A row without any
    value gets the means, and a column without any value stays null. Filled columns are
    double; values that are present and all other columns stay as they are.
    """
    if len(columns) > MOST_COLUMNS:
        raise ValueError(f"at most {MOST_COLUMNS} columns can be filled together")
    known = [F.when(present(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns]
    spread = df.agg(*(f(v).alias(f"{n}{i}") for i, v in enumerate(known) for n, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    used = [i for i in range(len(columns)) if spread[f"m{i}"] is not None]
    if not used:
        return df
    size = len(used)
    centre, scale = [spread[f"m{i}"] for i in used], [spread[f"s{i}"] or 1.0 for i in used]
    scaled = [((known[i] - F.lit(m)) / F.lit(s)).alias(f"v{n}") for n, (i, m, s) in enumerate(zip(used, centre, scale, strict=True))]
    stored = write_table(df.select(*scaled), work_folder(df.sparkSession, "scaled-columns"))
    values = [F.col(f"v{n}") for n in range(size)]
    gaps = lambda columns: sum((F.when(v.isNull(), 1 << n).otherwise(0) for n, v in enumerate(columns)), F.lit(0))
    pairs = list(combinations_with_replacement(range(size), 2))
    mean, covariance = np.zeros(size), np.eye(size)
    for _ in range(rounds):
        weights, left = _weights(covariance, mean)
        filled = stored.withColumn("pattern", gaps(values)).select("pattern", *(
            x.alias(f"v{n}") for n, x in enumerate(_estimates(values, F.col("pattern"), weights))))
        sums = filled.groupBy("pattern").agg(F.count("*").alias("n"), *(F.sum(v) for v in values),
                                             *(F.sum(values[i] * values[j]) for i, j in pairs)).collect()
        total = np.sum([r[1:] for r in sums], axis=0)
        mean, products = total[1:size + 1] / total[0], np.zeros((size, size))
        for (i, j), x in zip(pairs, total[size + 1:], strict=True):
            products[i, j] = products[j, i] = x
        before, covariance = covariance, (products + sum(r.n * left[r.pattern] for r in sums)) / total[0] - np.outer(mean, mean)
        if np.abs(covariance - before).max() < settled:
            break
    weights, _ = _weights(covariance, mean)
    now = [(known[i] - F.lit(m)) / F.lit(s) for i, m, s in zip(used, centre, scale, strict=True)]
    made = {columns[i]: F.coalesce(known[i], x * F.lit(s) + F.lit(m)) for i, x, m, s in zip(
        used, _estimates(now, gaps(now), weights), centre, scale, strict=True)}
    return df.withColumns(made)
