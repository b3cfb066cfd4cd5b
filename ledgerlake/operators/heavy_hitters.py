"""The keys with the largest sums, from a summary of fixed size in every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


class Summary:
    """Sums of positive weights for at most ``size`` keys, each too low by at most ``error``.

    When there are more keys, the largest sum that finds no place is taken off all of them and
    keys left with nothing are forgotten. That takes off more than ``size`` times as much
    weight in all, so ``error`` stays below the whole weight divided by ``size``. Sums and
    errors of several summaries add up to those of all their data.
    """

    def __init__(self, size: int):
        self.size, self.error = size, 0.0
        self.keys, self.sums, self._new, self._n_new = np.empty(0), np.empty(0), [], 0

    def add(self, keys: np.ndarray, weights: np.ndarray) -> None:
        self._new.append((keys, weights))
        self._n_new += len(keys)
        if self._n_new > self.size:
            self.settle()

    def settle(self) -> None:
        """Take in what was added since the last time."""
        held = [(self.keys, self.sums), *self._new] if len(self.keys) else self._new
        self._new, self._n_new = [], 0
        if not held:
            return
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        sums = np.bincount(place, np.concatenate([w for _, w in held]), len(keys))
        if len(keys) > self.size:
            cut = np.partition(sums, len(keys) - self.size - 1)[len(keys) - self.size - 1]
            sums = sums - cut
            self.error += float(cut)
            keys, sums = keys[sums > 0], sums[sums > 0]
        self.keys, self.sums = keys, sums


def summed(df: DataFrame, key: str, weight: Column, size: int) -> DataFrame:
    """``key``, ``total`` and ``error`` (null) for the keys that each task's summary kept.

    Another row of the task, with a null key, holds the error of its totals. Gains and losses
    have a summary each, since only sums of one sign bound what is left out. Rows with a null
    key are ignored; a null weight counts as 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, losses, kind = Summary(size), Summary(size), None
        for batch in batches:
            keys, weights = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            kind, lost = batch.schema.field(0).type, weights < 0
            gains.add(keys[~lost], weights[~lost])
            losses.add(keys[lost], -weights[lost])
        if kind is not None:
            for summary, sign in ((gains, 1), (losses, -1)):
                summary.settle()
                n = len(summary.keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*summary.keys.tolist(), None], kind), pa.array([*(sign * summary.sums).tolist(), None], pa.float64()),
                     pa.array([None] * n + [summary.error], pa.float64())], ["key", "total", "error"])

    rows = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.coalesce(weight.cast("double"), F.lit(0.0)).alias("weight"))
    return rows.mapInArrow(run, f"key {df.schema[key].dataType.simpleString()}, total double, error double")


def heavy_hitters(df: DataFrame, key: str, weight: Column, k: int, error: float = 0.01,
                  size: int = 1 << 16) -> list[Row] | None:
    """The ``k`` keys with the largest sums of ``weight``, as rows (``key``, ``total``).

    Every total is within ``error`` of the true one, and no key that was left out exceeds one
    of these by more. Null if the weight is spread over so many keys that summaries of
    ``size`` keys can't promise this. A task holds two summaries and sends no more than that.
    """
    best = summed(df, key, weight, size).groupBy("key").agg(F.sum("total").alias("total"), F.sum("error").alias("error"))
    # The row with the error comes first.
    found = best.orderBy(F.col("error").desc_nulls_last(), F.col("total").desc(), "key").limit(k + 1).collect()
    if not found or not found[0].error:
        return found[1:]
    least = found[-1].total if len(found) == k + 1 else 0
    return found[1:] if k and found[0].error <= error / 2 * (least or 0) else None
