"""Filling gaps from other columns. All rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlake.operators.regression import fill_from_others


def test_gaps_are_filled_from_the_columns_present(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(1000, 5, 3000)
    b = rng.normal(0, 1, 3000)
    true = np.column_stack([a, b, 2 * a - 3 * b + 7, a + rng.normal(0, 1, 3000)])
    # Nearly every row has a gap, so whole rows alone would teach little.
    gap = rng.random(true.shape) < 0.3
    rows = [(i, *(None if g and i % 2 else math.nan if g else float(v) for v, g in zip(r, m, strict=True)), None, "x")
            for i, (r, m) in enumerate(zip(true, gap, strict=True))]
    table = spark.createDataFrame(rows, "id int, a double, b double, c double, d double, e double, pattern string")
    filled = fill_from_others(table, ["a", "b", "c", "d", "e"], rounds=80, settled=1e-5)
    assert filled.columns == table.columns
    out = sorted(map(tuple, filled.collect()))
    assert all(r[5] is None and r[6] == "x" for r in out)
    got = np.array([r[1:5] for r in out], float)
    assert (got[~gap] == true[~gap]).all()
    mean = np.where(gap, np.nanmean(np.where(gap, np.nan, true), axis=0), true)
    error = lambda x, i: np.sqrt(np.mean((x - true)[gap[:, i], i] ** 2))
    # The second follows from nothing when the third is missing.
    assert all(error(got, i) < (0.8 if i == 1 else 0.6) * error(mean, i) for i in range(4))
    # A third column follows exactly from two that are present.
    exact = gap[:, 2] & ~gap[:, 0] & ~gap[:, 1]
    assert np.abs(got - true)[exact, 2].max() < 0.05


def test_tables_that_teach_nothing(spark):
    table = spark.createDataFrame([(1.0, 5, None), (None, 5, None), (3.0, None, None)], "a double, b int, c double")
    assert sorted(map(tuple, fill_from_others(table, ["a", "b", "c"]).collect())) == [
        (1.0, 5.0, None), (pytest.approx(2.0), 5.0, None), (3.0, 5.0, None)]
    assert fill_from_others(table.limit(0), ["a", "b"]).count() == 0
    with pytest.raises(ValueError, match="at most"):
        fill_from_others(table, ["a"] * 11)
