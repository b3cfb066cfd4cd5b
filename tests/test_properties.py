"""Properties over generated sales lines (hypothesis), including a hot order key."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from support import assert_close_rows, rows_of
from ledgerlake.operators.aggregates import order_totals
from ledgerlake.plans import grid
from ledgerlake.plans import orders as plans

LINE_DDL = ("OrderID bigint, ProductID bigint, UnitPrice double, Quantity bigint, "
            "Discount double, OrderDate timestamp")

prices = st.one_of(st.none(), st.just(float("nan")),
                   st.floats(min_value=-50, max_value=500, allow_nan=False))
discounts = st.one_of(st.none(), st.just(float("nan")),
                      st.floats(min_value=-0.5, max_value=1.5, allow_nan=False))
line = st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.integers(1, 5), prices,
                 st.one_of(st.none(), st.integers(-3, 20)), discounts, st.none())
lines_strategy = st.lists(line, min_size=0, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def _with_hot_order(rows):
    """Add copies of one order so it holds about a third of all lines."""
    hot = [(99, 1, 2.0, 3, 0.25, None)] * max(1, len(rows) // 2)
    return rows + hot


@SETTINGS
@given(rows=lines_strategy)
def test_group_reduce_equals_builtin_sum(spark, rows):
    df = spark.createDataFrame(_with_hot_order(rows), LINE_DDL).repartition(5)
    got = rows_of(plans.order_group_apply(df))
    want = rows_of(order_totals(df))
    assert_close_rows(got, want, rel=1e-9)


@SETTINGS
@given(rows=lines_strategy, lo=st.floats(-100, 500), width=st.floats(0, 800))
def test_range_ids_agree_and_ignore_partitioning(spark, rows, lo, width):
    df = spark.createDataFrame(_with_hot_order(rows), LINE_DDL)
    hi = lo + width
    with_totals = rows_of(plans.orders_in_range(df, lo, hi))
    ids = rows_of(plans.order_ids_in_range(df.repartition(7), lo, hi))
    assert sorted(r[0] for r in with_totals) == [r[0] for r in ids]
    assert all(lo <= t <= hi for _, t in with_totals)
    assert [t for _, t in with_totals] == sorted(t for _, t in with_totals)


@SETTINGS
@given(values=st.lists(st.tuples(
    st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6)),
    st.one_of(st.none(), st.integers(-1000, 1000))), min_size=1, max_size=30))
def test_fill_mean_keeps_means(spark, values):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "row_id bigint, c0 double, c3 bigint")
    before = rows_of(grid.column_means(df, ["c0", "c3"]))[0]
    filled = grid.fill_mean(df, ["c0", "c3"])
    after = rows_of(grid.column_means(filled, ["c0", "c3"]))[0]
    for x, y in zip(before, after):
        if x is None:
            assert y is None
        else:
            assert y == pytest.approx(x, rel=1e-9, abs=1e-6)
    assert not any(v is not None and math.isnan(v) for r in rows_of(filled) for v in r[1:2])
