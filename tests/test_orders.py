"""Order and product revenue jobs against DuckDB and hand-built edge rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from support import assert_close_rows, duck, duck_rows, rows_of
from ledgerlake import jobs
from ledgerlake.operators.aggregates import order_totals
from ledgerlake.plans import orders as plans

LINE_SCHEMA = ("OrderID bigint, ProductID bigint, UnitPrice double, Quantity bigint, "
               "Discount double, OrderDate timestamp")

# Hand-made edge lines: bounds, ties, a line with a null discount, a wholly
# missing order, a null order id, NaN inputs, a return and a bad discount.
EDGE_LINES = [
    (1, 10, 10.0, 5, 0.0, None),
    (1, 20, 20.0, 5, 0.5, None),
    (2, 10, 100.0, 2, 0.0, None),
    (3, 30, 50.0, 2, 0.0, None),
    (3, 30, 50.0, 2, None, None),
    (4, 40, None, 1, 0.0, None),
    (None, 20, 150.0, 1, 0.0, None),
    (5, 50, float("nan"), 1, 0.0, None),
    (5, 50, 10.0, -3, 0.0, None),
    (6, 60, 10.0, 1, 1.5, None),
    (6, 60, 10.0, 1, float("nan"), None),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_LINES, LINE_SCHEMA)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_orders_in_range_edges(edge):
    got = rows_of(plans.orders_in_range(edge, 100, 200))
    assert got == [(1, 100.0), (3, 100.0), (2, 200.0)]
    got_desc = rows_of(plans.orders_in_range(edge, 100, 200, ascending=False))
    assert got_desc == [(2, 200.0), (1, 100.0), (3, 100.0)]
    assert rows_of(plans.orders_in_range(edge, 0, 0)) == [(4, 0.0)]
    assert rows_of(plans.orders_in_range(edge, 5, 1)) == []
    assert rows_of(plans.orders_in_range(edge, -100, -5)) == [(5, -30.0), (6, -5.0)]


def test_range_bounds_are_checked(edge):
    with pytest.raises(TypeError):
        plans.orders_in_range(edge, "1", 2)
    with pytest.raises(TypeError):
        plans.orders_in_range(edge, 1, None)
    with pytest.raises(TypeError):
        plans.orders_in_range(edge, True, 2)


def test_order_ids_and_top_products_edges(edge):
    assert rows_of(plans.order_ids_in_range(edge, 100, 200)) == [(1,), (2,), (3,)]
    assert rows_of(plans.top_products(edge)) == [(10, 250.0), (20, 200.0), (30, 100.0)]
    assert rows_of(plans.top_products(edge, 0)) == []
    assert rows_of(plans.top_products(edge, -2)) == []
    assert len(rows_of(plans.top_products(edge, 100))) == 6
    with pytest.raises(TypeError):
        plans.top_products(edge, 2.0)


def test_line_totals_and_quarantine_edges(edge):
    totals = [r[-1] for r in rows_of(plans.line_totals(edge))]
    assert totals[4] is None and totals[5] is None and totals[7] is None
    reasons = [r[-1] for r in rows_of(plans.with_quarantine_reason(edge))]
    assert reasons == [None, None, None, None, "missing_discount", "missing_price",
                       "missing_order", "missing_price", None, "bad_discount", "missing_discount"]


def test_group_apply_equals_order_totals(edge, spark):
    got = rows_of(plans.order_group_apply(edge.repartition(3)))
    want = rows_of(order_totals(edge))
    assert_close_rows(got, want)


def test_bands_edges(edge):
    got = {r[0]: r for r in rows_of(plans.order_total_bands(
        edge, [("a", 100, 100), ("b", 0, 1000), ("empty", 5000, 6000), ("neg", -1e9, 0)]))}
    assert got["a"] == ("a", 100.0, 100.0, 2, 200.0)
    assert got["b"] == ("b", 0.0, 1000.0, 4, 400.0)
    assert got["empty"] == ("empty", 5000.0, 6000.0, 0, 0.0)
    assert got["neg"] == ("neg", -1e9, 0.0, 3, -35.0)


def test_distinct_treats_nan_and_null_as_equal(spark):
    rows = [(1, 1, float("nan"), None, 0.1, None)] * 3 + [(1, 1, 1.0, 2, 0.1, None)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    out = plans.distinct_lines(df)
    assert out.count() == 2
    assert plans.distinct_lines(out).count() == 2


@pytest.mark.parametrize("job,sql,ordered", [
    (jobs.orders_in_range, plans.ORDERS_IN_RANGE_SQL, True),
    (jobs.order_ids_in_range, plans.ORDER_IDS_IN_RANGE_SQL, True),
    (jobs.top_products, plans.TOP_PRODUCTS_SQL, True),
    (jobs.approx_top_products, plans.TOP_PRODUCTS_SQL, True),
    (jobs.order_totals, plans.ORDER_TOTALS_SQL, False),
    (jobs.product_totals, plans.PRODUCT_TOTALS_SQL, False),
    (jobs.order_total_bands, plans.ORDER_TOTAL_BANDS_SQL, False),
    (jobs.order_lines_quarantine, plans.ORDER_LINES_QUARANTINE_SQL, False),
    (jobs.monthly_top_products, plans.MONTHLY_TOP_PRODUCTS_SQL, True),
])
def test_jobs_match_reference_sql(spark, sf001, con, job, sql, ordered):
    assert_close_rows(rows_of(job(spark, sf001)), duck_rows(con, sql), ordered=ordered)


def test_line_totals_and_distinct_counts(spark, sf001, con):
    assert jobs.line_totals(spark, sf001).count() == \
        con.execute("SELECT COUNT(*) FROM order_lines").fetchall()[0][0]
    distinct = jobs.order_lines_distinct(spark, sf001)
    want = con.execute(f"SELECT COUNT(*) FROM ({plans.ORDER_LINES_DISTINCT_SQL})").fetchall()[0][0]
    assert distinct.count() == want


def test_order_totals_plan_has_partial_aggregate(spark, sf001):
    plan = jobs.orders_in_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    top = jobs.top_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_group_apply_matches_order_totals_on_odd_rows(spark, odd):
    got = rows_of(jobs.order_group_apply(spark, odd))
    want = rows_of(order_totals(spark.read.parquet(f"{odd}/order_lines.parquet")))
    assert_close_rows(got, want, rel=1e-7)
    assert not any(isinstance(r[1], float) and math.isnan(r[1]) for r in got)


def test_many_bands_match_sums_by_hand(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    bands = [(f"b{i}", float(i * 250), float(i * 250 + 900)) for i in range(-4, 60)]
    bands += [("empty", 7.0, 3.0), ("point", 0.0, 0.0), ("all", -1e300, 1e300)]
    totals = [r.Total for r in order_totals(lines).collect()]
    want = [(n, lo, hi, sum(lo <= t <= hi for t in totals), math.fsum(t for t in totals if lo <= t <= hi))
            for n, lo, hi in bands]
    assert_close_rows(rows_of(plans.order_total_bands(lines, bands)), want, rel=1e-7)


def test_group_apply_takes_any_function(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").where("Quantity IS NOT NULL").repartition(7)
    for function, name in (("max", "max"), ("median", "median"), ("mean", "avg")):
        got = plans.order_group_apply(lines, lambda g, f=function: float(getattr(g["Quantity"], f)()))
        want = lines.where("OrderID IS NOT NULL").groupBy("OrderID").agg(
            F.expr(f"CAST({name}(Quantity) AS double)"))
        assert_close_rows(rows_of(got), rows_of(want), rel=1e-9)
