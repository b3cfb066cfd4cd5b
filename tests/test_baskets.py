"""Companion products and the product sales report against SQL."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import baskets, products
from support import assert_close_rows, duck, duck_rows, rows_of


@pytest.mark.parametrize("wide", [1000, 4])
def test_bought_together_matches_sql(spark, odd, wide):
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    assert_close_rows(rows_of(baskets.bought_together(lines, 3, wide)),
                      duck_rows(duck(odd), baskets.BOUGHT_TOGETHER_SQL))


def test_one_wide_order_gives_no_pair_for_every_two_products(spark):
    lines = spark.range(20_000).selectExpr("1L AS OrderID", "id AS ProductID").union(
        spark.sql("SELECT * FROM VALUES (2L, 7L), (2L, 9000L), (NULL, 3L) AS t(OrderID, ProductID)"))
    found = {(r[0], r[2]): r[1::2] for r in rows_of(baskets.bought_together(lines, 2))}
    assert len(found) == 40_000
    assert found[7, 1] == (9000, 2) and found[7, 2] == (0, 1)
    assert found[0, 1] == (1, 1) and found[0, 2] == (2, 1)
    assert rows_of(baskets.bought_together(lines, 0)) == []


def test_more_pairs_are_counted_in_more_tasks(spark):
    lines = spark.range(1500 * 50).selectExpr("id % 1500 AS OrderID", "id DIV 1500 AS ProductID")
    names = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ("1", "false")):
            spark.conf.set(name, value)
        found = baskets.bought_together(lines)
        assert spark.conf.get(names[0]) == "1"
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert len(found.inputFiles()) > 1
    assert found.where("orders = 1500 AND share = 1").count() == 150


def test_product_sales_report_matches_sql(spark, odd):
    report = rows_of(jobs.product_sales_report(spark, odd))
    assert_close_rows(report, duck_rows(duck(odd), products.PRODUCT_SALES_REPORT_SQL))
    assert sum(r[5] for r in report) == spark.read.parquet(f"{odd}/order_lines.parquet").count()
