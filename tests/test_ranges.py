"""Heavy hitters, range sums and quantiles against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import assert_close_rows, duck, duck_rows, rows_of

from ledgerlake import jobs
from ledgerlake.operators.heavy_hitters import Summary, heavy_hitters
from ledgerlake.operators.ranges import exact_quantiles, range_totals
from ledgerlake.plans import orders


def test_a_summary_keeps_its_bound():
    rng, summary, true = np.random.default_rng(1), Summary(50), Counter()
    for _ in range(40):
        keys, weights = rng.zipf(1.4, 300) % 5000, rng.random(300)
        summary.add(keys, weights)
        for key, weight in zip(keys.tolist(), weights.tolist(), strict=True):
            true[key] += weight
    summary.settle()
    assert len(summary.keys) <= 50 and 0 < summary.error <= sum(true.values()) / 50
    held = dict(zip(summary.keys.tolist(), summary.sums.tolist(), strict=True))
    assert all(-1e-9 <= w - held.get(key, 0) <= summary.error + 1e-9 for key, w in true.items())


@pytest.mark.parametrize("kind", ["long", "string"])
def test_heavy_hitters_keep_their_bound_or_say_so(spark, kind):
    # A few products sell most; a long tail of others, and some returns, make up the rest.
    rows = spark.range(200_000, numPartitions=5).select(
        F.when(F.col("id") % 2 == 0, F.col("id") % 5).otherwise(F.col("id")).cast(kind).alias("key"),
        F.when(F.col("id") % 7 == 0, -0.5).otherwise(F.col("id") % 5 + 1.0).alias("w"))
    exact = rows.groupBy("key").agg(F.sum("w").alias("total")).orderBy(F.desc("total")).limit(5).collect()
    found = heavy_hitters(rows, "key", F.col("w"), 5, 0.1, size=2000)
    assert {r.key for r in found} == {r.key for r in exact}
    assert all(a.total == pytest.approx(b.total, rel=0.1) for a, b in zip(found, exact, strict=True))
    assert heavy_hitters(rows, "key", F.col("w"), 50, 0.1, size=2000) is None
    assert heavy_hitters(rows.limit(0), "key", F.col("w"), 5) == []


def test_approximate_top_products(spark, sf001):
    con, k = duck(sf001), 20
    exact = dict(duck_rows(con, orders.PRODUCT_TOTALS_SQL.replace(", COUNT(*) AS lines", "").replace(
        ",\n       COUNT(*) AS lines", "")))
    least = sorted(exact.values())[-k]
    found = rows_of(orders.approx_top_products(spark.read.parquet(f"{sf001}/order_lines.parquet"), k))
    assert len({p for p, _ in found}) == k and [t for _, t in found] == sorted((t for _, t in found), reverse=True)
    for product, total in found:
        assert exact[product] >= 0.99 * least and total == pytest.approx(exact[product], rel=0.01)
    few = spark.createDataFrame([(1, 5, 2.0, 1, 0.0, None), (1, 6, None, 1, 0.0, None), (1, 7, 1.0, -3, 0.0, None)],
                                "OrderID long, ProductID long, UnitPrice double, Quantity long, Discount double, OrderDate timestamp")
    assert rows_of(orders.approx_top_products(few)) == [(5, 2.0), (6, 0.0), (7, -3.0)]
    assert orders.approx_top_products(few, 0).count() == 0


def test_thousands_of_ranges(spark):
    rng = random.Random(6)
    values = [rng.choice([rng.randrange(-50, 50) / 4, rng.gauss(0, 1e6), -0.0, math.inf]) for _ in range(3000)]
    values += [None, math.nan]
    picked = [v for v in values if v is not None]
    ranges = [tuple(rng.choice([*picked[:50], -math.inf, math.inf, rng.gauss(0, 9)]) for _ in "ab") for _ in range(2000)]
    ranges = [r for r in ranges if not any(map(math.isnan, r))]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.id: (r.n, r.total) for r in range_totals(table, "v", ranges).collect()}
    for i, (lo, hi) in enumerate(ranges):
        inside = [v for v in picked if lo <= v <= hi]
        assert got.get(i, (0, 0)) == (len(inside), pytest.approx(sum(inside), rel=1e-9, abs=1e-6))


def test_quantiles_are_exact(spark, sf001):
    got = rows_of(jobs.order_total_quantiles(spark, sf001))
    assert_close_rows(got, duck_rows(duck(sf001), orders.ORDER_TOTAL_QUANTILES_SQL))
    rng = random.Random(7)
    values = [rng.choice([1.0, -0.0, 2.5, rng.random() * 10.0 ** rng.randrange(-300, 300)]) for _ in range(5000)]
    table = spark.createDataFrame([(v,) for v in [*values, None, math.nan]], "v double")
    shares = [0, 1, 0.07, 0.29, 0.5, 0.5, 0.9999]
    ranked = sorted(values)
    for share, place, value in exact_quantiles(table, "v", shares):
        assert place == max(1, math.ceil(round(share * 5000, 6))) and value == ranked[place - 1]
    assert exact_quantiles(table.limit(0), "v", shares) == []
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(table, "v", [1.5])
