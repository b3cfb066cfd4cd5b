"""Order and product revenue over the ``order_lines`` table.

Line total = UnitPrice x Quantity x (1 - Discount). A line with any of the
three null or NaN contributes nothing; an order or product whose lines all
lack a total sums to 0. Rows with a null OrderID take part in product figures
only. Repeated rows each count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.sales import line_total, present
from ledgerlake.operators.aggregates import order_totals, product_totals, with_line_total
from ledgerlake.operators.grouped import reduce_groups
from ledgerlake.operators.heavy_hitters import heavy_hitters
from ledgerlake.operators.ranges import exact_quantiles, range_totals
from ledgerlake.operators.ranking import check_count, check_number, top_k
from ledgerlake.sinks import path_exists, write_table

# Reference SQL (DuckDB) for the jobs below, with their default parameters.
ORDER_TOTALS_SQL = """
SELECT OrderID,
       COALESCE(SUM(CASE WHEN isnan(UnitPrice) OR isnan(Discount) THEN NULL
                         ELSE UnitPrice * Quantity * (1 - Discount) END), 0.0) AS Total
FROM order_lines
WHERE OrderID IS NOT NULL
GROUP BY OrderID
"""

ORDERS_IN_RANGE_SQL = f"""
SELECT OrderID, Total FROM ({ORDER_TOTALS_SQL}) t
WHERE Total BETWEEN 5000 AND 10000
ORDER BY Total, OrderID
"""

ORDER_IDS_IN_RANGE_SQL = f"""
SELECT OrderID FROM ({ORDER_TOTALS_SQL}) t
WHERE Total BETWEEN 5000 AND 10000
ORDER BY OrderID
"""

PRODUCT_TOTALS_SQL = """
SELECT ProductID,
       COALESCE(SUM(CASE WHEN isnan(UnitPrice) OR isnan(Discount) THEN NULL
                         ELSE UnitPrice * Quantity * (1 - Discount) END), 0.0) AS Total,
       COUNT(*) AS lines
FROM order_lines
GROUP BY ProductID
"""

TOP_PRODUCTS_SQL = f"""
SELECT ProductID, Total FROM ({PRODUCT_TOTALS_SQL}) t
ORDER BY Total DESC, ProductID
LIMIT 3
"""

LINE_TOTALS_SQL = """
SELECT *, CASE WHEN isnan(UnitPrice) OR isnan(Discount) THEN NULL
               ELSE UnitPrice * Quantity * (1 - Discount) END AS Total
FROM order_lines
"""

ORDER_LINES_DISTINCT_SQL = "SELECT DISTINCT * FROM order_lines"

ORDER_LINES_QUARANTINE_SQL = """
SELECT *, CASE WHEN OrderID IS NULL THEN 'missing_order'
               WHEN UnitPrice IS NULL OR isnan(UnitPrice) THEN 'missing_price'
               WHEN Quantity IS NULL THEN 'missing_quantity'
               WHEN Discount IS NULL OR isnan(Discount) THEN 'missing_discount'
               WHEN Discount < 0 OR Discount > 1 THEN 'bad_discount'
          END AS reason
FROM order_lines
"""

DEFAULT_BANDS = (
    ("returns", -1e18, 0.0),
    ("small", 0.0, 1000.0),
    ("medium", 1000.0, 5000.0),
    ("large", 5000.0, 20000.0),
    ("huge", 20000.0, 1e18),
    ("mid_overlap", 2500.0, 7500.0),
    ("impossible", 10.0, 5.0),
)

ORDER_TOTAL_BANDS_SQL = f"""
WITH totals AS ({ORDER_TOTALS_SQL}),
bands(band, lo, hi) AS (VALUES {", ".join(f"('{n}', {lo!r}::DOUBLE, {hi!r}::DOUBLE)"
                                          for n, lo, hi in DEFAULT_BANDS)})
SELECT band, lo, hi, COUNT(Total) AS orders, COALESCE(SUM(Total), 0.0) AS total
FROM bands LEFT JOIN totals ON Total BETWEEN lo AND hi
GROUP BY band, lo, hi
"""

DEFAULT_SHARES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

ORDER_TOTAL_QUANTILES_SQL = f"""
WITH ranked AS (
    SELECT Total, row_number() OVER (ORDER BY Total) AS place, COUNT(*) OVER () AS n
    FROM ({ORDER_TOTALS_SQL}) t
), shares AS (SELECT unnest([{", ".join(map(str, DEFAULT_SHARES))}]::DECIMAL(4, 3)[]) AS share)
SELECT CAST(share AS DOUBLE) AS share, place, Total
FROM ranked JOIN shares ON place = greatest(1, CAST(ceil(share * n) AS BIGINT))
"""


def orders_in_range(lines: DataFrame, lo, hi, ascending: bool = True) -> DataFrame:
    """Orders whose total lies in [lo, hi], sorted by total then OrderID.

    The range filter applies to the aggregate, so it stays above the sum.
    """
    lo, hi = check_number(lo, "lo"), check_number(hi, "hi")
    if not isinstance(ascending, bool):
        raise TypeError(f"ascending must be a bool, got {ascending!r}")
    total = F.col("Total").asc() if ascending else F.col("Total").desc()
    return (order_totals(lines).where(F.col("Total").between(lo, hi))
            .orderBy(total, F.col("OrderID").asc()))


def order_ids_in_range(lines: DataFrame, lo, hi) -> DataFrame:
    """Ids of the orders whose total lies in [lo, hi], ascending."""
    return (orders_in_range(lines, lo, hi).select("OrderID").orderBy("OrderID"))


def top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the largest total, ties by smaller ProductID."""
    totals = product_totals(lines, with_lines=False)
    return top_k(totals, [F.col("Total").desc(), F.col("ProductID").asc()], k)


def approx_top_products(lines: DataFrame, k: int = 3, error: float = 0.01) -> DataFrame:
    """Top-k products by revenue in one pass over the lines, with fixed memory in every task.

    Reported totals are within ``error`` of the exact ones, and no product left out sells more
    than the last one here by a larger share. Revenue spread too evenly for that is summed
    exactly instead. Lines without a product are left out.
    """
    k = max(check_count(k, "k"), 0)
    found = heavy_hitters(lines, "ProductID", line_total(), k, error)
    if found is None:
        return top_products(lines.where("ProductID IS NOT NULL"), k)
    return lines.sparkSession.createDataFrame([(r.key, r.total) for r in found], "ProductID bigint, Total double")


def line_totals(lines: DataFrame) -> DataFrame:
    """Every line, repeats included, with its Total (null when it has none)."""
    return with_line_total(lines)


def order_totals_table(lines: DataFrame, path: str) -> DataFrame:
    """Write (OrderID, Total) to ``path``, files sorted by OrderID, and return it."""
    return write_table(order_totals(lines), path, sort_key="OrderID")


def product_totals_table(lines: DataFrame, path: str) -> DataFrame:
    """Write (ProductID, Total, lines) to ``path`` and return it."""
    return write_table(product_totals(lines), path, sort_key="ProductID")


def order_total_bands(lines: DataFrame, bands: Sequence[tuple[str, float, float]] = DEFAULT_BANDS
                      ) -> DataFrame:
    """Count and sum of order totals for each closed band; bands may overlap.

    The work doesn't grow with the number of orders times that of bands.
    """
    names = [name for name, _, _ in bands]
    if len(set(names)) != len(names):
        raise ValueError("band names must be unique")
    checked = [(str(n), check_number(lo, f"{n}.lo"), check_number(hi, f"{n}.hi"))
               for n, lo, hi in bands]
    table = lines.sparkSession.createDataFrame(
        [(i, *band) for i, band in enumerate(checked)], "id int, band string, lo double, hi double")
    sums = range_totals(order_totals(lines), "Total", [(lo, hi) for _, lo, hi in checked])
    return table.join(sums, "id", "left").select(
        "band", "lo", "hi", F.coalesce("n", F.lit(0)).alias("orders"),
        F.coalesce("total", F.lit(0.0)).alias("total"))


def order_total_quantiles(lines: DataFrame, shares: Sequence[float] = DEFAULT_SHARES) -> DataFrame:
    """The order total at each share of all orders, to choose sensible bounds for a range.

    ``place`` is the order's place by ascending total: the share of the number of orders,
    rounded up, and at least 1. Totals are exact, and nothing is interpolated.
    """
    found = exact_quantiles(order_totals(lines), "Total", shares)
    return lines.sparkSession.createDataFrame(found, "share double, place bigint, Total double")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with exact repeats removed; null equals null and NaN equals NaN."""
    return lines.dropDuplicates()


def quarantine_reason():
    """The first failing check of a sales line, or null for a valid line.

    Negative and zero quantities are valid (returns); OrderDate is not checked.
    """
    return (F.when(F.col("OrderID").isNull(), F.lit("missing_order"))
            .when(~present("UnitPrice"), F.lit("missing_price"))
            .when(F.col("Quantity").isNull(), F.lit("missing_quantity"))
            .when(~present("Discount"), F.lit("missing_discount"))
            .when((F.col("Discount") < 0) | (F.col("Discount") > 1), F.lit("bad_discount")))


def with_quarantine_reason(lines: DataFrame) -> DataFrame:
    """Every line plus the first failing check as ``reason`` (null when valid)."""
    return lines.withColumn("reason", quarantine_reason())


def split_quarantine(lines: DataFrame, root: str) -> DataFrame:
    """Write valid lines to ``root/valid`` and rejected ones, with reason, to ``root/rejected``.

    One scan and one write job: rows are routed by a partition column, so the
    two tables are the two partitions of a single write.
    """
    tagged = with_quarantine_reason(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    tagged.write.partitionBy("outcome").parquet(root)
    spark = lines.sparkSession
    if not (path_exists(spark, f"{root}/outcome=valid")
            or path_exists(spark, f"{root}/outcome=rejected")):
        return spark.createDataFrame([], with_quarantine_reason(lines).schema)
    return spark.read.schema(tagged.schema).parquet(root).select(*lines.columns, "reason")


def sum_line_totals(group: pd.DataFrame) -> float:
    """Sum of discounted line totals of a batch of one order's lines (NaN and null skipped)."""
    price = group["UnitPrice"].to_numpy(dtype="float64", na_value=np.nan)
    quantity = group["Quantity"].to_numpy(dtype="float64", na_value=np.nan)
    discount = group["Discount"].to_numpy(dtype="float64", na_value=np.nan)
    return float(np.nansum(price * quantity * (1.0 - discount)))


def order_group_apply(lines: DataFrame,
                      function: Callable[[pd.DataFrame], float] = sum_line_totals,
                      combine: Callable[[pd.Series], float] | None = None,
                      value_type: str = "double",
                      columns: Sequence[str] | None = ("UnitPrice", "Quantity", "Discount")
                      ) -> DataFrame:
    """Reduce all lines of each order to one value with a caller-supplied function.

    By default the value is the order's discounted total. With ``combine``, ``function`` sees
    parts of an order; see :func:`ledgerlake.operators.grouped.reduce_groups`.
    """
    return reduce_groups(lines, "OrderID", function, combine, value_type, value_name="value",
                         columns=list(columns) if columns else None)


def merge_order_totals(store, lines_batch: DataFrame, batch_id) -> bool:
    """Add one batch of sales lines into the stored (OrderID, Total) table.

    New orders are inserted and existing ones get their total increased. The
    batch is reduced to one row per order before it meets the stored table,
    and ``store`` (a KeyedTable on OrderID) applies each batch id at most once
    and rewrites only the key ranges the batch touches, so a batch re-run after
    a stop is not counted twice and a merge costs work in proportion to it.
    """
    if store.has_batch(batch_id):
        return False

    def combine(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        if old is None:
            return batch
        return (old.unionByName(batch).groupBy("OrderID")
                .agg(F.sum("Total").alias("Total")))

    return store.merge(batch_id, order_totals(lines_batch), combine)


ORDER_TOTALS_DDL = "OrderID bigint, Total double"


MONTHLY_TOP_PRODUCTS_SQL = """
WITH monthly AS (
  SELECT date_trunc('month', OrderDate) AS month, ProductID,
         COALESCE(SUM(CASE WHEN isnan(UnitPrice) OR isnan(Discount) THEN NULL
                           ELSE UnitPrice * Quantity * (1 - Discount) END), 0.0) AS Total
  FROM order_lines WHERE OrderDate IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY Total DESC, ProductID) AS rank
  FROM monthly)
SELECT month, rank, ProductID, Total FROM ranked WHERE rank <= 3
ORDER BY month, rank
"""


def monthly_top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each calendar month of OrderDate.

    Columns: month (first instant of the month), rank (1..k), ProductID,
    Total. Lines without an OrderDate belong to no month. Revenue is first
    summed per (month, product) with a partial aggregate, so the ranking
    window sees one row per product and month; the window is partitioned by
    month, so months are ranked in parallel and none holds raw lines.
    """
    k = check_count(k, "k")
    date = F.col("OrderDate")
    # Built from year and month so the result does not depend on the session time zone.
    month = F.make_timestamp_ntz(F.year(date), F.month(date), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0))
    per_month = (lines.where(F.col("OrderDate").isNotNull())
                 .groupBy(month.alias("month"), "ProductID")
                 .agg(F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("Total")))
    rank = F.row_number().over(Window.partitionBy("month")
                               .orderBy(F.col("Total").desc(), F.col("ProductID").asc()))
    return (per_month.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("bigint").alias("rank"), "ProductID", "Total")
            .orderBy("month", "rank"))
