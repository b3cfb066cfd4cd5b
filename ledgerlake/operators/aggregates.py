"""Keyed sums over sales lines and invoices.

All sums here are algebraic, so Spark plans a partial aggregate before the
shuffle: a hot key (one product on a tenth of all lines, one customer with most
invoices) collapses to one row per map task and cannot skew the reduce side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.records import full_name
from ledgerlake.functions.sales import line_total


def with_line_total(lines: DataFrame, name: str = "Total") -> DataFrame:
    """Every line with its discounted total added; the input columns are untouched."""
    return lines.withColumn(name, line_total())


def keyed_totals(lines: DataFrame, key: str, drop_null_keys: bool, count_name: str | None = None
                 ) -> DataFrame:
    """Sum of line totals per ``key``; a key whose lines all lack a total sums to 0."""
    if drop_null_keys:
        lines = lines.where(F.col(key).isNotNull())
    aggs = [F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("Total")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return lines.groupBy(key).agg(*aggs)


def order_totals(lines: DataFrame) -> DataFrame:
    """(OrderID, Total) for every non-null OrderID; repeated lines each count."""
    return keyed_totals(lines, "OrderID", drop_null_keys=True)


def product_totals(lines: DataFrame, with_lines: bool = True) -> DataFrame:
    """(ProductID, Total[, lines]) over all lines, including those with no OrderID."""
    return keyed_totals(lines, "ProductID", drop_null_keys=False,
                        count_name="lines" if with_lines else None)


def customer_invoice_totals(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per customer with at least one invoice: name, invoice count and summed Total.

    Invoices are reduced to one row per CustomerId before the join, so the join
    sees one row per customer on both sides whatever the purchase skew.
    CustomerName is null when either name part is; TotalPurchase is null when
    every Total of the customer is null.
    """
    per_customer = (invoices.where(F.col("CustomerId").isNotNull())
                    .groupBy("CustomerId")
                    .agg(F.count(F.lit(1)).alias("invoices"),
                         F.sum("Total").alias("TotalPurchase")))
    names = customers.select("CustomerId", full_name().alias("CustomerName"))
    return (per_customer.join(names, "CustomerId", "inner")
            .select("CustomerId", "CustomerName", "invoices",
                    F.col("TotalPurchase").cast("double").alias("TotalPurchase")))
