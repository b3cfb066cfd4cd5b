"""Music-store style database: customers, invoices and invoice lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.aggregates import customer_invoice_totals
from ledgerlake.operators.ranking import check_count, first_rows
from ledgerlake.sinks import write_table
from ledgerlake.sources.sqlite import received_table

CUSTOMER_TOTALS_SQL = """
WITH spent AS (
    SELECT CustomerId, count(*) AS invoices, sum(Total) AS TotalPurchase
    FROM store_invoices GROUP BY CustomerId)
SELECT CustomerId, FirstName || ' ' || LastName AS CustomerName, invoices, TotalPurchase
FROM spent JOIN store_customers USING (CustomerId)
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CustomerId, CustomerName, TotalPurchase FROM ({CUSTOMER_TOTALS_SQL}) t
ORDER BY TotalPurchase DESC NULLS LAST, CustomerId
LIMIT 5
"""

INVOICE_TOTAL_RECONCILIATION_SQL = """
WITH sums AS (SELECT InvoiceId, SUM(UnitPrice * Quantity) AS s FROM invoice_lines GROUP BY 1)
SELECT i.InvoiceId, i.CustomerId, i.Total, COALESCE(s.s, 0.0) AS line_sum,
       i.Total - COALESCE(s.s, 0.0) AS difference
FROM store_invoices i LEFT JOIN sums s ON i.InvoiceId = s.InvoiceId
WHERE i.Total IS NULL OR abs(i.Total - COALESCE(s.s, 0.0)) > 0.005
"""

CUSTOMER_SPEND_FROM_LINES_SQL = """
SELECT i.CustomerId, COUNT(DISTINCT l.InvoiceId) AS invoices, COUNT(*) AS lines,
       SUM(l.UnitPrice * l.Quantity) AS line_spend
FROM invoice_lines l
JOIN store_invoices i ON l.InvoiceId = i.InvoiceId
JOIN store_customers c ON i.CustomerId = c.CustomerId
GROUP BY i.CustomerId
"""

# Example of caller-written SQL for run_store_sql: spend per billing country
# since a given date, for countries with at least a minimum number of invoices.
COUNTRY_SPEND_SQL = """
SELECT i.BillingCountry AS country,
       COUNT(*) AS invoices,
       COUNT(DISTINCT i.CustomerId) AS customers,
       SUM(i.Total) AS spend
FROM {invoices} i
JOIN {customers} c ON c.CustomerId = i.CustomerId
WHERE i.InvoiceDate >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY i.BillingCountry
HAVING COUNT(*) >= :min_invoices
ORDER BY spend DESC NULLS LAST, country
"""

COUNTRY_SPEND_DUCKDB_SQL = """
SELECT i.BillingCountry AS country, COUNT(*) AS invoices,
       COUNT(DISTINCT i.CustomerId) AS customers, SUM(i.Total) AS spend
FROM store_invoices i JOIN store_customers c ON c.CustomerId = i.CustomerId
WHERE i.InvoiceDate >= TIMESTAMP '2021-01-01'
GROUP BY i.BillingCountry
HAVING COUNT(*) >= 10
ORDER BY spend DESC NULLS LAST, country
"""

# Tables of a branch store's database file, with the columns to read and their types.
BRANCH_TABLES = {
    "Customer": {"CustomerId": "bigint", "FirstName": "string", "LastName": "string",
                 "Country": "string"},
    "Invoice": {"InvoiceId": "bigint", "CustomerId": "bigint", "InvoiceDate": "string",
                "BillingCountry": "string", "Total": "double"},
    "InvoiceLine": {"InvoiceLineId": "bigint", "InvoiceId": "bigint", "TrackId": "bigint",
                    "UnitPrice": "double", "Quantity": "bigint"},
}

# The first :n customers of each file by invoice total; a negative :n gives all.
BRANCH_TOP_CUSTOMERS_SQL = """
WITH spent AS (
    SELECT db_id, CustomerId, SUM(Total) AS TotalPurchase
    FROM {Invoice} WHERE CustomerId IS NOT NULL GROUP BY db_id, CustomerId),
ranked AS (
    SELECT db_id, CustomerId, FirstName || ' ' || LastName AS CustomerName, TotalPurchase,
           ROW_NUMBER() OVER (PARTITION BY db_id
                              ORDER BY ROUND(TotalPurchase, 2) DESC NULLS LAST, CustomerId) AS place
    FROM spent JOIN {Customer} USING (db_id, CustomerId))
SELECT db_id, CAST(place AS BIGINT) AS place, CustomerId, CustomerName, TotalPurchase
FROM ranked WHERE :n < 0 OR place <= :n
"""

CUSTOMER_SPEND_ALERTS_SQL = """
WITH spent AS (
    SELECT CustomerId, InvoiceId, InvoiceDate, COUNT(*) OVER w AS invoices,
           COALESCE(SUM(CASE WHEN isnan(Total) THEN NULL ELSE Total END) OVER w, 0) AS TotalPurchase
    FROM store_invoices WHERE CustomerId IS NOT NULL
    WINDOW w AS (PARTITION BY CustomerId ORDER BY InvoiceDate, InvoiceId ROWS UNBOUNDED PRECEDING)
), first AS (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY InvoiceDate, InvoiceId) AS nth
    FROM spent WHERE round(TotalPurchase, 2) > 100
)
SELECT CustomerId, FirstName || ' ' || LastName AS CustomerName, InvoiceId, InvoiceDate, invoices, TotalPurchase
FROM first JOIN store_customers USING (CustomerId) WHERE nth = 1
"""


def query_branches(files: DataFrame, sql: str, args: Mapping[str, object] | None = None
                   ) -> DataFrame:
    """Run caller-written SQL over the tables in every received database file.

    ``{Customer}``, ``{Invoice}`` and ``{InvoiceLine}`` name the tables, each with the file's
    ``db_id``; see :func:`run_store_sql` for parameters. Tables that the SQL leaves out are
    not read.
    """
    tables = {name: received_table(files, name, columns) for name, columns in BRANCH_TABLES.items()
              if f"{{{name}}}" in sql}
    return run_store_sql(files.sparkSession, sql, tables, args)


def branch_top_customers(files: DataFrame, n: int = 10) -> DataFrame:
    """Each file's first ``n`` customers by invoice total; 0 gives none, a negative n all."""
    return query_branches(files, BRANCH_TOP_CUSTOMERS_SQL, {"n": check_count(n, "N")})


def customer_totals(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """(CustomerId, CustomerName, invoices, TotalPurchase) per customer with invoices."""
    return customer_invoice_totals(customers, invoices)


def write_customer_totals(customers: DataFrame, invoices: DataFrame, path: str) -> DataFrame:
    return write_table(customer_totals(customers, invoices), path, sort_key="CustomerId")


def top_customers(customers: DataFrame, invoices: DataFrame, n: int) -> DataFrame:
    """The first ``n`` customers by TotalPurchase (desc, nulls last, ties by id).

    n = 0 gives no rows; a negative n gives every matched customer.
    """
    n = check_count(n, "N")
    totals = customer_invoice_totals(customers, invoices).drop("invoices")
    return first_rows(totals, [F.col("TotalPurchase").desc_nulls_last(),
                               F.col("CustomerId").asc()], n)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` stored rows, in no stated order; a negative n returns all rows.

    ``limit`` stops the scan early: only the first splits are read.
    """
    n = check_count(n, "n")
    return df if n < 0 else df.limit(n)


def invoice_line_sums(lines: DataFrame) -> DataFrame:
    """(InvoiceId, line_sum, lines) with line_sum = sum of UnitPrice x Quantity."""
    return lines.groupBy("InvoiceId").agg(
        F.sum(F.col("UnitPrice") * F.col("Quantity")).alias("line_sum"),
        F.count(F.lit(1)).alias("lines"))


def reconcile_invoice_totals(invoices: DataFrame, lines: DataFrame,
                             tolerance: float = 0.005) -> DataFrame:
    """Invoices whose Total is null or differs from the sum of their lines by > tolerance.

    Lines are reduced to one row per invoice before the join; lines of unknown
    invoices fall away in the left join from the invoice side.
    """
    sums = invoice_line_sums(lines).select("InvoiceId", "line_sum")
    joined = (invoices.select("InvoiceId", "CustomerId", "Total")
              .join(sums, "InvoiceId", "left")
              .withColumn("line_sum", F.coalesce(F.col("line_sum"), F.lit(0.0))))
    return (joined
            .withColumn("difference", F.col("Total") - F.col("line_sum"))
            .where(F.col("Total").isNull() | (F.abs(F.col("difference")) > F.lit(tolerance)))
            .select("InvoiceId", "CustomerId", "Total", "line_sum", "difference"))


def customer_spend_from_lines(customers: DataFrame, invoices: DataFrame, lines: DataFrame
                              ) -> DataFrame:
    """Per customer with matched lines: distinct invoices, lines and summed line amounts.

    Lines are first reduced per invoice, so each invoice reaches the customer
    aggregate once and the distinct count becomes a plain count.
    """
    per_invoice = invoice_line_sums(lines)
    known = customers.select("CustomerId")
    return (per_invoice
            .join(invoices.select("InvoiceId", "CustomerId")
                  .where(F.col("CustomerId").isNotNull()), "InvoiceId", "inner")
            .join(known, "CustomerId", "left_semi")
            .groupBy("CustomerId")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("lines").alias("lines"),
                 F.sum("line_sum").alias("line_spend")))


def run_store_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                  args: Mapping[str, object] | None = None) -> DataFrame:
    """Run caller-written Spark SQL over named DataFrames with bound parameters.

    ``{name}`` in the text refers to ``tables[name]``; ``:param`` markers take
    values from ``args``. Values are bound, never pasted into the text, and the
    DataFrames are registered under generated names, so concurrent calls do not
    clash on view names.
    """
    return spark.sql(sql, args=dict(args or {}), **dict(tables))
