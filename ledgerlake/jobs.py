"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads its tables from ``folder`` (``<folder>/<table>.parquet``), applies
its plan with default parameters and returns the result DataFrame. Jobs whose
result is a stored table write it under a fresh folder below
``spark.checkpoint.dir`` and return the table as read back.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import baskets
from ledgerlake.plans import equations as equation_plans
from ledgerlake.plans import files as file_plans
from ledgerlake.plans import grid as grid_plans
from ledgerlake.plans import orders as order_plans
from ledgerlake.plans import products as product_plans
from ledgerlake.plans import store as store_plans
from ledgerlake.plans import translation as translation_plans
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table
from ledgerlake.sources.sales_files import file_summary
from ledgerlake.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


# --- order lines -------------------------------------------------------------

def orders_in_range(spark: SparkSession, folder: str, lo: float = 5000.0, hi: float = 10000.0,
                    ascending: bool = True) -> DataFrame:
    """Orders whose discounted total lies in [lo, hi], sorted by total then id."""
    return order_plans.orders_in_range(_lines(spark, folder), lo, hi, ascending)


def order_ids_in_range(spark: SparkSession, folder: str, lo: float = 5000.0,
                       hi: float = 10000.0) -> DataFrame:
    """Ids of the orders whose discounted total lies in [lo, hi], ascending."""
    return order_plans.order_ids_in_range(_lines(spark, folder), lo, hi)


def top_products(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k products with the highest discounted revenue."""
    return order_plans.top_products(_lines(spark, folder), k)


def approx_top_products(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """About the top-k products by revenue, from summaries of fixed size."""
    return order_plans.approx_top_products(_lines(spark, folder), k)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Discounted total per order, written as a table keyed by OrderID."""
    return order_plans.order_totals_table(_lines(spark, folder),
                                          work_folder(spark, "order_totals"))


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per product, written as a table keyed by ProductID."""
    return order_plans.product_totals_table(_lines(spark, folder),
                                            work_folder(spark, "product_totals"))


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with its discounted line total."""
    return order_plans.line_totals(_lines(spark, folder))


def order_total_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts and sums for a set of closed total ranges."""
    return order_plans.order_total_bands(_lines(spark, folder))


def order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quantiles of order totals."""
    return order_plans.order_total_quantiles(_lines(spark, folder))


def order_lines_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with exact repeats removed."""
    return order_plans.distinct_lines(_lines(spark, folder))


def order_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines split into valid and rejected tables, with a reason."""
    return order_plans.split_quarantine(_lines(spark, folder),
                                        work_folder(spark, "order_lines_quarantine"))


def order_group_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's lines reduced by a user function (default: its total)."""
    return order_plans.order_group_apply(_lines(spark, folder))


# --- product records ------------------------------------------------------------

def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_records")


def product_sort_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Product records by price, highest first, with their position."""
    return product_plans.sort_by_price(_products(spark, folder))


def product_listing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Product records as tab-separated lines, written as text in seq order."""
    return product_plans.write_listing(_products(spark, folder),
                                       work_folder(spark, "product_listing_text"))


def append_product_records(spark: SparkSession, folder: str) -> DataFrame:
    """Product table with a new record for every sold but unlisted product."""
    return product_plans.write_appended(_products(spark, folder), _lines(spark, folder),
                                        work_folder(spark, "append_product_records"))


def update_product_field(spark: SparkSession, folder: str, target: int = 777,
                         new_name: str | None = "Renamed product") -> DataFrame:
    """Product records with the name of every record of one id replaced."""
    return product_plans.update_name(_products(spark, folder), target, new_name)


# --- numeric grid and equations ---------------------------------------------------

def fill_mean_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric grid with missing values replaced by column means."""
    return grid_plans.fill_mean(read_table(spark, folder, "number_grid"))


def column_means_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every numeric grid column, missing values skipped."""
    return grid_plans.column_means(read_table(spark, folder, "number_grid"))


def drop_empty_grid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric grid without the rows in which every value is missing."""
    return grid_plans.drop_all_missing(read_table(spark, folder, "number_grid"))


def solve_linear_equations(spark: SparkSession, folder: str) -> DataFrame:
    """Solution status and root of a*x + b = 0 for every row."""
    return equation_plans.solve_linear(read_table(spark, folder, "linear_equations"))


# --- store database -------------------------------------------------------------------

def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_customers")


def _invoices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_invoices")


def _invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def top_customers(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n customers with the largest invoice total, with full names."""
    return store_plans.top_customers(_customers(spark, folder), _invoices(spark, folder), n)


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice count and total per customer, written as a table."""
    return store_plans.write_customer_totals(_customers(spark, folder), _invoices(spark, folder),
                                             work_folder(spark, "customer_totals"))


def invoice_line_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Up to n stored invoice lines."""
    return store_plans.preview(_invoice_lines(spark, folder), n)


def invoice_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose stored total is missing or differs from their lines."""
    return store_plans.reconcile_invoice_totals(_invoices(spark, folder),
                                                _invoice_lines(spark, folder))


def customer_spend_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, spend recomputed from invoice lines."""
    return store_plans.customer_spend_from_lines(_customers(spark, folder),
                                                 _invoices(spark, folder),
                                                 _invoice_lines(spark, folder))


def store_sql_query(spark: SparkSession, folder: str, since: str = "2021-01-01",
                    min_invoices: int = 10) -> DataFrame:
    """Spend per billing country since a date, through parameterised SQL."""
    return store_plans.run_store_sql(
        spark, store_plans.COUNTRY_SPEND_SQL,
        {"invoices": _invoices(spark, folder), "customers": _customers(spark, folder),
         "invoice_lines": _invoice_lines(spark, folder)},
        {"since": datetime.date.fromisoformat(since).isoformat(), "min_invoices": min_invoices})


# --- translation ------------------------------------------------------------------------

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "translation_requests")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "translation_replies")


def _languages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "languages")


def translation_request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON body sent to the translation service for each request."""
    return translation_plans.request_bodies(_requests(spark, folder))


def translation_reply_content(spark: SparkSession, folder: str) -> DataFrame:
    """Translated text, or an explanation, from every logged reply."""
    return translation_plans.reply_contents(_replies(spark, folder))


def translation_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with normalised codes and a send status, split by status."""
    return translation_plans.split_checked_requests(
        _requests(spark, folder), _languages(spark, folder),
        work_folder(spark, "translation_request_check"))


def distinct_translation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Sendable requests collapsed to distinct text and language pairs."""
    return translation_plans.distinct_requests(_requests(spark, folder),
                                               _languages(spark, folder))


def translation_outcomes(spark: SparkSession, folder: str, table: str | None = None,
                         batch_id: str = "all-replies") -> DataFrame:
    """Stored outcome per request from its latest logged reply.

    With ``table``, the folder of an earlier run's outcomes, the replies of a new ``batch_id``
    are merged into it.
    """
    store = translation_plans.outcome_store(
        spark, table or work_folder(spark, "translation_outcomes"))
    translation_plans.merge_replies(store, _replies(spark, folder), batch_id)
    return translation_plans.stored_outcomes(store, _requests(spark, folder))


def translation_retry_queue(spark: SparkSession, folder: str, queue: str | None = None
                            ) -> DataFrame:
    """Sendable requests without a translation yet, written as a queue to the new folder ``queue``."""
    return translation_plans.write_retry_queue(
        _requests(spark, folder), _languages(spark, folder), _replies(spark, folder),
        queue or work_folder(spark, "translation_retry_queue"))


# --- received sales files -----------------------------------------------------------------

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_files")


def csv_sales_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every CSV sales file."""
    return file_plans.csv_scan(_files(spark, folder))


def csv_sales_scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every CSV sales file with values kept as text."""
    return file_plans.csv_scan_text(_files(spark, folder))


def tsv_sales_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every tab-delimited sales file."""
    return file_plans.tsv_scan(_files(spark, folder))


def json_sales_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every JSON sales document, either layout."""
    return file_plans.json_scan(_files(spark, folder))


def xml_sales_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed SalesItem records of every XML sales document."""
    return file_plans.xml_scan(_files(spark, folder))


def xlsx_sales_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the first worksheet of every XLSX workbook."""
    return file_plans.xlsx_scan(_files(spark, folder))


def whole_file_text(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text and length of every non-workbook sales file."""
    return file_plans.whole_file_text(_files(spark, folder))


def xml_tag_search(spark: SparkSession, folder: str, tag: str = "UelSample") -> DataFrame:
    """Every element with a given tag in the XML sales files, with its markup."""
    return file_plans.xml_tag_search(_files(spark, folder), tag)


def xml_record_field(spark: SparkSession, folder: str, index: int = 1,
                     field: str = "OrderID") -> DataFrame:
    """One field of the record at a given position in each XML sales file."""
    return file_plans.xml_record_field(_files(spark, folder), index, field)


def sales_files_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Accepted records of the latest delivery of each path, ingested and stored.

    With ``table``, the folder of an earlier run, only deliveries it does not hold are added.
    """
    store = file_plans.SalesLineStore(spark, table or work_folder(spark, "sales_files_ingest"))
    store.ingest(_files(spark, folder), f"run-{uuid.uuid4().hex}")
    return store.accepted()


def sales_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: size, latest flag, readability and record counts."""
    return file_summary(_files(spark, folder))


def file_orders_in_range(spark: SparkSession, folder: str, lo: float = 5000.0,
                         hi: float = 10000.0, ascending: bool = True) -> DataFrame:
    """Orders in a total range, computed from the received sales files."""
    return file_plans.file_orders_in_range(_files(spark, folder), lo, hi, ascending)


def file_top_products(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k highest-revenue products, computed from the received sales files."""
    return file_plans.file_top_products(_files(spark, folder), k)


def product_name_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and record count per product name in the received files."""
    return file_plans.product_name_totals(_files(spark, folder))


def monthly_top_products(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each calendar month."""
    return order_plans.monthly_top_products(_lines(spark, folder), k)


def bought_together(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every product, the k products most often bought in the same orders."""
    return baskets.bought_together(_lines(spark, folder), k)


def product_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record, orders and revenue of every listed or sold product, written as a table."""
    report = product_plans.sales_report(_products(spark, folder), _lines(spark, folder))
    return write_table(report, work_folder(spark, "product_sales_report"), sort_key="ProductID")


def branch_top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n best customers in each received store database file."""
    return store_plans.branch_top_customers(read_table(spark, folder, "store_databases"), n)
