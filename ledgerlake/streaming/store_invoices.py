"""Following the shop's database file while the shop adds invoices to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sinks import KeyedTable
from ledgerlake.sources.sqlite import register_sqlite
from ledgerlake.streaming import batch_name, start

INVOICE_DDL = "InvoiceId bigint, CustomerId bigint, InvoiceDate timestamp, BillingCountry string, Total double"


def invoice_store(spark: SparkSession, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, "InvoiceId", INVOICE_DDL)


def follow_invoices(spark: SparkSession, database: str, checkpoint: str, table_root: str,
                    until_caught_up: bool = True) -> StreamingQuery:
    """Add every new row of the table Invoice in the SQLite file ``database`` to a stored table.

    Invoices get rising ids and are neither changed nor removed. Their times are text in UTC.
    A restart goes on after the last invoice stored, so none is lost or stored twice.
    """
    register_sqlite(spark)
    rows = spark.readStream.format("sqlite").option("path", database).option("table", "Invoice").load()
    invoices = rows.select("InvoiceId", "CustomerId", F.to_timestamp(F.concat("InvoiceDate", F.lit("Z"))).alias("InvoiceDate"),
                           "BillingCountry", F.col("Total").cast("double").alias("Total"))
    store = invoice_store(spark, table_root)

    def add(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch if old is None else old.unionByName(batch)

    writer = invoices.writeStream.foreachBatch(lambda batch, i: store.merge(batch_name(checkpoint, i), batch, add))
    return start(writer, checkpoint, until_caught_up)
