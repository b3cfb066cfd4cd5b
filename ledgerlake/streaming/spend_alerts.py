"""Telling when a customer's purchases pass a limit, while invoices keep arriving."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.records import full_name
from ledgerlake.sinks import KeyedTable
from ledgerlake.streaming import batch_name, start
from ledgerlake.streaming.grouped import apply_to_groups, state_on_disk

INVOICE_DDL = "InvoiceId bigint, CustomerId bigint, InvoiceDate timestamp, BillingCountry string, Total double"
ALERT_DDL = ("CustomerId bigint, CustomerName string, InvoiceId bigint, InvoiceDate timestamp, "
             "invoices bigint, TotalPurchase double")


def first_past(limit: float):
    """A step over one customer's invoices that reports the first past ``limit``.

    The state is the number of invoices, their sum, and whether the customer was reported.
    """
    def step(state: tuple | None, rows: pd.DataFrame) -> tuple[tuple, pd.DataFrame | None]:
        count, spent, reported = state or (0, 0.0, False)
        if reported:
            return (count, spent, True), None
        sums = np.cumsum([spent, *rows["Total"].fillna(0.0)])[1:]
        past = np.flatnonzero(np.round(sums, 2) > limit)
        if not len(past):
            return (count + len(rows), float(sums[-1]), False), None
        found = rows.iloc[past[:1]][["CustomerId", "InvoiceId", "InvoiceDate"]].assign(
            invoices=count + past[0] + 1, TotalPurchase=sums[past[0]])
        return (count + len(rows), float(sums[-1]), True), found
    return step


def alert_store(spark: SparkSession, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, "CustomerId", ALERT_DDL)


def spend_alerts_stream(spark: SparkSession, customers: DataFrame, source: str, checkpoint: str, table_root: str,
                        limit: float = 100, schema=None, until_caught_up: bool = True) -> StreamingQuery:
    """Store one alert for each customer whose purchases exceed ``limit``, at the first such invoice.

    Invoice files land in ``source`` in order of InvoiceDate and InvoiceId; files that one
    micro-batch reads may be in any order. Missing totals add nothing, and what comes after an
    alert changes nothing. Invoices without a known customer are ignored. All new files are
    read at once, so that none is read before an older one.
    """
    invoices = spark.readStream.schema(schema or INVOICE_DDL).parquet(source).where("CustomerId IS NOT NULL").select(
        "CustomerId", "InvoiceId", F.col("InvoiceDate").cast("timestamp").alias("InvoiceDate"), "Total")
    alerts = apply_to_groups(
        invoices, "CustomerId", ["InvoiceDate", "InvoiceId"], first_past(limit), "count long, spent double, reported boolean",
        "CustomerId long, InvoiceId long, InvoiceDate timestamp, invoices long, TotalPurchase double")
    names = customers.select("CustomerId", full_name().alias("CustomerName"))
    store = alert_store(spark, table_root)

    def add(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch if old is None else old.unionByName(batch)

    def keep(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(names, "CustomerId").select(*(f.split()[0] for f in ALERT_DDL.split(", ")))
        store.merge(batch_name(checkpoint, batch_id), named, add)

    with state_on_disk(spark):
        return start(alerts.writeStream.outputMode("append").foreachBatch(keep), checkpoint, until_caught_up)
