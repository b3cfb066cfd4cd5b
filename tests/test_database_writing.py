"""Writing database files and following one that grows. Rows not read from tables are made up for the tests."""

from __future__ import annotations

import os
import sqlite3
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from support import  rows_of

from ledgerlake.plans.store import customer_totals
from ledgerlake.streaming.store_invoices import follow_invoices, invoice_store


def test_following_a_growing_database(spark, tmp_path):
    path, check, table = (str(tmp_path / n) for n in ("shop.sqlite", "checkpoint", "table"))
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE Invoice (InvoiceId INTEGER PRIMARY KEY, CustomerId INTEGER, InvoiceDate DATETIME, "
                    "BillingCountry NVARCHAR, Total NUMERIC)")
    rows = [(i * i - 5, i % 3 or None, f"2024-03-31 02:30:{i:02}.000001", f" é{i}", None if i % 7 == 0 else i * 2.0) for i in range(60)]
    follow_invoices(spark, path, check, table)
    for low, high in ((0, 1), (1, 1), (1, 40), (40, 60)):
        with sqlite3.connect(path) as con:
            con.executemany("INSERT INTO Invoice VALUES (?, ?, ?, ?, ?)", rows[low:high])
        follow_invoices(spark, path, check, table)
        want = [(*r[:2], datetime.fromisoformat(r[2]), *r[3:]) for r in rows[:high]]
        assert sorted(rows_of(invoice_store(spark, table).current().withColumn(
            "InvoiceDate", F.col("InvoiceDate").cast("timestamp_ntz")))) == want
