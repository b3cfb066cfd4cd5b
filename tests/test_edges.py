"""Hand-built edge cases for the SQLite reader and customer ranking."""

from __future__ import annotations

import sqlite3

import pytest

from support import rows_of
from ledgerlake.plans import store


def _database(path, statements):
    with sqlite3.connect(path) as con:
        for sql in statements:
            con.execute(sql)


def test_customer_ranking_edges(spark):
    customers = spark.createDataFrame(
        [(1, "An", "Le"), (2, "An", "Le"), (3, "Bo", None), (4, "Cy", "Do"), (5, "Ed", "Fa")],
        "CustomerId bigint, FirstName string, LastName string")
    invoices = spark.createDataFrame(
        [(10, 1, 5.0), (11, 2, 5.0), (12, 3, 7.0), (13, 4, None), (14, None, 100.0),
         (15, 99, 100.0), (16, 1, None)],
        "InvoiceId bigint, CustomerId bigint, Total double")
    totals = {r[0]: r[1:] for r in rows_of(store.customer_totals(customers, invoices))}
    assert totals == {1: ("An Le", 2, 5.0), 2: ("An Le", 1, 5.0), 3: (None, 1, 7.0),
                      4: ("Cy Do", 1, None)}
    ranked = rows_of(store.top_customers(customers, invoices, 10))
    assert ranked == [(3, None, 7.0), (1, "An Le", 5.0), (2, "An Le", 5.0), (4, "Cy Do", None)]
    assert rows_of(store.top_customers(customers, invoices, 2)) == ranked[:2]
    assert rows_of(store.top_customers(customers, invoices, 0)) == []
    assert len(rows_of(store.top_customers(customers, invoices, -1))) == 4
