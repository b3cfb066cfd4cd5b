"""Received database files, safe filters in SQLite and delimited exports."""

from __future__ import annotations

import sqlite3

import pyarrow as pa
import pytest

from ledgerlake.plans import store
from ledgerlake.sources.exports import read_export
from support import rows_of


def _content(*statements: str) -> bytearray:
    con = sqlite3.connect(":memory:")
    for sql in statements:
        con.execute(sql)
    con.commit()
    return bytearray(con.serialize())


@pytest.fixture(scope="module")
def branches(spark):
    # Made-up branch files: a good one, one without lines, an empty and a truncated one.
    tables = ("CREATE TABLE Customer (CustomerId INTEGER PRIMARY KEY, FirstName, LastName, Country)",
              "CREATE TABLE Invoice (InvoiceId INTEGER PRIMARY KEY, CustomerId, InvoiceDate, "
              "BillingCountry, Total NUMERIC)")
    good = _content(*tables, "INSERT INTO Customer VALUES (1, ' An', 'Le', 'VN'), (2, 'Bo', NULL, 'VN'), "
                    "(3, 'Cy', 'Do', 'FR'), (4, 'No', 'Buy', 'FR')",
                    "INSERT INTO Invoice VALUES (1, 1, '2021-01-01', 'VN', 5), (2, 2, NULL, 'VN', 2.5), "
                    "(3, 2, NULL, 'VN', 2.501), (4, 3, NULL, 'FR', NULL), (5, 9, NULL, 'FR', 99), "
                    "(6, NULL, NULL, 'FR', 99)",
                    "CREATE TABLE InvoiceLine (InvoiceLineId INTEGER, InvoiceId, TrackId, UnitPrice, Quantity)",
                    "INSERT INTO InvoiceLine VALUES (1, 1, 1, 'n/a', 2), (2, 1, 1, 3, 1)")
    other = _content(*tables, "INSERT INTO Customer VALUES (1, 'Ed', 'Fa', 'VN')",
                     "INSERT INTO Invoice VALUES (1, 1, NULL, 'VN', 1)")
    return spark.createDataFrame([(1, good), (2, other), (3, bytearray()), (4, good[:6000])],
                                 "db_id bigint, content binary")


def test_best_customers_of_each_file(branches):
    rows = sorted(rows_of(store.branch_top_customers(branches, -1)))
    assert rows == [(1, 1, 1, " An Le", 5.0), (1, 2, 2, None, 5.001), (1, 3, 3, "Cy Do", None),
                    (2, 1, 1, "Ed Fa", 1.0)]
    assert len(rows_of(store.branch_top_customers(branches, 1))) == 2
    assert rows_of(store.branch_top_customers(branches, 0)) == []
    with pytest.raises(TypeError):
        store.branch_top_customers(branches, 2.5)


def test_other_sql_over_branch_files(branches):
    sql = "SELECT db_id, count(*), sum(UnitPrice) FROM {InvoiceLine} WHERE Quantity < :most GROUP BY 1"
    assert rows_of(store.query_branches(branches, sql, {"most": 5})) == [(1, 2, 3.0)]


class _Files:
    """Stands in for a table of files, to call the reader without Spark."""

    def select(self, *names):
        return self

    def mapInArrow(self, read, schema):
        return read


def test_one_large_export_is_read_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "export")
    wanted = spark.range(50_000).selectExpr("id", "id / 7 AS price", "concat('a \"b\", ', id) AS note")
    wanted.coalesce(1).write.csv(path, header=True, sep="\t", escape='"')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        got = read_export(spark, path, "\t", "id bigint, price double, note string")
        assert got.rdd.getNumPartitions() > 3
        assert got.count() == 50_000 and got.exceptAll(wanted).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception):
        read_export(spark, path, "\t", "id bigint, cost double, note string").collect()
