"""General operators and folder readers."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from support import rows_of
from ledgerlake.operators.ranking import range_filter, row_at, with_position
from ledgerlake.plans import files as file_plans
from ledgerlake.plans.products import append_records, set_where
from ledgerlake.sources.folders import sales_files_from_folder, whole_text_files


def test_range_filter_and_row_at(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "k bigint, v double")
    assert sorted(r.k for r in range_filter(df, "v", 2, 3).collect()) == \
        [i for i in range(50) if i % 7 in (2, 3)]
    assert range_filter(df, "v", 3, 2).count() == 0
    order = [F.col("v").desc(), F.col("k").asc()]
    assert rows_of(row_at(df.repartition(4), order, 0)) == [(6, 6.0)]
    assert rows_of(row_at(df, order, 1)) == [(13, 6.0)]
    assert rows_of(row_at(df, order, 50)) == []
    with pytest.raises(ValueError):
        row_at(df, order, -1)


def test_with_position_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(1000)], "k bigint, v bigint")
    got = with_position(df.repartition(7), [F.col("v").asc(), F.col("k").asc()]).collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [(r.v, r.k) for r in got] == sorted((r.v, r.k) for r in got)


def test_set_where_and_append_records(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, None, "b"), (5, 10, "c")],
                               "seq bigint, id bigint, name string")
    updated = rows_of(set_where(df, "name", F.col("id") == 10, "z"))
    assert updated == [(1, 10, "z"), (2, None, "b"), (5, 10, "z")]
    new = spark.createDataFrame([(30,), (20,)], "id bigint")
    appended = rows_of(append_records(df, new, [F.col("id").asc()]))
    assert appended[-2:] == [(6, 20, None), (7, 30, None)]
    assert appended[:3] == rows_of(df)


def test_folder_reader_matches_table_reader(spark, sf001, tmp_path):
    rows = duckdb.sql(f"SELECT path, content FROM '{sf001}/sales_files.parquet' "
                      "WHERE path LIKE '%.csv' OR path LIKE '%.xml' OR path LIKE '%.xlsx'"
                      ).fetchall()
    for path, content in rows:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    files = sales_files_from_folder(spark, str(tmp_path))
    assert files.count() == len(rows)
    table = spark.read.parquet(f"{sf001}/sales_files.parquet")
    for scan in (file_plans.csv_scan, file_plans.xml_scan, file_plans.xlsx_scan):
        from_folder = scan(files).drop("file_id")
        from_table = scan(table).drop("file_id")
        assert from_folder.exceptAll(from_table).count() == 0
        assert from_table.exceptAll(from_folder).count() == 0
    texts = whole_text_files(spark, str(tmp_path / "incoming" / "sales" / "*" / "*.csv"))
    assert texts.count() == sum(1 for p, _ in rows if p.endswith(".csv"))
    assert all(os.path.basename(r.path).endswith(".csv") for r in texts.collect())


def test_call_per_row_captures_failures(spark):
    from ledgerlake.operators.remote import call_per_row

    def make_send():
        def send(body):
            # Made-up service behaviour for the test: echo, or fail on request.
            if body == "boom":
                raise ConnectionError("refused")
            return body.upper()
        return send

    df = spark.createDataFrame([(1, "a"), (2, "boom"), (3, None)], "id bigint, body string")
    got = {r.id: (r.response, r.call_error) for r in call_per_row(df, "body", make_send).collect()}
    assert got[1] == ("A", None)
    assert got[2] == (None, "ConnectionError: refused")
    assert got[3] == (None, None)


def test_versioned_table_ignores_unfinished_versions(spark, tmp_path):
    from ledgerlake.sinks import VersionedTable
    root = tmp_path / "table"
    table = VersionedTable(spark, str(root))
    one = spark.createDataFrame([(1, 1.0)], "k bigint, v double")
    assert table.commit("a", lambda current: one)
    assert not table.commit("a", lambda current: one.union(one))
    # A version folder left without its success marker, as by a crash mid-write.
    (root / "v=000000002-batch=b").mkdir()
    (root / "v=000000002-batch=b" / "part-0.parquet").write_bytes(b"junk")
    assert table.committed_batches() == {"a"}
    assert table.commit("b", lambda current: current.union(one))
    assert table.current().count() == 2
    with pytest.raises(ValueError):
        table.commit("bad/id", lambda current: one)


def test_keyed_table_rewrites_only_touched_buckets(spark, tmp_path):
    from ledgerlake.plans.orders import ORDER_TOTALS_DDL, merge_order_totals
    from ledgerlake.sinks import KeyedTable
    table = KeyedTable(spark, str(tmp_path / "totals"), "OrderID", ORDER_TOTALS_DDL, width=10)
    schema = ("OrderID bigint, ProductID bigint, UnitPrice double, Quantity bigint, "
              "Discount double, OrderDate timestamp")
    first = spark.createDataFrame([(1, 1, 1.0, 1, 0.0, None), (15, 1, 2.0, 1, 0.0, None),
                                   (None, 1, 9.0, 1, 0.0, None)], schema)
    second = spark.createDataFrame([(16, 1, 3.0, 1, 0.0, None), (15, 1, 4.0, 1, 0.5, None)],
                                   schema)
    assert merge_order_totals(table, first, "b1")
    before = dict(table._entries())
    assert merge_order_totals(table, second, "b2")
    assert not merge_order_totals(table, second, "b2")
    after = dict(table._entries())
    assert after[0] == before[0] and after[1] != before[1]
    assert sorted(rows_of(table.current())) == [(1, 1.0), (15, 4.0), (16, 3.0)]
    stale = table.superseded_paths()
    assert [p.split("/")[-1] for p in stale if "/data/" in p] == ["__bucket=1"]
    assert "batch=b1-" in [p for p in stale if "/data/" in p][0]


def test_call_per_row_retries_then_gives_up(spark):
    from ledgerlake.operators.remote import call_per_row

    def make_send():
        seen: dict = {}

        def send(body):
            # Made-up flaky service for the test: fails twice per body, then answers.
            seen[body] = seen.get(body, 0) + 1
            if seen[body] <= 2:
                raise TimeoutError(f"try {seen[body]}")
            return "ok"
        return send

    df = spark.createDataFrame([(1, "a")], "id bigint, body string").coalesce(1)
    ok = call_per_row(df, "body", make_send, retries=2, backoff_seconds=0.01).collect()[0]
    assert (ok.response, ok.call_error) == ("ok", None)
    failed = call_per_row(df, "body", make_send, retries=1, backoff_seconds=0.01).collect()[0]
    assert (failed.response, failed.call_error) == (None, "TimeoutError: try 2")


def test_grouped_reduce_carries_keys_across_batches(spark):
    from ledgerlake.operators.grouped import reduce_groups
    rows = [(k, float(v)) for k in (1, 2, 3) for v in range(40)] + [(7, 1.0)] * 90
    df = spark.createDataFrame(rows, "k bigint, v double").repartition(6)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = dict(rows_of(reduce_groups(df, "k", lambda g: float(g["v"].sum()),
                                         lambda s: float(s.sum()))))
        counts = dict(rows_of(reduce_groups(df, "k", lambda g: float(len(g)),
                                            lambda s: float(s.sum()))))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == {1: 780.0, 2: 780.0, 3: 780.0, 7: 90.0}
    assert counts == {1: 40.0, 2: 40.0, 3: 40.0, 7: 90.0}


def test_folder_reader_maps_extensions_and_byte_order_marks(spark, tmp_path):
    # Made-up delivery files: a BOM-prefixed CSV, a .txt tab file, and a file to skip.
    (tmp_path / "a.CSV").write_bytes("﻿OrderID\n1\n".encode("utf-8"))
    (tmp_path / "b.txt").write_bytes(b"OrderID\tQuantity\n2\t3\n")
    (tmp_path / "notes.md").write_bytes(b"# not sales data\n")
    files = sales_files_from_folder(spark, str(tmp_path))
    got = {os.path.basename(r.path): (r.format, r.encoding) for r in files.collect()}
    assert got == {"a.CSV": ("csv", "utf-8-sig"), "b.txt": ("tsv", "utf-8")}
    ids = [r.file_id for r in files.collect()]
    assert len(set(ids)) == 2
    assert rows_of(file_plans.tsv_scan(files).drop("file_id")) == [(1, 2, None, None, 3, None)]
