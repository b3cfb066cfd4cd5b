"""Streams over small arrival files: restart from the checkpoint, late rows, re-deliveries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from support import assert_close_rows, rows_of
from ledgerlake.operators.aggregates import order_totals
from ledgerlake.plans.files import SalesLineStore
from ledgerlake.streaming.order_totals import order_totals_stream, stored_totals
from ledgerlake.streaming.sales_files import sales_files_stream
from ledgerlake.streaming.spend_alerts import INVOICE_DDL, alert_store, spend_alerts_stream

LINE_DDL = ("OrderID bigint, ProductID bigint, UnitPrice double, Quantity bigint, "
            "Discount double, OrderDate timestamp")
FILE_DDL = ("file_id bigint, path string, format string, encoding string, "
            "modified_at timestamp, content binary")


def test_order_totals_stream_survives_a_restart(spark, tmp_path):
    source, check, table = (str(tmp_path / n) for n in ("source", "checkpoint", "table"))
    day = datetime(2024, 5, 1)
    old_day = datetime(2023, 1, 1)
    arrivals = [
        [(1, 7, 10.0, 2, 0.0, day), (2, 7, 5.0, 1, 0.5, day)],
        [(1, 8, 1.0, 1, 0.0, day), (None, 8, 99.0, 1, 0.0, day)],
        [(3, 9, float("nan"), 1, 0.0, day), (1, 7, 10.0, 2, 0.0, old_day)],
        [(2, 7, 5.0, 1, 0.5, day), (4, 9, 2.0, -1, 0.0, old_day)],
    ]
    everything = []
    for i, rows in enumerate(arrivals):
        everything.extend(rows)
        spark.createDataFrame(rows, LINE_DDL).coalesce(1).write.mode("append").parquet(source)
        if i in (1, 3):
            order_totals_stream(spark, source, check, table, files_per_batch=1)
    want = rows_of(order_totals(spark.createDataFrame(everything, LINE_DDL)))
    assert_close_rows(rows_of(stored_totals(spark, table)), want)


def test_sales_files_stream_keeps_the_latest_delivery(spark, tmp_path):
    source, check, root = (str(tmp_path / n) for n in ("source", "checkpoint", "store"))
    new, old = datetime(2024, 2, 1), datetime(2024, 1, 1)
    # Made-up deliveries: a.csv is delivered twice and the older copy arrives last.
    arrivals = [
        [(1, "a.csv", "csv", "utf-8", new, bytearray(b"OrderID,Quantity\n1,2\n2,3\n"))],
        [(2, "b.json", "json", "utf-8", old, bytearray(b'[{"OrderID": 5}]'))],
        [(3, "a.csv", "csv", "utf-8", old, bytearray(b"OrderID,Quantity\n9,9\n"))],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, FILE_DDL).coalesce(1).write.mode("append").parquet(source)
        sales_files_stream(spark, source, check, root, files_per_batch=1)
    got = sorted((r.file_id, r.record_no, r.OrderID, r.Quantity)
                 for r in SalesLineStore(spark, root).accepted().collect())
    assert got == [(1, 1, 1, 2), (1, 2, 2, 3), (2, 1, 5, None)]


def test_compaction_keeps_the_table(spark, tmp_path):
    root = str(tmp_path / "store")
    store = SalesLineStore(spark, root)
    day = datetime(2024, 3, 1)
    # Made-up deliveries in three batches, one of them re-delivering a path.
    batches = [
        [(1, "a.csv", "csv", "utf-8", day, bytearray(b"OrderID\n1\n2\n"))],
        [(2, "b.csv", "csv", "utf-8", day, bytearray(b"OrderID\n3\nx\n"))],
        [(3, "a.csv", "csv", "utf-8", datetime(2024, 4, 1), bytearray(b"OrderID\n4\n"))],
    ]
    for i, rows in enumerate(batches):
        assert store.ingest(spark.createDataFrame(rows, FILE_DDL), f"b{i}")
    before = sorted(rows_of(store.accepted()))
    rejected = sorted(rows_of(store.quarantine()))
    assert store.compact("compact-1")
    assert not store.compact("compact-1")
    assert sorted(rows_of(store.accepted())) == before
    assert sorted(rows_of(store.quarantine())) == rejected
    folders = {r.records_dir for r in store.manifest.current().collect()}
    assert len(folders) == 1
    assert [r[2] for r in before] == [1, 1] and [r[3] for r in before] == [3, 4]


def test_superseded_folders_are_listed_not_removed(spark, tmp_path):
    import os
    root = str(tmp_path / "store")
    store = SalesLineStore(spark, root)
    for i in range(2):
        rows = [(i + 1, "a.csv", "csv", "utf-8", datetime(2024, 3, 1 + i),
                 bytearray(b"OrderID\n1\n"))]
        store.ingest(spark.createDataFrame(rows, FILE_DDL), f"b{i}")
    stale = store.superseded_paths()
    records = [p for p in stale if "/records/" in p]
    assert len(records) == 1 and "batch=b0-" in records[0]
    assert any("/manifest/" in p for p in stale)
    assert all(os.path.exists(p.removeprefix("file:")) for p in stale)
    assert [r.file_id for r in store.accepted().collect()] == [2]


def invoices_made_up():
    """Invoices of a few customers in order of date and id, with gaps, refunds and one past the limit exactly."""
    rng, rows, day = random.Random(9), [], datetime(2024, 1, 1)
    for i in range(400):
        day += timedelta(hours=rng.choice([0, 0, 5]))
        total = rng.choice([None, float("nan"), -3.0, 0.1, 4.99, 12.5, 40.0])
        rows.append((i, rng.choice([None, 1, 1, 1, *range(2, 40), 99]), day, "x", total))
    return [*rows, (400, 50, day, "x", 100.0), (401, 51, day, "x", 100.01), (402, 51, day, "x", -100.0)]


def test_spend_alerts_do_not_depend_on_how_invoices_arrive(spark, tmp_path):
    rows = invoices_made_up()
    customers = [(c, "Ann", None if c == 3 else f"No {c}") for c in [*range(1, 40), 50, 51]]
    known, spent, want = dict((c, f"Ann No {c}" if last else None) for c, _, last in customers), {}, {}
    for invoice, customer, day, _, total in rows:
        n, sum_ = spent.get(customer, (0, 0.0))
        sum_ += total if total and total == total else 0.0
        spent[customer] = n + 1, sum_
        if customer in known and customer not in want and round(sum_, 2) > 100:
            want[customer] = (customer, known[customer], invoice, day, n + 1, round(sum_, 6))
    assert len(want) > 3
    people = spark.createDataFrame(customers, "CustomerId long, FirstName string, LastName string")
    for cuts in ([0, 403], [0, 1, 150, 151, 300, 403]):
        source, check, table = (str(tmp_path / f"{n}-{len(cuts)}") for n in ("source", "checkpoint", "table"))
        for low, high in zip(cuts, cuts[1:]):
            part = spark.createDataFrame(rows[low:high], INVOICE_DDL).repartition(3)
            part.write.mode("append").parquet(source)
            spend_alerts_stream(spark, people, source, check, table)
        assert sorted(rows_of(alert_store(spark, table).current())) == sorted(want.values())
