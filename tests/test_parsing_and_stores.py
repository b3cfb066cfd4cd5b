"""Exact parsing of values, and stored tables with several writers. All input is made up."""

from __future__ import annotations

import datetime
import json
import re
from itertools import takewhile

from pyspark.sql import functions as F

from ledgerlake.functions.translation import reply_content
from ledgerlake.sinks import KeyedTable, VersionedTable
from ledgerlake.sources import sales_files as sf
from ledgerlake.streaming import batch_name

FILES = "file_id long, path string, format string, modified_at timestamp, content binary"
NOW = datetime.datetime(2024, 5, 1)


def _files(spark, *contents):
    return spark.createDataFrame(
        [(i, f"f{i}", fmt, NOW, content.encode()) for i, (fmt, content) in enumerate(contents)], FILES)


def test_number_followed_by_a_line_break_is_no_number(spark):
    files = _files(spark, ("csv", 'OrderID,ProductID,UnitPrice,Quantity,Discount\n1,"12\n","1.5\n",2,0\n'))
    row = sf.scan(files, "csv").first()
    assert (row.OrderID, row.ProductID, row.UnitPrice, row.Quantity) == (1, None, None, 2)


def test_json_with_nan_gives_no_rows(spark):
    files = _files(spark, ("json", '[{"OrderID": 1, "UnitPrice": NaN}]'), ("json", '[{"OrderID": 2}]'))
    assert [r.OrderID for r in sf.scan(files, "json").collect()] == [2]


def test_odd_row_labels_cost_only_their_own_row(spark):
    # Made-up labels: a superscript digit, one with a leading zero, and one too long for a number.
    labels = {"0": 7, "\u00b2": 8, "01": 9, "9" * 5000: 10, "3": 11}
    files = _files(spark, ("json", json.dumps({"OrderID": labels})))
    assert sorted((r.record_no, r.OrderID) for r in sf.scan(files, "json").collect()) == [(1, 7), (4, 11)]


def test_reply_must_be_one_json_object(spark):
    good = '{"choices": [{"message": {"content": "xin chào"}}]}'
    repeated = '{"choices": [], "choices": [{"message": {"content": "xin chào"}}]}'
    bodies = [good, f" {good}\n", repeated, f"{good} trailing", f"{good},{good}", f"[{good}]", "", None,
              f"{good}]", f"{good}] trailing", f"{good}}}", f'{good}, "y": 1']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r[0] for r in rows.orderBy("i").select(reply_content()).collect()]
    assert got == ["xin chào"] * 3 + [None] * 9


def test_reading_files_shuffles_no_content(spark):
    files = _files(spark, ("json", '[{"OrderID": 1}]'), ("json", '[{"OrderID": 2}]'))
    plan = sf.accepted_lines(files)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    reader = next(i for i, line in enumerate(lines) if "MapInArrow" in line)
    depth = lines[reader].index("MapInArrow")
    below = list(takewhile(lambda line: re.search(r"[A-Za-z*]", line).start() > depth, lines[reader + 1:]))
    assert below and not any("Exchange" in line for line in below)


def test_writer_that_comes_second_builds_on_the_first(spark, tmp_path):
    first, second = (VersionedTable(spark, str(tmp_path / "t")) for _ in range(2))
    row = lambda n: spark.createDataFrame([(n,)], "n int")
    add = lambda n: lambda old: row(n) if old is None else old.unionByName(row(n))
    assert first.commit("a", add(1))
    calls = []

    def interrupted(old):
        if not calls:
            calls.append(second.commit("c", add(3)))
        return add(2)(old)

    assert first.commit("b", interrupted)
    assert sorted(r.n for r in second.current().collect()) == [1, 2, 3]
    assert not second.commit("a", add(9))


def test_second_stream_into_a_keyed_table_is_applied(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", "k long, v long")
    both = lambda old, new: new if old is None else old.unionByName(new)
    for number, checkpoint in enumerate(("/one", "/two", "/one")):
        rows = spark.range(number * 10, number * 10 + 2).select(F.col("id").alias("k"), F.col("id").alias("v"))
        assert table.merge(batch_name(checkpoint, 0), rows, both) == (number < 2)
    assert sorted(r.k for r in table.current().collect()) == [0, 1, 10, 11]
