"""Sales file readers and ingest against a brute-force reading in plain Python."""

from __future__ import annotations

import csv
import io
import json
import os
import re
import xml.etree.ElementTree as ET
import zipfile
from datetime import datetime

import duckdb
import pytest

from support import assert_close_rows, rows_of
from ledgerlake import jobs
from ledgerlake.plans import files as file_plans
from ledgerlake.sources import sales_files as sf

COLS = ("OrderID", "ProductID", "UnitPrice", "Quantity", "Discount")
INTS = {"OrderID", "ProductID", "Quantity"}
TOKENS = {"", "NA", "N/A", "NULL", "NaN", "None"}
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse(text, integer):
    """(value, bad) for a present text value."""
    if integer:
        if re.fullmatch(r"[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63:
            return int(text), False
        return None, True
    if DEC.fullmatch(text):
        return float(text), False
    return None, True


def worksheet(content):
    """(row number, {column letters: (is text, value)}) of the first listed sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))

        def part(wanted):
            target = next(link.get("Target") for link in links if wanted(link))
            name = target[1:] if target.startswith("/") else f"xl/{target}"
            return ET.fromstring(book.read(name))

        first = ET.fromstring(book.read("xl/workbook.xml")).find(".//{*}sheet")
        sheet_id = next(v for k, v in first.attrib.items() if k.endswith("}id"))
        sheet = part(lambda link: link.get("Id") == sheet_id)
        shared = []
        if any(link.get("Type").endswith("/sharedStrings") for link in links):
            shared = ["".join(t.text or "" for t in item.iterfind(".//{*}t"))
                      for item in part(lambda link: link.get("Type").endswith("/sharedStrings"))]
    for row in sheet.iterfind(".//{*}row"):
        cells = {}
        for cell in row.iterfind(".//{*}c"):
            kind, value = cell.get("t"), cell.findtext("{*}v")
            if kind == "s" and value is not None:
                value = shared[int(value)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iterfind(".//{*}t"))
            cells[cell.get("r").rstrip("0123456789")] = (kind in ("s", "inlineStr", "str"), value)
        yield int(row.get("r")), cells


def brute_force(content: bytes, fmt: str):
    """None when unreadable, else a list of (record_no, kept, values, bad)."""
    out = []
    if fmt in ("csv", "tsv"):
        text = content.decode("utf-8", "replace").removeprefix("﻿")
        rows = [r for r in csv.reader(io.StringIO(text, newline=""),
                                      delimiter="," if fmt == "csv" else "\t") if r]
        if not rows:
            return out
        header = rows[0]
        for no, r in enumerate(rows[1:], start=1):
            if len(r) != len(header):
                out.append((no, False, None, True))
                continue
            values, bad = {}, False
            for c in COLS:
                raw = r[header.index(c)] if c in header else None
                if raw is None or raw in TOKENS:
                    values[c] = None
                else:
                    values[c], b = parse(raw, c in INTS)
                    bad = bad or b
            out.append((no, True, values, bad))
        return out
    if fmt == "json":
        try:
            doc = json.loads(content.decode("utf-8").removeprefix("﻿"))
        except ValueError:
            return None

        def conv(v, c):
            if v is None:
                return None, False
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return None, True
            if c in INTS:
                if isinstance(v, float) and not v.is_integer():
                    return None, True
                v = int(v)
                return (v, False) if -2**63 <= v < 2**63 else (None, True)
            return float(v), False

        if isinstance(doc, list):
            items = [(i, e) for i, e in enumerate(doc, 1) if isinstance(e, dict)]
        elif isinstance(doc, dict):
            labels = sorted({int(k) for col in doc.values() if isinstance(col, dict) for k in col})
            items = [(lab + 1, {c: col[str(lab)] for c, col in doc.items()
                                if isinstance(col, dict) and str(lab) in col}) for lab in labels]
        else:
            items = []
        for no, rec in items:
            values, bad = {}, False
            for c in COLS:
                values[c], b = conv(rec.get(c), c)
                bad = bad or b
            out.append((no, True, values, bad))
        return out
    if fmt == "xml":
        try:
            root = ET.fromstring(content)
        except ET.ParseError:
            return None
        if root.tag != "UelSample":
            return None
        for no, item in enumerate([e for e in root if e.tag == "SalesItem"], start=1):
            values, bad = {}, False
            for c in COLS:
                el = item.find(c)
                text = "".join(el.itertext()).strip() if el is not None else ""
                if not text:
                    values[c] = None
                else:
                    values[c], b = parse(text, c in INTS)
                    bad = bad or b
            out.append((no, True, values, bad))
        return out
    if fmt == "xlsx":
        try:
            rows = dict(worksheet(content))
        except (zipfile.BadZipFile, ET.ParseError, KeyError):
            return None
        places = {text: at for at, (_, text) in reversed(rows.pop(1, {}).items())}
        for number, cells in rows.items():
            if not cells:
                continue
            values, bad = {}, False
            for c in COLS:
                is_text, value = cells.get(places.get(c), (True, None))
                if value is None or is_text and value in TOKENS:
                    values[c] = None
                elif is_text or c not in INTS:
                    values[c], b = parse(value, c in INTS)
                    bad = bad or b
                else:
                    whole = float(value).is_integer()
                    values[c] = int(float(value)) if whole else None
                    bad = bad or not whole
            out.append((number - 1, True, values, bad))
        return out
    raise AssertionError(fmt)


def load_files(folder):
    return duckdb.sql(f"SELECT file_id, path, format, modified_at, content "
                      f"FROM '{folder}/sales_files.parquet'").fetchall()


def expected_scan(files, fmt):
    rows = []
    for file_id, _, f, _, content in files:
        if f != fmt:
            continue
        for no, kept, values, _ in brute_force(content, f) or []:
            if kept:
                rows.append((file_id, no, *[values[c] for c in COLS]))
    return rows


def latest_ids(files):
    best = {}
    for file_id, path, _, modified, _ in files:
        if path not in best or (modified, file_id) > best[path]:
            best[path] = (modified, file_id)
    return {v[1] for v in best.values()}


def expected_ingest(files):
    latest = latest_ids(files)
    rows = []
    for file_id, path, fmt, _, content in files:
        if file_id not in latest:
            continue
        for no, kept, values, bad in brute_force(content, fmt) or []:
            if kept and not bad:
                rows.append((file_id, path, no, *[values[c] for c in COLS]))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def files(folder):
    return load_files(folder)


@pytest.mark.parametrize("fmt,job", [
    ("csv", jobs.csv_sales_scan), ("tsv", jobs.tsv_sales_scan), ("json", jobs.json_sales_scan),
    ("xml", jobs.xml_sales_records), ("xlsx", jobs.xlsx_sales_scan)])
def test_scans_match_brute_force(spark, folder, files, fmt, job):
    assert_close_rows(rows_of(job(spark, folder)), expected_scan(files, fmt))


def test_ingest_and_summary_match_brute_force(spark, folder, files):
    got = rows_of(jobs.sales_files_ingest(spark, folder))
    assert_close_rows(got, expected_ingest(files))
    latest = latest_ids(files)
    summary = {r[0]: r for r in rows_of(jobs.sales_file_summary(spark, folder))}
    assert len(summary) == len(files)
    for file_id, path, fmt, _, content in files:
        recs = brute_force(content, fmt)
        accepted = sum(1 for _, kept, _, bad in recs or [] if kept and not bad)
        assert summary[file_id] == (file_id, path, fmt, len(content), file_id in latest,
                                    recs is not None, accepted, len(recs or []) - accepted)


def test_file_revenue_jobs_match_brute_force(spark, folder, files):
    lines = expected_ingest(files)
    totals: dict = {}
    products: dict = {}
    for _, _, _, order, product, price, qty, disc in lines:
        t = None if None in (price, qty, disc) else price * qty * (1 - disc)
        if order is not None:
            totals[order] = totals.get(order, 0.0) + (t or 0.0)
        if product is not None:
            products[product] = products.get(product, 0.0) + (t or 0.0)
    want = sorted(((o, t) for o, t in totals.items() if 5000 <= t <= 10000),
                  key=lambda r: (r[1], r[0]))
    got = rows_of(jobs.file_orders_in_range(spark, folder))
    assert_close_rows(got, [(o, round(t, 6)) for o, t in want], ordered=True)
    top = sorted(products.items(), key=lambda r: (-r[1], r[0]))[:3]
    assert [r[0] for r in rows_of(jobs.file_top_products(spark, folder))] == [p for p, _ in top]


def test_text_scan_keeps_leading_zeros(spark, folder, files):
    got = rows_of(jobs.csv_sales_scan_text(spark, folder))
    zeros = [r for r in got if r[3] is not None and r[3].startswith("0")]
    assert zeros, "expected product ids written with a leading zero"
    assert not any(v in TOKENS for r in got for v in r[2:] if v is not None)


def test_whole_text_and_tag_search(spark, folder, files):
    texts = {r[0]: r for r in rows_of(jobs.whole_file_text(spark, folder))}
    for file_id, path, fmt, _, content in files:
        if fmt == "xlsx":
            assert file_id not in texts
            continue
        text = content.decode("utf-8", "replace").removeprefix("﻿")
        assert texts[file_id] == (file_id, path, fmt, text, len(text))
    found = rows_of(jobs.xml_tag_search(spark, folder, "SalesItem"))
    per_file: dict = {}
    for file_id, position, markup in found:
        per_file.setdefault(file_id, []).append((position, markup))
    for file_id, _, fmt, _, content in files:
        if fmt != "xml":
            continue
        try:
            root = ET.fromstring(content)
        except ET.ParseError:
            assert file_id not in per_file
            continue
        hits = sorted(per_file.get(file_id, []))
        assert len(hits) == len(list(root.iter("SalesItem")))
        for position, markup in hits:
            assert markup.startswith("<SalesItem") and markup.endswith(">")
            ET.fromstring(markup)
            assert markup.encode() in content


def test_hand_made_files(spark):
    # Made-up file contents covering quoting, tokens, layouts and broken documents.
    t0 = datetime(2024, 1, 1)
    csv_doc = ('﻿ProductName,Discount,OrderID,ProductID,UnitPrice,Quantity\n'
               '"a, ""b""\nc",0.1,007,+5,1.50,2\n\n'
               'x,NA,1,2,abc,3\n'
               'y,0,1,2,3\n'
               'z,0.0,1,2,3,4,extra\n').encode()
    json_cols = b'{"OrderID": {"0": 1, "2": 3.0}, "UnitPrice": {"0": "7", "1": 2}, "Quantity": {}}'
    xml_doc = (b'<UelSample><SalesItem><OrderID> 4 </OrderID><UnitPrice>&#49;.5</UnitPrice>'
               b'<Quantity/></SalesItem><Other><SalesItem><OrderID>9</OrderID></SalesItem>'
               b'</Other></UelSample>')
    rows = [(1, "a.csv", "csv", t0, bytearray(csv_doc)),
            (2, "b.json", "json", t0, bytearray(json_cols)),
            (3, "c.xml", "xml", t0, bytearray(xml_doc)),
            (4, "d.xml", "xml", t0, bytearray(b"<UelSample><SalesItem>")),
            (5, "e.json", "json", t0, bytearray(b"")),
            (6, "a.csv", "csv", datetime(2023, 1, 1), bytearray(b"OrderID\n1\n"))]
    files = spark.createDataFrame(
        rows, "file_id bigint, path string, format string, modified_at timestamp, "
              "content binary")
    assert rows_of(file_plans.csv_scan(files)) == [
        (1, 1, 7, 5, 1.5, 2, 0.1), (1, 2, 1, 2, None, 3, None), (6, 1, 1, None, None, None, None)]
    assert rows_of(file_plans.csv_scan_text(files))[0] == (1, 1, "007", "+5", "1.50", "2", "0.1")
    assert rows_of(file_plans.json_scan(files)) == [
        (2, 1, 1, None, None, None, None), (2, 2, None, None, 2.0, None, None),
        (2, 3, 3, None, None, None, None)]
    assert rows_of(file_plans.xml_scan(files)) == [(3, 1, 4, None, 1.5, None, None)]
    summary = {r[0]: r[4:] for r in rows_of(sf.file_summary(files))}
    assert summary[1] == (True, True, 1, 3)
    assert summary[2] == (True, True, 2, 1)
    assert summary[4] == (True, False, 0, 0)
    assert summary[5] == (True, False, 0, 0)
    assert summary[6] == (False, True, 1, 0)
    names = {r[0]: r[1:] for r in rows_of(file_plans.product_name_totals(files))}
    assert list(names) == ['a, "b"\nc']
    assert names['a, "b"\nc'][0] == pytest.approx(1.5 * 2 * 0.9)
    deep = rows_of(file_plans.xml_tag_search(files, "SalesItem"))
    assert [r[:2] for r in deep] == [(3, 0), (3, 1)]
    assert rows_of(file_plans.xml_record_field(files, 0, "UnitPrice")) == [(3, "1.5")]
    assert rows_of(file_plans.xml_record_field(files, 1)) == [(3, None)]


def _workbook(sheets: list[tuple[str, str]], order: list[int], shared: list[str]) -> bytes:
    """A minimal XLSX package; ``order`` lists sheet indexes as the workbook lists them."""
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="r1" '
                   f'Type="{rel}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        entries = "".join(f'<sheet name="{sheets[i][0]}" sheetId="{n + 1}" r:id="s{i}"/>'
                          for n, i in enumerate(order))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="s{i}" Type="{rel}/worksheet" '
                       f'Target="worksheets/part{i}.xml"/>' for i in range(len(sheets)))
        rels += f'<Relationship Id="ss" Type="{rel}/sharedStrings" Target="strings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">{rels}'
                   '</Relationships>')
        for i, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/part{i}.xml",
                       f'<worksheet xmlns="{main}"><sheetData>{data}</sheetData></worksheet>')
        z.writestr("xl/strings.xml", f'<sst xmlns="{main}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    return buf.getvalue()


def test_workbook_layouts(spark):
    header = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
              '<c r="C1" t="inlineStr"><is><t>UnitPrice</t></is></c>'
              '<c r="D1" t="s"><v>2</v></c><c r="E1" t="s"><v>3</v></c></row>')
    data = ('<row r="2"><c r="A2"><v>11</v></c><c r="C2"><v>2.5</v></c>'
            '<c r="D2" t="s"><v>4</v></c><c r="E2" t="inlineStr"><is><t>0.5</t></is></c></row>'
            '<row r="4"><c r="A4"><v>12.0</v></c><c r="B4"><v>1.5</v></c>'
            '<c r="D4" t="b"><v>1</v></c><c r="E4" t="e"><v>#N/A</v></c></row>')
    notes = '<row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row>'
    book = _workbook([("Notes", notes), ("Sales", header + data)], [1, 0],
                     ["OrderID", "ProductID", "Quantity", "Discount", "3"])
    files = spark.createDataFrame(
        [(1, "w.xlsx", "xlsx", datetime(2024, 1, 1), bytearray(book)),
         (2, "x.xlsx", "xlsx", datetime(2024, 1, 1), bytearray(b"not a zip"))],
        "file_id bigint, path string, format string, modified_at timestamp, content binary")
    assert rows_of(file_plans.xlsx_scan(files)) == [(1, 1, 11, None, 2.5, 3, 0.5),
                                                    (1, 3, 12, None, None, 1, None)]
    summary = {r[0]: r[5:] for r in rows_of(sf.file_summary(files))}
    assert summary == {1: (True, 1, 1), 2: (False, 0, 0)}


def test_rows_of_cells_without_values_are_records(spark):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2"/></row><row r="3"/>'
            '<row r="4"><c r="C4" s="1"/></row><row r="5"><c r="A5"><v>7</v></c></row>')
    book = _workbook([("Sales", rows)], [0], ["OrderID"])
    files = spark.createDataFrame(
        [(1, "w.xlsx", "xlsx", datetime(2024, 1, 1), bytearray(book))],
        "file_id bigint, path string, format string, modified_at timestamp, content binary")
    assert [r[1:3] for r in rows_of(file_plans.xlsx_scan(files))] == [(1, None), (3, None), (4, 7)]


def test_damaged_files_are_quarantined_not_fatal(spark):
    # Made-up damaged inputs: a workbook whose string index is not a number, and a
    # CSV whose unclosed quote runs to the end of the file.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="a" sheetId="1" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship '
                   f'Id="x" Type="{rel}/worksheet" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1">'
                   '<c r="A1" t="s"><v>abc</v></c></row></sheetData></worksheet>')
    long_csv = b'OrderID,ProductName\n1,"' + b"x" * 300_000 + b"\n"
    files = spark.createDataFrame(
        [(1, "w.xlsx", "xlsx", datetime(2024, 1, 1), bytearray(buf.getvalue())),
         (2, "l.csv", "csv", datetime(2024, 1, 1), bytearray(long_csv))],
        "file_id bigint, path string, format string, modified_at timestamp, content binary")
    summary = {r[0]: r[5:] for r in rows_of(sf.file_summary(files))}
    assert summary == {1: (False, 0, 0), 2: (True, 1, 0)}
    names = rows_of(file_plans.product_name_totals(files))
    assert len(names) == 1 and len(names[0][0]) == 300_000


def test_tokenizer_output_is_chunked_without_losing_rows():
    import pyarrow as pa
    content = ("OrderID,Quantity\n" + "".join(f"{i},{i % 5}\n" for i in range(25))).encode()
    batch = pa.RecordBatch.from_pydict({
        "file_id": pa.array([1, 2], pa.int64()), "path": ["a.csv", "b.json"],
        "format": ["csv", "json"], "content": pa.array([content, b"[{}"], pa.binary())})
    out = list(sf._tokenize_batches(iter([batch]), rows_per_batch=4))
    assert all(b.num_rows <= 4 for b in out) and len(out) >= 7
    rows = pa.Table.from_batches(out).to_pylist()
    assert [r["record_no"] for r in rows if r["kind"] == "file"] == [len(content), 3]
    rows = [r for r in rows if r["kind"] != "file"]
    assert [r["record_no"] for r in rows if r["file_id"] == 1] == list(range(1, 26))
    assert [r["kind"] for r in rows if r["file_id"] == 2] == ["unreadable"]
