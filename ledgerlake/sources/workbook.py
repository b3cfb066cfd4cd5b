"""XLSX sales workbooks: the first listed worksheet, header in row 1.

Decoded with the standard library (zipfile and ElementTree); a workbook is
one indivisible file, so parallelism comes from reading many workbooks.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

from ledgerlake.sources import INTEGER_COLUMNS, SALES_COLUMNS, Unreadable

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_INT_TEXT = re.compile(r"[+-]?[0-9]+\Z")


def _relationships(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Id -> (type, absolute part name) for the relationships of ``part``."""
    folder, name = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", name + ".rels")
    if rels_name not in archive.namelist():
        return {}
    found = {}
    for rel in ET.fromstring(archive.read(rels_name)).iter(f"{PKG_REL}Relationship"):
        target = rel.get("Target", "")
        absolute = target.lstrip("/") if target.startswith("/") else \
            posixpath.normpath(posixpath.join(folder, target))
        found[rel.get("Id")] = (rel.get("Type", ""), absolute)
    return found


def _shared_strings(archive: zipfile.ZipFile, part: str | None) -> list[str]:
    if not part or part not in archive.namelist():
        return []
    strings = []
    for item in ET.fromstring(archive.read(part)).iter(f"{MAIN}si"):
        strings.append("".join(t.text or "" for t in item.iter(f"{MAIN}t")
                               if not _in_phonetic(item, t)))
    return strings


def _in_phonetic(item: ET.Element, text: ET.Element) -> bool:
    return any(text in list(ph.iter(f"{MAIN}t")) for ph in item.iter(f"{MAIN}rPh"))


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index


def _cell(cell: ET.Element, shared: list[str]) -> tuple[str, str | None]:
    """(kind, text) of one cell: 'text' for shared and inline strings, else 'number'.

    Any other cell with a value (numbers, booleans, formula results, errors)
    is read as a number; its text then either parses as one or is invalid.
    """
    kind = cell.get("t", "n")
    value = cell.find(f"{MAIN}v")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return "text", None if node is None else "".join(t.text or ""
                                                          for t in node.iter(f"{MAIN}t"))
    if value is None or value.text is None:
        return "empty", None
    if kind == "s":
        index = int(value.text)
        return "text", shared[index] if 0 <= index < len(shared) else None
    return "number", value.text.strip()


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, tuple[str, str | None]]]]:
    """Yield (row number, {column index: (kind, text)}) for the first listed worksheet."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        package = _relationships(archive, "")
        workbook_part = next((target for kind, target in package.values()
                              if kind.endswith("/officeDocument")), "xl/workbook.xml")
        workbook = ET.fromstring(archive.read(workbook_part))
        rels = _relationships(archive, workbook_part)
        sheets = workbook.find(f"{MAIN}sheets")
        if sheets is None or len(sheets) == 0:
            return
        sheet_part = rels[sheets[0].get(f"{REL}id")][1]
        shared_part = next((target for kind, target in rels.values()
                            if kind.endswith("/sharedStrings")), None)
        shared = _shared_strings(archive, shared_part)
        sheet = ET.fromstring(archive.read(sheet_part))
    except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError, OSError) as exc:
        raise Unreadable(f"not a readable workbook: {exc}") from None
    data = sheet.find(f"{MAIN}sheetData")
    if data is None:
        return
    previous_row = 0
    for row in data.iter(f"{MAIN}row"):
        row_number = int(row.get("r")) if row.get("r") else previous_row + 1
        previous_row = row_number
        cells: dict[int, tuple[str, str | None]] = {}
        previous_col = 0
        for cell in row.iter(f"{MAIN}c"):
            match = _CELL_REF.match(cell.get("r", ""))
            col = _column_index(match.group(1)) if match else previous_col + 1
            previous_col = col
            kind, text = _cell(cell, shared)
            cells[col] = (kind, text)
        yield row_number, cells


def _typed_text(kind: str, text: str | None, integer: bool) -> tuple[str | None, bool]:
    """(text to type, invalid) for one cell of a sales column."""
    if kind == "text":
        return text, False
    if not integer or _INT_TEXT.match(text):
        return text, False
    try:
        number = float(text)
    except ValueError:
        return None, True
    return (str(int(number)), False) if number.is_integer() else (None, True)


def workbook_records(content: bytes) -> Iterator[tuple[int, dict[str, str | None], list[str]]]:
    """Yield (record_no, values, invalid columns) for rows below the header row.

    Columns are located by header text in row 1; record_no = row number - 1.
    """
    try:
        rows = list(first_sheet_rows(content))
    except (KeyError, ValueError, IndexError, ET.ParseError) as exc:
        raise Unreadable(f"malformed worksheet: {exc}") from None
    header: dict[str, int] = {}
    for row_number, cells in rows:
        if row_number == 1:
            for col, (_, text) in sorted(cells.items()):
                if text is not None:
                    header.setdefault(text, col)
            continue
        if row_number < 1 or not cells:
            continue
        values, invalid = {}, []
        for name in SALES_COLUMNS:
            cell = cells.get(header[name]) if name in header else None
            if cell is None or cell[0] == "empty":
                values[name] = None
                continue
            text, bad = _typed_text(cell[0], cell[1], name in INTEGER_COLUMNS)
            values[name] = text
            if bad:
                invalid.append(name)
        values["ProductName"] = None
        yield row_number - 1, values, invalid
