"""JSON sales documents in record (array) or column (object) layout."""

from __future__ import annotations

import json
from collections.abc import Iterator

from ledgerlake.sources import INTEGER_COLUMNS, SALES_COLUMNS, Unreadable
from ledgerlake.sources.delimited import BOM


def json_value(value, integer: bool) -> tuple[str | None, bool]:
    """(text to type, invalid) for one JSON value.

    Integer columns take numbers without a fractional part, the others any
    number; strings, booleans, arrays and objects are present but invalid.
    """
    if value is None:
        return None, False
    if isinstance(value, bool):
        return None, True
    if isinstance(value, int):
        return str(value), False
    if isinstance(value, float):
        if integer:
            return (str(int(value)), False) if value.is_integer() else (None, True)
        return repr(value), False
    return None, True


def _no_constant(name: str):
    """NaN and Infinity are no JSON, though Python's reader takes them."""
    raise ValueError(f"{name} is not a JSON value")


def _record(obj: dict) -> tuple[dict[str, str | None], list[str]]:
    values, invalid = {}, []
    for name in SALES_COLUMNS:
        text, bad = json_value(obj.get(name), name in INTEGER_COLUMNS)
        values[name] = text
        if bad:
            invalid.append(name)
    values["ProductName"] = None
    return values, invalid


def json_records(content: bytes) -> Iterator[tuple[int, dict[str, str | None], list[str]]]:
    """Yield (record_no, values, invalid columns) for each record of one document.

    An array gives one record per object element, numbered by 1-based position.
    An object maps column names to {row label: value}; each integer label
    present in any column is a record numbered label + 1. Raises Unreadable on
    anything that is not a UTF-8 JSON document.
    """
    try:
        text = content.decode("utf-8")
        if text.startswith(BOM):
            text = text[1:]
        doc = json.loads(text, parse_constant=_no_constant)
    except (UnicodeDecodeError, ValueError) as exc:
        raise Unreadable(f"not a JSON document: {exc}") from None
    if isinstance(doc, list):
        for position, element in enumerate(doc, start=1):
            if isinstance(element, dict):
                values, invalid = _record(element)
                yield position, values, invalid
    elif isinstance(doc, dict):
        columns = {name: col for name, col in doc.items() if isinstance(col, dict)}
        labels = sorted({int(label) for col in columns.values() for label in col
                         if _is_label(label)})
        for label in labels:
            key = str(label)
            row = {name: col[key] for name, col in columns.items() if key in col}
            values, invalid = _record(row)
            yield label + 1, values, invalid


def _is_label(label: str) -> bool:
    """True for a row number as a decimal without leading zeros that fits a record number."""
    return label.isascii() and label.isdigit() and len(label) < 19 and str(int(label)) == label
