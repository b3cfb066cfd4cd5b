"""XML sales documents: <UelSample> holding <SalesItem> records."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from xml.parsers import expat

from ledgerlake.sources import SALES_COLUMNS, Unreadable

ROOT_TAG = "UelSample"
RECORD_TAG = "SalesItem"


def parse_document(content: bytes) -> ET.Element:
    """The root element; raises Unreadable when the bytes are not well-formed XML."""
    try:
        return ET.fromstring(content)
    except ET.ParseError as exc:
        raise Unreadable(f"not well-formed XML: {exc}") from None


def child_text(record: ET.Element, name: str) -> str | None:
    """Text of the first child called ``name``, entities decoded and trimmed.

    None when the child is absent or empty.
    """
    child = record.find(name)
    if child is None:
        return None
    text = "".join(child.itertext()).strip()
    return text or None


def sales_items(content: bytes, wanted=(*SALES_COLUMNS, "ProductName")
                ) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Yield (record_no, values) for each SalesItem directly under a UelSample root.

    SalesItem elements deeper in the tree are not records. A document whose
    root is not UelSample has no records; one that is not well-formed raises.
    """
    root = parse_document(content)
    if root.tag != ROOT_TAG:
        raise Unreadable(f"root element is {root.tag!r}, not {ROOT_TAG!r}")
    records = (child for child in root if child.tag == RECORD_TAG)
    for record_no, record in enumerate(records, start=1):
        yield record_no, {name: child_text(record, name) for name in wanted}


def _start_tag_end(data: bytes, start: int) -> int:
    """Offset just past the '>' that closes the start tag beginning at ``start``."""
    quote = None
    i = start
    while i < len(data):
        ch = data[i:i + 1]
        if quote:
            if ch == quote:
                quote = None
        elif ch in (b'"', b"'"):
            quote = ch
        elif ch == b">":
            return i + 1
        i += 1
    return len(data)


def find_elements(content: bytes, tag: str) -> list[tuple[int, str]]:
    """(position, markup) of every element named ``tag`` at any depth, in start-tag order.

    Markup is the exact source text from the start tag's '<' to the end tag's
    '>' (or the whole self-closing tag). Nested elements of the same name are
    all reported. Raises Unreadable when the document is not well-formed.
    """
    parser = expat.ParserCreate()
    stack: list[tuple[str, int]] = []
    spans: list[list[int]] = []

    def on_start(name, _attrs):
        index = parser.CurrentByteIndex
        if name == tag:
            spans.append([index, -1])
            stack.append((name, len(spans) - 1))
        else:
            stack.append((name, -1))

    def on_end(_name):
        _, slot = stack.pop()
        if slot >= 0:
            start = spans[slot][0]
            tag_end = _start_tag_end(content, start)
            if content[tag_end - 2:tag_end] == b"/>":
                spans[slot][1] = tag_end
            else:
                spans[slot][1] = content.index(b">", parser.CurrentByteIndex) + 1

    parser.StartElementHandler = on_start
    parser.EndElementHandler = on_end
    try:
        parser.Parse(content, True)
    except expat.ExpatError as exc:
        raise Unreadable(f"not well-formed XML: {exc}") from None
    return [(position, content[start:end].decode("utf-8", errors="replace"))
            for position, (start, end) in enumerate(spans)]


def record_field(content: bytes, index: int, field: str) -> str | None:
    """Trimmed text of ``field`` in the record at 0-based ``index``; None if there is none."""
    root = parse_document(content)
    if root.tag != ROOT_TAG:
        raise Unreadable(f"root element is {root.tag!r}, not {ROOT_TAG!r}")
    records = [child for child in root if child.tag == RECORD_TAG]
    if index < 0 or index >= len(records):
        return None
    return child_text(records[index], field)
