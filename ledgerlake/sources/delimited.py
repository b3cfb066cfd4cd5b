"""CSV and tab-delimited sales files."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

from ledgerlake.sources import SALES_COLUMNS, Unreadable

BOM = "﻿"
# A quoted field may hold a whole file's worth of text (an unclosed quote runs to
# the end), so the per-field limit is the largest one the csv module accepts.
FIELD_SIZE_LIMIT = 2**31 - 1


def decode_text(content: bytes) -> str:
    """UTF-8 with one leading byte-order mark dropped; invalid bytes become U+FFFD."""
    text = content.decode("utf-8", errors="replace")
    return text[1:] if text.startswith(BOM) else text


def delimited_records(content: bytes, delimiter: str, wanted=(*SALES_COLUMNS, "ProductName")
                      ) -> Iterator[tuple[int, bool, dict[str, str | None]]]:
    """Yield (record_no, kept, values) for every record after the header.

    Records end at line breaks outside quotes; blank lines add nothing. A field
    that starts with a double quote is quoted, with "" for one quote inside.
    The first record is the header and columns are found by exact name; an
    absent column is None. A record whose field count differs from the
    header's is yielded with kept=False and no values, but still numbered.
    """
    # Set here, not at import: executors receive this function, not the module.
    csv.field_size_limit(FIELD_SIZE_LIMIT)
    reader = csv.reader(io.StringIO(decode_text(content), newline=""), delimiter=delimiter,
                        quotechar='"', doublequote=True, strict=False)
    header = None
    positions: dict[str, int] = {}
    record_no = 0
    try:
        rows = list(reader)
    except csv.Error as exc:
        raise Unreadable(f"not delimited text: {exc}") from None
    for fields in rows:
        if not fields:
            continue
        if header is None:
            header = fields
            for i, name in enumerate(header):
                positions.setdefault(name, i)
            continue
        record_no += 1
        if len(fields) != len(header):
            yield record_no, False, {}
            continue
        yield record_no, True, {name: (fields[positions[name]] if name in positions else None)
                                for name in wanted}
