"""Words of whole text columns as numpy arrays.

A word is a run of bytes of one class, so splitting needs no Python object per word:
an Arrow string column is classed, cut and hashed as arrays. Working memory is
proportional to the column chunk handed in, and ``chunks`` bounds that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_WORD_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xD6E8FEB86659FD93

# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
BLANK_SEPARATED = np.ones(256, dtype=bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

# Digits, a-z and every byte of a non-ASCII character; for text in lower case.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each value; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; a longer text is a range of its own."""
    offsets = column_bytes(column)[1]
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high
        low = high


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Start and end byte of every word, and for each value the index of its first word."""
    inside = is_word[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[cuts] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    # Looked up by text, so that what a process keeps is not sent along with this function.
    kept = globals().setdefault("_kept_powers", {})
    if (base, size) in kept:
        return kept[base, size]
    if len(kept) == 4:
        kept.clear()
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    kept[base, size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return kept[base, size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RunHasher:
    """Hashes of arbitrary runs of one value sequence, each from two running sums."""

    def __init__(self, values: np.ndarray, base: int = _RUN_BASE):
        size = 1 << max(20, int(len(values)).bit_length())
        up, self._down = _powers(base, size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of every word, computed over blocks of at least one word."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + block, "right")))
        first = starts[low]
        values = data[first:ends[high - 1]].astype(np.uint64)
        values += np.uint64(1)
        out[low:high] = RunHasher(values, _WORD_BASE)(starts[low:high] - first,
                                                      ends[low:high] - first)
        low = high
    return out
