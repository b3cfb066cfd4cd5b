"""Byte-level BPE: texts to token ids and back, with the vocabulary of a rank file.

A text is split into pieces by a pattern, and most pieces are tokens as they stand. These are
looked up for many texts at once in a minimal perfect hash: a table with exactly one place for
each token, found without collisions. Any other piece is merged from its bytes, which form a
linked list; a heap gives the pair of lowest rank.

The vocabulary has a fixed size and travels with the task. Texts stay where they are.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import chunks, column_bytes, mix
from ledgerlake.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
MEMORY = 1 << 18  # merged pieces that a task remembers before it starts afresh


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A place from 0 to n - 1 for each of n distinct keys, given as bytes.

    Keys are read in words of eight bytes. Keys that share a bucket are moved together by the
    first shift that takes all of them to free places; a bucket of one key names its place.
    """

    def __init__(self, keys: list[bytes]):
        self.longest = max(map(len, keys), default=0)
        lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        data, starts = np.frombuffer(b"".join(keys), np.uint8), np.cumsum(lengths) - lengths
        words, hashes = self._read(data, starts, lengths)
        self._shifts = np.zeros(max(1, len(keys)), np.int64)
        bucket = (hashes % np.uint64(len(self._shifts))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if keys else []
        places, free = np.empty(len(keys), np.int64), np.ones(len(keys), bool)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            shift = 0
            while True:
                shift += 1
                found = self._moved(hashes[group], np.array([shift], np.uint64), len(keys))
                if free[found].all() and len(set(found.tolist())) == len(group):
                    break
            self._shifts[bucket[group[0]]], places[group], free[found] = shift, found, False
        single = np.array([g[0] for g in groups if len(g) == 1], np.int64)
        places[single] = np.flatnonzero(free)
        self._shifts[bucket[single]] = -1 - places[single]
        self.order = np.argsort(places)  # the key at each place
        self._words, self._lengths = words[:, self.order], lengths[self.order]

    @staticmethod
    def _moved(hashes: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
        return (mix(hashes + shifts * _SPREAD) % np.uint64(size)).astype(np.int64)

    def _read(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of every key, zero where it has ended, and a hash of them."""
        padded = np.concatenate([data, np.zeros(self.longest + 8, np.uint8)])
        at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        words = np.zeros((-(-self.longest // 8), len(starts)), np.uint64)
        hashes = lengths.astype(np.uint64)
        for i in range(len(words)):
            rows = np.flatnonzero(lengths > 8 * i)
            words[i, rows] = at[starts[rows] + 8 * i] & _MASKS[np.minimum(lengths[rows] - 8 * i, 8)]
            hashes[rows] = mix(hashes[rows] * _SPREAD ^ words[i, rows])
        return words, hashes

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For every stretch of ``data`` the index of the equal key, or -1."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.order):
            return found
        rows = np.flatnonzero(ends - starts <= self.longest)
        lengths = (ends - starts)[rows]
        words, hashes = self._read(data, starts[rows], lengths)
        shifts = self._shifts[(hashes % np.uint64(len(self._shifts))).astype(np.int64)]
        places = np.where(shifts < 0, -1 - shifts, self._moved(hashes, shifts.astype(np.uint64), len(self.order)))
        same = self._lengths[places] == lengths
        for ours, theirs in zip(words, self._words, strict=True):
            same &= theirs[places] == ours
        found[rows[same]] = self.order[places[same]]
        return found


def _merged(piece: bytes, ids: list[int], joined: list[int], heap: list[int], rank_of) -> list[int]:
    """Token ids of ``piece``, whose lowest-ranked neighbours are merged, leftmost first.

    At first each byte is a part. ``ids`` has the id of the part that starts at a byte,
    ``joined`` the rank of that part joined to the next (-1: no token), and ``heap`` those
    ranks with their starts. An entry that disagrees with ``joined`` is out of date.
    """
    size = len(piece)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heapify(heap)
    while heap:
        lowest = heappop(heap)
        rank, start = lowest >> 32, lowest & 0xFFFFFFFF
        if joined[start] != rank:
            continue
        ids[start] = rank
        middle = after[start]
        after[start] = end = after[middle]
        joined[start] = joined[middle] = -1
        if end < size:
            before[end] = start
            joined[start] = rank = rank_of(piece[start:after[end]], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | start)
        if start:
            left = before[start]
            joined[left] = rank = rank_of(piece[left:end], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | left)
    found, start = [], 0
    while start < size:
        found.append(ids[start])
        start = after[start]
    return found


class ByteBpe:
    """A vocabulary, from tokens to ids, and the pattern that splits texts into pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing}")
        self.ranks, self.pattern = ranks, pattern
        keys = list(ranks)
        self.hash, self.ids = PerfectHash(keys), np.array([ranks[k] for k in keys], np.int32)
        self.tokens = {i: token for token, i in ranks.items()}
        every = [bytes([b]) for b in range(256)]
        self._bytes = np.array([ranks[b] for b in every])
        self._pairs = np.array([ranks.get(a + b, -1) for a in every for b in every])

    def merged(self, pieces: list[bytes], block: int = 1 << 16) -> Iterator[list[int]]:
        """Token ids of pieces that are not empty, merged from their bytes."""
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        low = 0
        while low < len(pieces):
            first = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, first + block, "right")))
            cuts = np.concatenate([[0], ends[low:high] - first])
            data = np.frombuffer(b"".join(pieces[low:high]), np.uint8).astype(np.int64)
            joined = np.append(self._pairs[data[:-1] << 8 | data[1:]], -1)
            joined[cuts[1:] - 1] = -1
            starts = np.arange(len(data)) - np.repeat(cuts[:-1], np.diff(cuts))
            known = joined >= 0
            heaped = np.concatenate([[0], np.cumsum(known)])[cuts].tolist()
            heap, joined = (joined << 32 | starts)[known].tolist(), joined.tolist()
            ids, cuts = self._bytes[data].tolist(), cuts.tolist()
            for i, piece in enumerate(pieces[low:high]):
                here = slice(cuts[i], cuts[i + 1])
                yield _merged(piece, ids[here], joined[here], heap[heaped[i]:heaped[i + 1]], self.ranks.get)
            low = high

    def _merged_ids(self, pieces: list[bytes], known: dict[bytes, bytes]) -> list[bytes]:
        """Packed ids of all pieces. Those that are not ``known`` are merged, each once."""
        found = list(map(known.get, pieces))
        new = list(dict.fromkeys(pieces[i] for i, ids in enumerate(found) if ids is None))
        fresh = {piece: array("i", ids).tobytes() for piece, ids in zip(new, self.merged(new), strict=True)}
        if len(known) + len(fresh) > MEMORY:
            known.clear()
        known |= {piece: ids for piece, ids in fresh.items() if len(piece) < 256}
        return [fresh[piece] if ids is None else ids for piece, ids in zip(pieces, found, strict=True)]

    def encoded(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Ids of all texts, in blocks of rows; null reads as empty."""
        split, end_of, known = regex.compile(self.pattern).finditer, regex.Match.end, {}
        for low, high in chunks(texts):
            part = texts.slice(low, high - low)
            data, offsets = column_bytes(part)
            ends = [np.empty(0, np.int64)]
            for text, start, end in zip(part.to_pylist(), offsets, offsets[1:], strict=False):
                if text:
                    cuts = np.fromiter(map(end_of, split(text)), np.int64)
                    if end - start > len(text):  # characters to bytes
                        cuts = np.append(np.flatnonzero(data[start:end] & 0xC0 != 0x80), end - start)[cuts]
                    ends.append(cuts + start)
            ends = np.concatenate(ends)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
            token = self.hash.find(data, starts, ends)
            rest, raw = np.flatnonzero(token < 0), data.tobytes()
            merges = self._merged_ids([raw[a:b] for a, b in zip(starts[rest].tolist(), ends[rest].tolist(), strict=True)], known)
            sizes = np.ones(len(token), np.int64)
            sizes[rest] = np.fromiter(map(len, merges), np.int64, len(merges)) // 4
            last = np.concatenate([[0], np.cumsum(sizes)])
            whole = np.repeat(token >= 0, sizes)
            ids = np.empty(last[-1], np.int32)
            ids[whole] = self.ids[token[token >= 0]]
            ids[~whole] = np.frombuffer(b"".join(merges), np.int32)
            cuts = last[np.searchsorted(ends, offsets, "right")]
            yield pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))

    def decoded(self, ids: pa.ListArray) -> Iterator[bytes]:
        """The bytes behind every list of ids; null reads as empty."""
        for row in ids:
            yield b"".join(map(self.tokens.__getitem__, row.values.to_numpy(zero_copy_only=False).tolist())
                           if row.is_valid else ())


def _with_column(df: DataFrame, source: str, name: str, kind: str, convert) -> DataFrame:
    """``df`` with a column ``name`` that ``convert`` makes from the Arrow arrays of ``source``."""
    columns = [c for c in df.columns if c.lower() != name.lower()]
    kept = df.select(F.col(f"`{source}`").alias("_source"), *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for made in convert(batch.column(0)):
                rest = batch.slice(low, len(made)).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, made], [*(f"_{i}" for i in range(len(columns))), "_made"])
                low += len(made)

    types = [f"_{i} {df.schema[c].dataType.simpleString()}" for i, c in enumerate(columns)]
    return kept.mapInArrow(run, ", ".join([*types, f"_made {kind}"])).toDF(*columns, name)


def encode(docs: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole ``text`` in the column ``ids``.

    Null and empty texts have no ids. Special tokens are ordinary text. Rows and other columns
    stay as they are, but a column called like ``ids`` is replaced. What counts as a letter or
    a digit follows the Unicode version of the installed regex library.
    """
    return _with_column(docs, text, ids, "array<int>", bpe.encoded)


def decode(docs: DataFrame, bpe: ByteBpe, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for in the column ``text``.

    Null and empty lists give no bytes. An id that the vocabulary lacks fails the job.
    """
    def convert(column: pa.Array, rows: int = 256) -> Iterator[pa.Array]:
        for low in range(0, len(column), rows):
            yield pa.array(bpe.decoded(column.slice(low, rows)), pa.binary())

    return _with_column(docs, ids, text, "binary", convert)


def encoding_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every whole text in ``documents``, with hashes of the ids and of
    the bytes they decode to.

    ``vocabulary`` is the rank file, by default that of many languages in TOKENIZER_DIR.
    """
    bpe = ByteBpe(read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, bpe).drop("text"), bpe).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
