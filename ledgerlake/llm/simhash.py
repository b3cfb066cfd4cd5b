"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree on at least two of
``radius + 2`` bands. So every distinct fingerprint goes to one shard per pair of bands, and
each shard keeps its fingerprints in a BK-tree, whose children hang on edges labelled with
their Hamming distance to the parent. A search follows only edges whose label lies within
the radius of the distance to the parent.

Shards are dealt out by a shuffle. Each reports a spanning forest of its links, fewer links
than fingerprints, and the components of all links are found with joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import set_aside
from ledgerlake.llm.components import component_roots
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table
from ledgerlake.tables import read_table

_BYTE_LANES = np.uint64(0x0101010101010101)


def _bits_set(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits, lowest bit first."""
    total = np.zeros(64, np.int64)
    heads = np.arange(0, len(hashes), 255)
    for bit in range(8):
        # Eight bits are counted at once, in the bytes of one number, which hold up to 255.
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LANES, heads)
        total[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return total


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the word shingles of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20), len(joined))
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1:]
    parts = map(joined.__getitem__, map(slice, starts[:len(ends)].tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64, len(ends))
    over_half = 2 * _bits_set(hashes) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text", shingle: int = 4) -> DataFrame:
    """``keys`` of every row with the ``fingerprint`` (long) of its whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(0)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(prints.view(np.int64))],
                                             [*keys, "fingerprint"])

    rows = docs.select(F.col(text).cast("string"), *keys)
    return rows.mapInArrow(run, ", ".join(
        f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys) + ", fingerprint long")


class BkTree:
    """Distinct fingerprints as a tree over one array; each subtree is a slice of it."""

    LEAF = 64

    def __init__(self, prints: np.ndarray):
        self.prints, self._edges, todo = prints.copy(), {}, [(0, len(prints))]
        while todo:
            low, high = todo.pop()
            if high - low <= self.LEAF:
                continue
            below = self.prints[low + 1:high]
            apart = np.bitwise_count(below ^ self.prints[low])
            order = np.argsort(apart, kind="stable")
            below[:] = below[order]
            edges = (low + 1 + np.searchsorted(apart[order], np.arange(66))).tolist()
            self._edges[low, high] = edges
            todo += [x for x in zip(edges[:-1], edges[1:], strict=True) if x[0] < x[1]]

    def near(self, value: np.uint64, radius: int) -> np.ndarray:
        """Places in ``prints`` of all fingerprints within ``radius`` bits of ``value``."""
        found, todo = [], [(0, len(self.prints))]
        while todo:
            low, high = todo.pop()
            edges = self._edges.get((low, high))
            if edges is None:
                found.append(low + np.flatnonzero(np.bitwise_count(self.prints[low:high] ^ value) <= radius))
                continue
            apart = int(np.bitwise_count(self.prints[low] ^ value))
            if apart <= radius:
                found.append(np.array([low]))
            labels = range(max(1, apart - radius), min(64, apart + radius) + 1)
            todo += [(edges[k], edges[k + 1]) for k in labels if edges[k] < edges[k + 1]]
        return np.concatenate(found)


def _forest(prints: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that connect whatever chains of near fingerprints connect, without cycles."""
    tree = BkTree(prints)
    fresh, a, b = np.ones(len(prints), bool), [], []
    for root in range(len(prints)):
        if not fresh[root]:
            continue
        fresh[root] = False
        todo = [root]
        while todo:
            at = todo.pop()
            near = tree.near(tree.prints[at], radius)
            near = near[fresh[near]]
            fresh[near] = False
            todo += near.tolist()
            a += [tree.prints[at]] * len(near)
            b += tree.prints[near].tolist()
    return a, b


def _shard_links(radius: int):
    """Links inside each shard, for rows (shard, print) sorted by shard."""
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(heads, len(keys)))
        pairs = heads[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        a, b = [prints[pairs]], [prints[pairs + 1]]
        for head, size in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            for side, part in zip((a, b), _forest(prints[head:head + size], radius), strict=True):
                side.append(np.array(part, np.uint64))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if batch.num_rows:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
                done = int(np.searchsorted(keys == keys[-1], True))  # the last shard may go on
                if done:
                    yield links(keys[:done], prints[:done])
                    keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield links(keys, prints)
    return run


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) joining all distinct ``fingerprint`` values that chains of at most
    ``radius`` differing bits join. Fingerprints must be distinct and not null."""
    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [(((1 << high) - 1) ^ ((1 << low) - 1)) for low, high in zip(edges, edges[1:], strict=False)]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(
        F.lit((x | y) - (1 << 64) if (x | y) >> 63 else x | y)))
        for i, (x, y) in enumerate(combinations(masks, 2))]
    rows = distinct.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")
    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _shard_links(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, keys: list[str], text: str = "text", shingle: int = 4,
                          radius: int = 4) -> DataFrame:
    """``keys`` and ``fingerprint`` of every row, and the smallest keys of its group.

    Rows belong to one group if a chain of fingerprints, each at most ``radius`` bits from
    the next, joins them. Texts without words, null included, have fingerprint 0 and are
    linked like any other. ``group`` is a struct of ``keys``; a null key counts as largest.
    """
    spark = docs.sparkSession
    prints = write_table(fingerprints(docs, keys, text, shingle), work_folder(spark, "fingerprints"))
    order = F.struct(*(x for k in keys for x in (F.col(k).isNull().alias(f"no_{k}"), F.col(k).alias(k))))
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min(order).alias("least")),
                           work_folder(spark, "distinct-fingerprints"))
    roots = component_roots(near_links(distinct.select("fingerprint"), radius))
    rooted = write_table(distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")),
        work_folder(spark, "rooted-fingerprints"))
    # Stored minima leave the join free to split a group of very many fingerprints.
    first = write_table(rooted.groupBy("root").agg(F.min("least").alias("first")),
                        work_folder(spark, "first-documents"))
    groups = write_table(
        rooted.join(first, "root").select(
            "fingerprint", F.struct(*(F.col(f"first.{k}") for k in keys)).alias("group")),
        work_folder(spark, "fingerprint-groups"))
    return prints.join(groups, "fingerprint").select(*keys, "fingerprint", "group")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("group.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest key, unchanged.

    Of repeated rows one stays; a null key counts as largest.
    """
    docs, restore = set_aside(docs, key, text)
    marked = docs.withColumn("_digest", F.md5(F.concat_ws(
        "\\0", F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(text).cast("string"))))
    groups = near_duplicate_groups(marked, [key, "_digest"], text, shingle, radius)
    first = groups.select(F.col("group._digest").alias("_digest")).distinct()
    return restore(marked.join(first, "_digest").dropDuplicates(["_digest"]).select(*docs.columns))
