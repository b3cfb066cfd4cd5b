"""The trie of all beginnings that conversations share, with totals for every node.

Conversations are sorted by their turns and cut into shards at splitters taken from a sample.
A node whose conversations lie in more than one shard is a beginning of a splitter, so the
broadcast trie of the splitters, the skeleton, holds all such nodes. Each shard finishes every
other node while it streams over its sorted conversations, and reports partial totals for
nodes of the skeleton, which are added up afterwards.

A turn is known by a digest of its role and text, followed by the length of the text, so texts
are neither sorted nor shuffled.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table

STEP = 20  # bytes of a turn in a path: 16 of its digest, 4 of the length of its text
SAMPLES = 32  # conversations looked at for each splitter
CHUNK = 1 << 16  # ids of a skeleton node that are passed on as one text

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
_FOUND = f"{NODE}, node long, above long"


def _step(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(named), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the steps of its turns in order, of every conversation."""
    step = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    _step(F.col("role"), F.col("text")).alias("step"))
    rows = turns.select("conv_id", step.alias("step"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("step")), lambda x: x["step"])
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.unhex(F.array_join(ordered, "")).alias("path"))


def _shared(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    most = min(len(a), len(b)) // STEP
    if a[:most * STEP] == b[:most * STEP]:
        return most
    depth = 0
    while a[depth * STEP:(depth + 1) * STEP] == b[depth * STEP:(depth + 1) * STEP]:
        depth += 1
    return depth


class Skeleton:
    """The trie of the splitters. Its nodes are numbered, with the root as 0."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters, self.parents, self.depths, self.lines = splitters, [-1], [0], []
        last, line = b"", [0]
        for path, _ in splitters:
            line = line[:_shared(last, path) + 1]
            for depth in range(len(line), len(path) // STEP + 1):
                self.parents.append(line[-1])
                self.depths.append(depth)
                line.append(len(self.parents) - 1)
            self.lines.append(line)
            last = path

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def line(self, shard: int, path: bytes) -> list[int]:
        """Numbers of the nodes on ``path`` that belong to the skeleton, from the root on.

        If a beginning of ``path`` is one of any splitter, it is one of the splitter at either
        end of its shard.
        """
        ends = [i for i in (shard - 1, shard) if 0 <= i < len(self.splitters)]
        depth, at = max(((_shared(path, self.splitters[i][0]), i) for i in ends), default=(0, -1))
        return self.lines[at][:depth + 1] if ends else [0]


def skeleton_of(paths: DataFrame, shards: int) -> Skeleton:
    """Splitters for about ``shards`` even shards, each as short as it can be.

    Of two neighbours in the sample, the later one's first differing turn ends the splitter;
    only a group of equal conversations is split at a whole path and an id.
    """
    every = max(1, paths.count() // (SAMPLES * shards))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id")
    found = sorted((bytes(r.path), r.conv_id) for r in sample.toLocalIterator())
    splitters = []
    for i in range(1, shards):
        at = i * len(found) // shards
        if at:
            (before, _), (path, conv_id) = found[at - 1], found[at]
            short = path[:(_shared(before, path) + 1) * STEP]
            splitters.append((path, conv_id) if before == path else (short, -1 << 63))
    return Skeleton(sorted(set(splitters)))


class _Node:
    """An open node: totals of what lies below it so far, without nodes of the skeleton."""

    __slots__ = ("children", "depth", "ends", "least", "leaves", "n", "number", "saved", "size", "waiting")

    def __init__(self, depth: int, number: int | None, size: int):
        self.depth, self.number, self.size = depth, number, size
        self.least, self.ends, self.waiting = None, [], []
        self.n = self.children = self.leaves = self.saved = 0

    def add(self, least: int | None, n: int, leaves: int = 0, saved: int = 0) -> None:
        self.n, self.leaves, self.saved = self.n + n, self.leaves + leaves, self.saved + saved
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


class _Shard:
    """Nodes of one task's sorted conversations. ``rows`` holds those found so far."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.rows, self.open, self.shard, self.path = skeleton, [], [], None, b""

    def _close(self) -> None:
        node = self.open.pop()
        if node.number is not None:
            self._pass_on(node)
            self.rows.append([node.least, node.depth, None, node.n, node.children, node.leaves, node.saved,
                              None, node.number, None])
            return
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
        digest = hashlib.sha256(_joined(node.ends).encode()).hexdigest()
        for row in node.waiting:
            row[2] = node.least
        self.rows += node.waiting
        above = self.open[-1]
        row = [node.least, node.depth, None, node.n, node.children, leaves, saved, digest, None, above.number]
        # The smallest conversation of the node above is known once that node closes.
        (self.rows if above.number is not None else above.waiting).append(row)
        above.add(node.least, node.n, leaves, saved)
        above.children += 1

    def _pass_on(self, node: _Node) -> None:
        if node.ends:
            self.rows.append([node.ends[0], None, None, None, None, None, None, _joined(node.ends), node.number, None])
            node.ends = []

    def add(self, shard: int, path: bytes, conv_id: int) -> None:
        if shard != self.shard:
            self.finish()
            self.shard, self.open = shard, [_Node(0, 0, 0)]
        if path != self.path or len(self.open) != len(path) // STEP + 1:
            kept = min(_shared(self.path, path), len(self.open) - 1) + 1
            while len(self.open) > kept:
                self._close()
            line = self.skeleton.line(shard, path)
            for depth in range(kept, len(path) // STEP + 1):
                size = int.from_bytes(path[depth * STEP - 4:depth * STEP])
                self.open.append(_Node(depth, line[depth] if depth < len(line) else None, size))
            self.path = path
        node = self.open[-1]
        node.add(conv_id, 1)
        node.ends.append(conv_id)
        if node.number is not None and len(node.ends) == CHUNK:
            self._pass_on(node)

    def finish(self) -> None:
        while self.open:
            self._close()

    def taken(self) -> pa.RecordBatch:
        types = [pa.string() if i == 7 else pa.int64() for i in range(10)]
        names = [x.split()[0] for x in _FOUND.split(", ")]
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * 10
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _in_shards(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """``paths`` with their ``shard``, each shard in one task and sorted."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [skeleton.shard(p, c) for p, c in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *batch.columns],
                                             ["shard", "path", "conv_id"])

    placed = paths.select("path", "conv_id").mapInArrow(place, "shard int, path binary, conv_id long")
    return placed.repartitionById(len(skeleton.splitters) + 1, F.col("shard")).sortWithinPartitions(
        "shard", "path", "conv_id")


def _shard_nodes(skeleton: Skeleton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = _Shard(skeleton)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                nodes.add(*row)
            yield nodes.taken()
        nodes.finish()
        yield nodes.taken()
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, whose pieces come in order."""
    last, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == last:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(last)
                    digests.append(digest.hexdigest())
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends"])


def _skeleton_rows(found: DataFrame, skeleton: Skeleton, sizes: dict[int, int]) -> list[tuple]:
    """Totals of the skeleton's nodes, from the partial totals of all shards."""
    parts = found.where("node IS NOT NULL AND depth IS NOT NULL").groupBy("node").agg(
        F.min("conv_id"), *(F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    pieces = found.where("node IS NOT NULL AND depth IS NULL").select("node", "ends_sha256", "conv_id")
    ends = dict(map(tuple, pieces.repartition("node").sortWithinPartitions("node", "conv_id").select(
        "node", "ends_sha256").mapInArrow(_digests, "node long, ends string").collect()))
    total = {r[0]: list(r[1:]) for r in parts.collect()}
    none = hashlib.sha256().hexdigest()
    for node in range(len(skeleton.parents) - 1, -1, -1):  # children have larger numbers
        if node not in total:
            continue
        least, n, children, leaves, saved = total[node]
        total[node][3:] = leaves, saved = leaves or 1, saved + (n - 1) * sizes[node]
        if node:
            above = total[skeleton.parents[node]]
            above[0] = least if above[0] is None else min(above[0], least)
            above[1:] = above[1] + n, above[2] + 1, above[3] + leaves, above[4] + saved
    return [(t[0], skeleton.depths[i], total[skeleton.parents[i]][0] if i else None, *t[1:], ends.get(i, none), i)
            for i, t in total.items()]


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` may name
    conversations that have no turns. A null role or text reads as empty, turns without a
    number come first, turns of one number are ordered by role and then by digest, and
    repeated rows are repeated turns. Rows without ``conv_id`` belong to no conversation.
    Other columns are not read.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns and
    ``parent_conv_id`` the ``conv_id`` of the node one turn shorter (null for the root).
    ``n_convs`` counts the conversations, ``n_children`` the nodes one turn longer and
    ``n_leaves`` the childless nodes from here on. ``saved_tokens`` sums, from here on, the
    characters that need not be read again because conversations share them. ``ends_sha256``
    is the hash of the comma-joined ids of the conversations that end here. Without
    conversations there are no rows.

    A conversation's digests (20 bytes a turn) are held in memory, its texts are not.
    """
    spark = turns.sparkSession
    paths = write_table(conversation_paths(turns, ids), work_folder(spark, "conversation-paths"))
    skeleton = skeleton_of(paths, shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
    sizes = {0: 0} | {node: int.from_bytes(path[depth * STEP - 4:depth * STEP])
                      for (path, _), line in zip(skeleton.splitters, skeleton.lines, strict=True)
                      for depth, node in enumerate(line) if depth}
    found = write_table(_in_shards(paths, skeleton).mapInArrow(_shard_nodes(skeleton), _FOUND),
                        work_folder(spark, "conversation-nodes"))
    top = spark.createDataFrame(_skeleton_rows(found, skeleton, sizes), f"{NODE}, node long")
    columns = [x.split()[0] for x in NODE.split(", ")]
    above = F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id")))
    rest = found.where("node IS NULL").join(above, "above", "left").withColumn(
        "parent_conv_id", F.coalesce("above_conv_id", "parent_conv_id"))
    return rest.select(*columns).unionByName(top.select(*columns))
