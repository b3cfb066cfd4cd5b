"""Finding benchmark texts in training documents with a positional inverted index.

``build_index`` turns documents into index shards: for a few thousand documents each,
the sorted terms and, per term, the positions where it stands. Shards are rows of an
ordinary table, so the index is built, stored and searched without moving any posting
between machines, and one term found in every document is spread over all shards.

``search`` takes phrases of consecutive benchmark words to every shard. A phrase starts
from its rarest term there; the other terms' position lists, shifted by their offset in
the phrase, are intersected with it from rare to frequent. A phrase with an absent term
costs one lookup, so nearly all phrases end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import set_aside
from ledgerlake.llm.words import (LETTERS_AND_DIGITS, ascii_lower, chunks, column_bytes,
                                  word_hashes, word_spans)
from ledgerlake.session import work_folder
from ledgerlake.sinks import temporary_table, write_table
from ledgerlake.tables import read_table

# Benchmark words sent to the executors at a time (8 bytes each).
QUERY_BLOCK_WORDS = 1_000_000
_INDEX = "lengths array<int>, terms binary, counts binary, postings binary"
_HITS = ("shard string, row int, n_near int, spans array<struct<start:int,end:int>>, "
         "items array<string>")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_HIT_SCHEMA = pa.schema([("shard", pa.string()), ("row", pa.int32()), ("n_near", pa.int32()),
                         ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = column_bytes(column)
    data = ascii_lower(data)
    starts, ends, first = word_spans(data, offsets, LETTERS_AND_DIGITS)
    return word_hashes(data, starts, ends), first


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index shards of ``docs``: the keys of their documents, word counts, terms and postings.

    Shards are numbered as they are computed, so write the index to a table before a search.

    Words are runs of letters, digits and non-ASCII characters after lower-casing A-Z. A
    null text has no words; null and repeated keys are kept, as rows are told apart by
    their place in the shard.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunks(batch.column(1)):
                keys, texts = (c.slice(low, high - low) for c in batch.columns)
                hashes, first = _terms(texts)
                order = np.argsort(hashes, kind="stable").astype(np.int32)
                ranked = hashes[order]
                heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])
                                       ) if len(ranked) else np.empty(0, np.int64)
                counts = np.diff(np.append(heads, len(ranked))).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
                lengths = pa.array([np.diff(first)], pa.list_(pa.int32()))
                blobs = [pa.array([b.tobytes()], pa.binary()) for b in (ranked[heads], counts, order)]
                yield pa.RecordBatch.from_arrays(
                    [keys, lengths, *blobs], ["keys", "lengths", "terms", "counts", "postings"])

    rows = docs.select(key, F.col(text).cast("string"))
    made = rows.mapInArrow(shards, f"keys array<{key_type}>, {_INDEX}")
    return made.withColumn("shard", F.monotonically_increasing_id().cast("string"))


def _query_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    """The benchmark as lists of (item, terms), each of about QUERY_BLOCK_WORDS words."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).toLocalIterator():
        terms = _terms(pa.array([row[1]], pa.string()))[0]
        if len(terms):
            block.append((row[0], terms))
            size += len(terms)
        if size >= QUERY_BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


class _Shard:
    """Position lists of one shard, and the phrase searches over them."""

    def __init__(self, lengths: list[int], terms: bytes, counts: bytes, postings: bytes):
        self.first = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        self.terms, self.counts = np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.int32)
        self.heads = np.cumsum(self.counts, dtype=np.int64) - self.counts
        self.all_postings = np.frombuffer(postings, np.int32)

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each term in the dictionary, and how often it stands in the shard."""
        if not len(self.terms):
            return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int32)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at, np.where(self.terms[at] == terms, self.counts[at], 0)

    def postings(self, at: int) -> np.ndarray:
        return self.all_postings[self.heads[at]:self.heads[at] + self.counts[at]]

    def row(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def phrase(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Start positions of the terms ``at`` standing side by side in one document."""
        found = None
        for offset in np.argsort(counts, kind="stable"):
            places = self.postings(at[offset]).astype(np.int64) - offset
            if found is None:
                found = places[places >= 0]
            else:
                near = np.minimum(np.searchsorted(places, found), len(places) - 1)
                found = found[places[near] == found]
            if not len(found):
                return found
        return found[self.row(found) == self.row(found + len(at) - 1)]

    def together(self, at: np.ndarray, counts: np.ndarray, reach: int) -> np.ndarray:
        """Documents with every term inside some stretch of ``reach`` words, in any order."""
        rare = np.argsort(counts, kind="stable")
        rarest = self.postings(at[rare[0]]).astype(np.int64)
        rows = self.row(rarest)
        # A stretch around the rarest term ends where its document does.
        begins = np.maximum(rarest[:, None] - np.arange(reach), self.first[rows][:, None]).ravel()
        rows = np.repeat(rows, reach)
        ends = np.minimum(begins + reach, self.first[rows + 1])
        for offset in rare:
            places = self.postings(at[offset])
            near = np.searchsorted(places, begins)
            within = (near < len(places)) & (places[np.minimum(near, len(places) - 1)] < ends)
            begins, ends, rows = begins[within], ends[within], rows[within]
            if not len(rows):
                break
        return np.unique(rows)


def search(index: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
           window: int = 10, slack: int = 2) -> DataFrame:
    """Every indexed document with the benchmark phrases that stand in it.

    A phrase is ``window`` consecutive words of an item, or the whole item when it is
    shorter. Returns per document ``key``, ``n_words``, ``spans`` (merged word ranges that
    exact phrases cover), ``items`` (ids of the items they come from, sorted as text) and
    ``n_near`` (items with all words of a phrase within ``window + slack`` words, exact
    phrases included). Items without words match nothing; an empty benchmark gives
    documents without matches. A null item id still marks its spans but is not listed.

    The benchmark goes out in blocks of at most about QUERY_BLOCK_WORDS words, one search
    of the index for each.
    """
    spark = index.sparkSession

    def searcher(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [name for name, _ in block.value]
            terms = np.concatenate([own for _, own in block.value])
            lengths = np.array([len(own) for _, own in block.value])
            phrases = np.maximum(lengths - window, 0) + 1
            owner = np.repeat(np.arange(len(names)), phrases)
            begins = (np.arange(len(owner)) - np.repeat(np.cumsum(phrases) - phrases, phrases)
                      + np.repeat(np.cumsum(lengths) - lengths, phrases))
            sizes = np.minimum(lengths, window)[owner]
            for batch in batches:
                for shard_id, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    shard = _Shard(*parts)
                    at, counts = shard.lookup(terms)
                    present = np.concatenate([[0], np.cumsum(counts > 0)])
                    rows: dict[int, tuple[set, set, set]] = {}
                    for i in np.flatnonzero(present[begins + sizes] - present[begins] == sizes).tolist():
                        begin, size, item_at = int(begins[i]), int(sizes[i]), int(owner[i])
                        phrase = at[begin:begin + size], counts[begin:begin + size]
                        starts = shard.phrase(*phrase)
                        in_rows = shard.row(starts)
                        for start, row in zip((starts - shard.first[in_rows]).tolist(),
                                              in_rows.tolist(), strict=True):
                            spans, exact, near = rows.setdefault(row, (set(), set(), set()))
                            spans.add((start, start + size))
                            exact.add(names[item_at])
                            near.add(item_at)
                        for row in shard.together(*phrase, size + slack).tolist():
                            rows.setdefault(row, (set(), set(), set()))[2].add(item_at)
                    yield pa.RecordBatch.from_pylist(
                        [{"shard": shard_id, "row": row, "n_near": len(near),
                          "spans": _merged(spans), "items": [x for x in exact if x is not None]}
                         for row, (spans, exact, near) in rows.items()], schema=_HIT_SCHEMA)
        return run

    documents = index.select("shard", F.posexplode(F.arrays_zip("keys", "lengths"))).select(
        "shard", F.col("pos").alias("row"), F.col("col.keys").alias("key"),
        F.col("col.lengths").cast("long").alias("n_words"))
    hits = None
    for block in _query_blocks(benchmark, item, text):
        part = index.select("shard", "lengths", "terms", "counts", "postings").mapInArrow(
            searcher(spark.sparkContext.broadcast(block)), _HITS)
        hits = part if hits is None else hits.unionByName(part)
    if hits is None:
        hits = spark.createDataFrame([], _HITS)
    merged = hits.groupBy("shard", "row").agg(
        F.sum("n_near").cast("long").alias("n_near"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return documents.join(merged, ["shard", "row"], "left").select(
        "key", "n_words", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"))


def _merged(spans: set[tuple[int, int]]) -> list[dict]:
    """The ranges as few as possible, in order."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def covered_words(spans: str) -> Column:
    """Number of positions inside an array of ranges sorted by start, each counted once."""
    return F.expr(f"""aggregate({spans}, struct(0L AS n, 0 AS upto),
        (a, s) -> struct(a.n + greatest(0, s.end - greatest(s.start, a.upto)) AS n,
                         greatest(a.upto, s.end) AS upto), a -> a.n)""")


def indexed(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of ``docs``, in a new folder under the session's checkpoint folder."""
    return write_table(build_index(docs, key, text), work_folder(docs.sparkSession, "phrase-index"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every row of ``documents``.

    ``n_hit`` counts the document's words inside phrases of ten benchmark words, ``n_items``
    the items these come from, and ``items_sha256`` is the digest of their ids.
    """
    found = search(indexed(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
    hit = covered_words("spans")
    return found.select(
        F.col("key").alias("doc_id"), "n_words", hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "n_near")


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark phrase, unchanged.

    The verdict depends on the text alone, so rows are matched by a 128-bit text digest and
    null or repeated keys do no harm. The digests found are stored first: while they are few,
    Spark then sends them to the texts instead of shuffling all texts. The index, about as large as
    the texts, is removed once they are stored.
    """
    docs, restore = set_aside(docs, text)
    digest = F.unhex(F.md5(F.col(text).cast("string")))
    with temporary_table(build_index(docs.select(digest.alias("digest"), text), "digest", text), "phrase-index") as index:
        hits = search(index, benchmark, slack=0)
        found = write_table(hits.where(F.size("spans") > 0).select(F.col("key").alias("_digest")).distinct(),
                            work_folder(docs.sparkSession, "benchmark-texts"))
    return restore(docs.join(found, digest == F.col("_digest"), "left_anti"))
