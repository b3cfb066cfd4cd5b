"""Removing long passages that documents share, by seed and extend.

A stretch of ``min_words`` words that occurs in two documents also shares its seeds: of the
short word sequences inside any such stretch, the one with the smallest hash is the same
wherever the stretch occurs. So each document is cut into runs of stretches with a common
seed, documents meet on equal seeds, and only seeds that at least two documents have are
extended to both sides.

Copies mostly agree on a whole run, which one row per run settles. Where the surroundings
of a seed differ between documents, the stretches around it are compared one by one, for
one representative document per distinct run. No step pairs the documents of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import (BLANK_SEPARATED, RunHasher, chunks, column_bytes, word_hashes,
                                  word_spans)
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table
from ledgerlake.tables import read_table


def _seed_words(min_words: int) -> int:
    """Words of a seed: at most 63 stretches may share one, to fit a bit mask."""
    return max(min_words * 2 // 5, min_words - 62, 1)


def _hasher(texts: pa.Array) -> tuple[RunHasher, np.ndarray]:
    """Hashes of word runs over all texts, and the index of each text's first word."""
    data, offsets = column_bytes(texts)
    starts, ends, first = word_spans(data, offsets, BLANK_SEPARATED)
    return RunHasher(word_hashes(data, starts, ends)), first


def _leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every full window of ``width`` values, the place of its first smallest one."""
    def earlier(a, b):
        return np.where(values[b] < values[a], b, a)

    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        best = earlier(best[:len(best) - step], best[step:])
        reach += step
    return best


def _runs(min_words: int):
    """Runs of stretches with a common seed, for batches of (id, digest, text)."""
    seed = _seed_words(min_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunks(batch.column(2)):
                ids, digests, texts = (c.slice(low, high - low) for c in batch.columns)
                hasher, first = _hasher(texts)
                if first[-1] < min_words:
                    continue
                grams = np.arange(first[-1] - seed + 1)
                grams = hasher(grams, grams + seed)
                seeds = _leftmost_minima(grams, min_words - seed + 1)
                row = np.repeat(np.arange(len(texts)), np.diff(first))[:len(seeds)]
                at = np.flatnonzero(np.arange(len(seeds)) + min_words <= first[row + 1])
                if not len(at):
                    continue
                heads = np.flatnonzero(np.concatenate(
                    [[True], (seeds[at[1:]] != seeds[at[:-1]]) | (np.diff(at) != 1)]))
                start, count = at[heads], np.diff(np.append(heads, len(at)))
                where = seeds[start]
                whole = hasher(start, start + count - 1 + min_words) + (where - start).astype(np.uint64)
                row = row[start]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), digests.take(pa.array(row)),
                     pa.array((start - first[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(grams[where].view(np.int64)), pa.array(whole.view(np.int64))],
                    ["id", "digest", "start", "count", "seed", "run"])
    return cut


def _stretches(min_words: int):
    """Hashes of single stretches, for batches of (id, text, runs to extend)."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunks(batch.column(1)):
                ids, texts, runs = (c.slice(low, high - low) for c in batch.columns)
                hasher, first = _hasher(texts)
                owner = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
                runs = runs.flatten()
                start, count = (runs.field(i).to_numpy() for i in (0, 1))
                part = np.repeat(np.arange(len(owner)), count)
                step = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
                begin = first[owner[part]] + start[part] + step
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner[part])), *(runs.field(i).take(pa.array(part)) for i in (2, 3)),
                     pa.array(step.astype(np.int32)),
                     pa.array(hasher(begin, begin + min_words).view(np.int64))],
                    ["id", "seed", "run", "step", "stretch"])
    return extend


def _cleaned(min_words: int):
    """Texts without the marked stretches, for batches of (row columns..., text, marks)."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, marks in zip(batch.column(0), batch.column(1), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = 0
                if marks.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for mark in marks.as_py():
                        for step in range(mark["mask"].bit_length()):
                            if mark["mask"] >> step & 1:
                                edges[mark["start"] + step] += 1
                                edges[mark["start"] + step + min_words] -= 1
                    keep = np.cumsum(edges[:-1]) == 0
                    gone = len(words) - int(keep.sum())
                    sizes.append(len(words))
                    words = list(compress(words, keep.tolist()))
                else:
                    sizes.append(len(words))
                kept.append(b" ".join(words).decode())
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(kept, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64())],
                [*batch.schema.names[2:], "kept_text", "n_words", "n_removed"])
    return clean


def without_shared_passages(docs: DataFrame, min_words: int = 50, key: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Remove passages of ``min_words`` words or more that a document with a smaller key has.

    Words are separated by ASCII blanks. Returns ``key`` with ``kept_text`` (remaining words
    joined by one space), ``n_words`` and ``n_removed``, one row for each input row. All
    stretches are judged on the input texts. A null text has no words. A row with a null key
    is never changed and makes no other row change; rows that share a key do not count as
    earlier than each other.
    """
    spark = docs.sparkSession
    base = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    base = base.withColumn("digest", F.xxhash64("text"))
    id_type = base.schema["id"].dataType.simpleString()

    runs = write_table(
        base.where("id IS NOT NULL").select("id", "digest", "text").mapInArrow(
            _runs(min_words), f"id {id_type}, digest long, start int, count int, seed long, run long"),
        work_folder(spark, "passage-runs"))
    # Aggregates are stored before they are joined, so the join can split a frequent key.
    shared = write_table(
        runs.groupBy("seed").agg(
            F.min("id").alias("first"), F.max("id").alias("last"),
            (F.min("run") == F.max("run")).alias("alike")).where("first < last").drop("last"),
        work_folder(spark, "shared-seeds"))
    met = write_table(runs.join(shared, "seed"), work_folder(spark, "passage-seeds"))

    agreed = met.where("alike AND id > first").select(
        "id", "digest", "start", F.expr("shiftrightunsigned(-1L, 64 - count)").alias("mask"))

    # One document stands for all that have the same run.
    differing = met.where("NOT alike")
    chosen = differing.groupBy("seed", "run").agg(
        F.min(F.struct("id", "digest", "start", "count")).alias("at"))
    to_extend = chosen.groupBy("at.id", "at.digest").agg(F.collect_list(
        F.struct("at.start", "at.count", "seed", "run")).alias("runs"))
    stretches = write_table(
        base.join(to_extend, ["id", "digest"]).dropDuplicates(["id", "digest"])
        .select("id", "text", "runs").mapInArrow(
            _stretches(min_words), f"id {id_type}, seed long, run long, step int, stretch long"),
        work_folder(spark, "passage-stretches"))
    earliest = write_table(stretches.groupBy("seed", "stretch").agg(F.min("id").alias("first")),
                           work_folder(spark, "passage-owners"))
    owners = write_table(
        stretches.join(earliest, ["seed", "stretch"]).groupBy("seed", "run").agg(
            F.collect_list(F.struct("step", "first")).alias("owners")),
        work_folder(spark, "run-owners"))
    extended = differing.join(owners, ["seed", "run"]).select("id", "digest", "start", F.expr(
        "aggregate(owners, 0L, (m, o) -> m | if(o.first < id, shiftleft(1L, o.step), 0L))"
    ).alias("mask")).where("mask != 0")

    marks = agreed.unionByName(extended).groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", "mask")).alias("marks"))
    return base.join(marks, ["id", "digest"], "left").select("text", "marks", "id").mapInArrow(
        _cleaned(min_words), f"id {id_type}, kept_text string, n_words long, n_removed long"
    ).withColumnRenamed("id", key)


def shared_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``, what is left without passages seen in earlier documents."""
    kept = without_shared_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
