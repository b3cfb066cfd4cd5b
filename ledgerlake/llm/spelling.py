"""Grouping of spelling variants: words one edit apart, the rare beside the common.

Each word's bigrams are ordered from rare to common, and the first three are its prefix. One
edit can't touch both of two disjoint bigrams, so for two of the prefix, the pivots, one stands
unchanged in any word that is one edit away. That bigram is in the other word's prefix too,
or else the same holds with the words swapped. So pivots are looked up among prefixes, and
each pair found is verified.

An edit after the first pivot leaves the word's beginning alone, any other the end from the
second pivot on. This limits a pivot to one position, and the text on its side has to agree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table

SLOTS = 1 << 16  # bigrams are counted by hash, so that counts fit a task in any script


def bigram_counts(words: DataFrame) -> list[int]:
    """How often bigrams stand in the distinct ``word`` values, by hash slot."""
    slots = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: (
        F.crc32(F.col("word").substr(i, F.lit(2)).cast("binary")) % SLOTS).cast("int"))
    counts = [0] * SLOTS
    for row in words.select(F.explode(slots).alias("slot")).groupBy("slot").count().toLocalIterator():
        counts[row["slot"]] = row["count"]
    return counts


def prefix_and_pivots(word: str, counts: list[int]) -> tuple[list[int], int, int]:
    """Positions of the prefix's bigrams, and of the first and second pivot.

    Bigrams as rare as the third belong to the prefix as well. The pivots are the disjoint
    pair that leaves the fewest words to compare; each further letter on a pivot's side rules
    out most of them.
    """
    grams = [(counts[zlib.crc32(word[i:i + 2].encode()) % SLOTS], word[i:i + 2], i) for i in range(len(word) - 1)]
    last = sorted(grams)[2][:2]
    prefix = [(count, i) for count, gram, i in grams if (count, gram) <= last]
    best, first, at = (float("inf"),), (float("inf"),), 0
    for count, i in prefix:
        while prefix[at][1] <= i - 2:
            first = min(first, (prefix[at][0] / 8.0 ** min(prefix[at][1], 99), prefix[at][1]))
            at += 1
        best = min(best, (first[0] + count / 8.0 ** min(len(word) - 2 - i, 99), *first[1:], i))
    return [i for _, i in prefix], best[1], best[2]


def _key(word: str, i: int, after: bool) -> int:
    side = word[:i + 2] if after else word[i:]
    return xxhash.xxh64_intdigest(side.encode(), after) - (1 << 63)


def _indexed(counts: list[int], pivots: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                prefix, first, second = prefix_and_pivots(word, counts)
                found = ([_key(word, first, True), _key(word, second, False)] if pivots
                         else [_key(word, i, after) for i in prefix for after in (True, False)])
                keys += found
                rows += [row] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), *(c.take(pa.array(rows, pa.int64())) for c in batch.columns)],
                ["key", "word", "n"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words exactly one inserted, deleted or replaced character apart.

    ``words`` has distinct ``word`` values of four characters or more and any count ``n``.
    Every pair comes both ways, as ``word``, ``n``, ``near`` and ``near_n``.
    """
    counts = bigram_counts(words)
    rows = words.select("word", F.col("n").cast("long").alias("n"))
    size = F.length("word")
    pivots, prefixes = (rows.mapInArrow(_indexed(counts, p), "key long, word string, n long") for p in (True, False))
    pivots = pivots.withColumn("size", F.explode(F.array(size - 1, size, size + 1)))
    others = prefixes.select("key", size.alias("size"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pivots.join(others, ["key", "size"]).where(F.levenshtein("word", "near", 1) == 1)
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                    F.col("n").alias("near_n"))
    return found.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to, doubling the steps taken in every round."""
    spark = forms.sparkSession
    state = write_table(forms.select("word", F.col("form").alias("root")), work_folder(spark, "spelling-roots"))
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = write_table(state.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            work_folder(spark, "spelling-roots"))
        if not state.where("moved").limit(1).count():
            return state.select("word", "root")
        state = state.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """One row for every word, with the commoner word it is likely a variant of.

    ``words`` has a ``word`` and its count ``n``; counts of repeated words add up, and null
    words are left out. Only words of ``min_length`` characters (at least four) that occur
    ``min_count`` times in all take part. Other columns are not read.

    ``form`` is the most frequent word one edit away (on a tie the first in code-point order),
    if it occurs at least ``ratio`` times as often, else null; ``form_n`` is its count.
    ``root`` is where following forms ends, the word itself if it has none. ``n_near`` counts
    the words one edit away.
    """
    if min_length < 4 or ratio <= 1:
        raise ValueError("words need four characters or more, and forms have to be commoner")
    spark = words.sparkSession
    counted = write_table(words.where(F.length("word") >= min_length).groupBy("word").agg(
        F.sum("n").cast("long").alias("n")).where(F.col("n") >= min_count), work_folder(spark, "word-counts"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = write_table(near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best")), work_folder(spark, "near-words"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = write_table(counted.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), work_folder(spark, "spelling-forms"))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
