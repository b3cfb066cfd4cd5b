"""Dropping boilerplate lines with a tree of line templates.

The tree has a fixed depth: lines part by their number of words, then by their first words.
At a leaf, a place where most lines have the same word is fixed and any other place is a
variable field; words with digits count as variable throughout. A line that recurs word for
word is a template without fields. Lines of templates that recur across documents go.

Several templates, or a template and ordinary prose, may meet at a leaf. So a leaf has branches,
one for every word that recurs at a place there, and a line also hangs on the branches of its
rarest such words, where it is mostly among lines of its own template.

A recurring line must stand on different pages. A page is told by the lines that only it
has. Copies and near copies have hardly any such lines; each group of them is one page.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import set_aside
from ledgerlake.llm.simhash import near_duplicate_groups
from ledgerlake.llm.words import (BLANK_SEPARATED, RunHasher, chunks, column_bytes, mix, word_hashes,
                                  word_spans)
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table
from ledgerlake.tables import read_table

LEADING_WORDS = 3
BRANCHES = 3  # that a line hangs on beside its leaf
OWN_SHARE = 0.1  # of its words that a page must have in lines of its own, or it counts as a copy
MARK_WORDS = 5
_MARKS = [np.uint64(0x9E3779B97F4A7C15 * i % 2**64) for i in range(1, 5)]
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_FIELD = np.uint64(1)  # stands for the hash of a variable field
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with words, for batches of (row key, text): their place in the text and the tree."""
    for batch in batches:
        for low, high in chunks(batch.column(1)):
            keys, texts = (c.slice(low, high - low) for c in batch.columns)
            data, offsets = column_bytes(texts)
            starts, ends, first = word_spans(data, offsets, BLANK_SEPARATED)
            if not len(starts):
                continue
            digits = np.concatenate([[0], np.cumsum(_DIGIT[data], dtype=np.int64)])
            hashes = np.where(digits[ends] > digits[starts], _FIELD, word_hashes(data, starts, ends))
            row = np.repeat(np.arange(len(texts)), np.diff(first))
            breaks = np.flatnonzero(data == 0x0A)
            line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[row])
            heads = np.flatnonzero(np.concatenate(
                [[True], (row[1:] != row[:-1]) | (line[1:] != line[:-1])]))
            tails = np.append(heads[1:], len(starts))
            leaf = RunHasher(hashes)(heads, np.minimum(tails, heads + LEADING_WORDS)) + mix(
                (tails - heads).astype(np.uint64))
            whole, row = RunHasher(hashes)(heads, tails), row[heads]

            # Nearly equal lines share most of their marks: the smallest hashes of a few words in a row.
            at = np.arange(len(starts))
            last = np.repeat(tails, tails - heads)
            runs = RunHasher(hashes)(at, np.minimum(at + MARK_WORDS, last))
            short = at + MARK_WORDS > last
            short[heads] = False
            marks = np.stack([np.minimum.reduceat(np.where(short, _NONE, mix(runs ^ m)), heads)
                              for m in _MARKS], axis=1).ravel()
            words = (hashes >> np.uint64(48)).astype(np.uint16).view(np.int16)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row)), pa.array(line[heads].astype(np.int32)),
                 *(pa.array(x.view(np.int64)) for x in (leaf, whole)),
                 pa.ListArray.from_arrays(np.arange(0, len(marks) + 1, len(_MARKS), dtype=np.int32),
                                          pa.array(marks.view(np.int64))),
                 pa.ListArray.from_arrays(np.append(heads, len(starts)).astype(np.int32), pa.array(words))],
                ["row_key", "line", "leaf", "whole", "marks", "words"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, work_folder(df.sparkSession, name))


def _pages(lines: DataFrame, texts: DataFrame, min_documents: int) -> DataFrame:
    """``row_key`` of every text with lines, and the ``page`` it is or is a copy of."""
    distinct = _stored(lines.groupBy("whole").agg(F.count("*").alias("n"), F.first("marks").alias("marks")),
                       "distinct-lines")
    marks = distinct.select("whole", "n", F.explode("marks").alias("mark"))
    common = _stored(marks.groupBy("mark").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_documents).select("mark"), "common-marks")
    shared = _stored(marks.join(common, "mark", "left_semi").select("whole").distinct().withColumn(
        "shared", F.lit(True)), "shared-lines")
    own = F.col("shared").isNull()
    pages = _stored(lines.select("row_key", "whole", F.size("words").alias("width")).join(
        shared, "whole", "left").groupBy("row_key").agg(
            F.min(F.when(own, F.col("whole"))).alias("page"),
            (F.sum(F.when(own, F.col("width")).otherwise(0)) >= OWN_SHARE * F.sum("width")).alias("is_own")),
        "text-pages")
    copies = texts.join(pages.where("NOT is_own"), "row_key", "left_semi").select("row_key", "text")
    groups = near_duplicate_groups(copies, ["row_key"]).select(
        "row_key", F.xxhash64("group.row_key").alias("page")).distinct()
    return pages.where("is_own").select("row_key", "page").unionByName(groups)


def _recurring(lines: DataFrame, by: str, min_documents: int) -> DataFrame:
    """Values of ``by`` that stand on at least ``min_documents`` different pages."""
    return lines.select(by, "page").distinct().groupBy(by).count().where(
        F.col("count") >= min_documents).select(by)


def _general(lines: DataFrame, min_documents: int, enough: str, name: str) -> DataFrame:
    """``row_key`` and ``line`` of the lines that fit a recurring template of their ``leaf``.

    ``enough`` is the SQL condition on the number ``n_fixed`` of fixed places and the ``width`` of
    the lines that a template must meet to mean anything.
    """
    sizes = lines.groupBy("leaf").agg(F.count("*").alias("lines"), F.first(F.size("words")).alias("width")).where(
        F.col("lines") >= min_documents)
    # All documents of a template have its fixed words, so rarer words need not travel to their leaf.
    fixed = lines.select("leaf", F.posexplode("words").alias("place", "word")).groupBy(
        "leaf", "place", "word").count().where(F.col("count") >= min_documents)
    templates = _stored(
        fixed.join(sizes, "leaf").where("2 * count > lines").groupBy("leaf").agg(
            F.collect_list(F.struct("place", "word")).alias("fixed"), F.count("*").alias("n_fixed"),
            F.first("width").alias("width")).where(enough).select("leaf", "fixed"), f"{name}-templates")
    fitting = lines.join(templates, "leaf").where("forall(fixed, f -> words[f.place] = f.word)")
    general = _stored(_recurring(fitting, "leaf", min_documents), f"general-{name}-templates")
    return fitting.join(general, "leaf").select("row_key", "line")


def _on_branches(lines: DataFrame, min_documents: int) -> DataFrame:
    """``lines`` once for each branch they hang on, which takes the place of ``leaf``."""
    words = lines.select("row_key", "line", "leaf", F.size("words").alias("width"),
                         F.posexplode("words").alias("place", "word")).where(F.col("place") >= LEADING_WORDS)
    usual = _stored(words.groupBy("leaf", "place", "word").count().where(F.col("count") >= min_documents),
                    "usual-words")
    # Lines with too few recurring words fit no template that would be accepted.
    branches = words.join(usual, ["leaf", "place", "word"]).groupBy("row_key", "line").agg(
        F.array_sort(F.collect_list(F.struct("count", "place", "word"))).alias("usual"),
        F.first("width").alias("width")).where(f"2 * (size(usual) - 1) > width - {LEADING_WORDS + 1}").select(
            "row_key", "line", F.explode(F.slice("usual", 1, BRANCHES)).alias("branch"))
    return lines.join(branches, ["row_key", "line"]).withColumn(
        "leaf", F.xxhash64("leaf", "branch.place", "branch.word")).drop("branch")


def template_lines(lines: DataFrame, texts: DataFrame, min_documents: int = 10) -> DataFrame:
    """``row_key`` and ``line`` of all lines whose template recurs on ``min_documents`` pages.

    ``texts`` has the ``row_key`` and ``text`` that the lines are from. A line that fits several
    templates comes once for each.
    """
    leaves = _stored(lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"),
                     "line-leaves")
    candidates = _stored(lines.drop("marks").join(leaves, "leaf").join(
        _pages(lines, texts, min_documents), "row_key"), "leaf-lines")
    repeated = _stored(_recurring(candidates, "whole", min_documents), "repeated-lines")
    exact = candidates.join(repeated, "whole").select("row_key", "line")

    inside = candidates.join(repeated, "whole", "left_anti").select("row_key", "line", "leaf", "words", "page")
    whole_leaf = _general(inside, min_documents, f"n_fixed > {LEADING_WORDS} AND 2 * n_fixed > width", "leaf")
    # Words that put a line on its branch are alike there by choice, so most of the others must be too.
    given = LEADING_WORDS + 1
    on_branches = _stored(_on_branches(inside, min_documents), "branch-lines")
    return exact.unionByName(whole_leaf).unionByName(
        _general(on_branches, min_documents, f"2 * (n_fixed - {given}) > width - {given}", "branch"))


def without_template_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_documents: int = 10) -> DataFrame:
    """``docs`` without the lines of recurring templates; adds ``n_lines_dropped``.

    Lines end at line feeds. All other lines, blank ones included, stay as they are, and so do
    all rows: a text may become empty, and a null text stays null. Rows that repeat a key and
    text are treated alike; a null key is no different from others.
    """
    docs, restore = set_aside(docs, key, text)
    row_key = F.unhex(F.md5(F.concat_ws("\0", F.coalesce(F.col(key).cast("string"), F.lit("")),
                                        F.col(text).cast("string"))))
    keyed = docs.withColumn("_row", row_key)
    texts = keyed.select(F.col("_row").alias("row_key"), F.col(text).cast("string").alias("text"))
    lines = write_table(texts.mapInArrow(
        _line_rows, "row_key binary, line int, leaf long, whole long, marks array<long>, words array<smallint>"),
        work_folder(docs.sparkSession, "text-lines"))
    dropped = template_lines(lines, texts, min_documents).groupBy(F.col("row_key").alias("_row")).agg(
        F.collect_set("line").alias("_lines"))
    rest = F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.when(
            ~F.array_contains("_lines", i), line)), lambda line: line.isNotNull()), "\n"))
    return restore(keyed.join(dropped, "_row", "left").withColumns({
        text: rest, "n_lines_dropped": F.coalesce(F.size("_lines"), F.lit(0))}).drop("_row", "_lines"))


def line_template_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` without its boilerplate lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_template_lines(docs)
