"""Quality scores learned without hand labels.

Simple checks, which overlap, each call a text junk or keep silent. Expectation maximisation
over the counts of vote patterns estimates how often each check is right, and with that the
odds of every pattern. These soft labels train a linear scorer on hashed word shapes, which
also judges texts on which the checks keep silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlake.llm.columns import set_aside
from ledgerlake.llm.words import BLANK_SEPARATED, chunks, column_bytes, mix, word_hashes, word_spans
from ledgerlake.tables import read_table

FEATURES = 4096
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>{}[]=_~^\\"))
_MARK = np.isin(_BYTES, list(b"!?"))
_STOP = np.isin(_BYTES, list(b".,;:"))

# A check calls a text junk from this share of its words on, and else keeps silent.
CHECKS = {"shouting": 0.3, "symbols": 0.15, "stutter": 0.2, "marks": 0.2, "digits": 0.4}


class Model(NamedTuple):
    """How often each check speaks up on junk and on clean texts, and the scorer's weights."""

    rates: dict[str, tuple[float, float]]
    weights: np.ndarray
    bias: float


class _Words(NamedTuple):
    """Per word of some texts: the text it is in, and what it is made of."""

    row: np.ndarray
    per_text: np.ndarray  # words of each text, at least 1
    upper: np.ndarray
    lower: np.ndarray
    digit: np.ndarray
    symbol: np.ndarray
    mark: np.ndarray
    again: np.ndarray  # whether it equals the word before
    length: np.ndarray
    stop: np.ndarray  # whether it ends in a punctuation mark


def _words(texts: pa.Array) -> _Words:
    data, offsets = column_bytes(texts)
    starts, ends, first = word_spans(data, offsets, BLANK_SEPARATED)
    row, counts = np.repeat(np.arange(len(texts)), np.diff(first)), np.diff(first)

    def number_of(members: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        return total[ends] - total[starts]

    upper, lower, digit, symbol, mark = map(number_of, (_UPPER, _LOWER, _DIGIT, _SYMBOL, _MARK))
    hashes = word_hashes(data, starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    return _Words(row, np.maximum(counts, 1), upper, lower, digit, symbol, mark, again, ends - starts,
                  _STOP[data[ends - 1]])


def _votes(words: _Words) -> np.ndarray:
    """Votes of the checks, a row for each text."""
    share = lambda flags: np.bincount(words.row, flags, len(words.per_text)) / words.per_text
    return np.column_stack([
        share((words.upper > 1) & (words.lower == 0)), share(words.symbol > 0), share(words.again),
        share(words.mark > 0), share(words.digit > 0)]) >= np.array(list(CHECKS.values()))


def _shapes(words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word shapes as sparse (text, feature, share of the text's words)."""
    row, per_text, upper, lower, digit, symbol, mark, again, length, stop = words
    case = np.select([lower + upper == 0, lower == 0, upper == 0], [0, 1, 2], 3)
    shape = (case + 4 * (digit > 0) + 8 * np.minimum(symbol, 3) + 32 * np.minimum(mark, 3) + 128 * stop
             + 256 * again + 512 * np.minimum(length, 15)).astype(np.uint64)
    feature = (mix(shape) % np.uint64(FEATURES)).astype(np.int64)
    cells, uses = np.unique(row * FEATURES + feature, return_counts=True)
    return cells // FEATURES, cells % FEATURES, uses / per_text[cells // FEATURES]


def estimate_rates(votes: np.ndarray, counts: np.ndarray, max_false_alarms: float = 0.002,
                   rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each vote pattern being junk, and how often each check speaks up on clean texts
    (first row) and on junk (second row).

    Checks are taken as independent given the class. Each knows its own kind of junk, so one
    vote is enough to start from, and its false alarms are held under ``max_false_alarms``:
    otherwise two checks that often agree would pass for the only right ones.
    """
    p = np.where(votes.any(1), 0.9, 0.02)
    for _ in range(rounds):
        weights = np.stack([(1 - p) * counts, p * counts])
        rates = (weights @ votes + 0.1) / (weights.sum(1, keepdims=True) + 1)
        rates[0] = np.minimum(rates[0], max_false_alarms)
        score = np.log(weights.sum(1) + 0.1) + votes @ np.log(rates).T + ~votes @ np.log(1 - rates).T
        p = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -500, 500)))
    return p, rates


def _fit(row: np.ndarray, feature: np.ndarray, value: np.ndarray, target: np.ndarray,
         rounds: int = 300, rate: float = 2.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps scaled per feature."""
    weights, bias = np.zeros(FEATURES), 0.0
    scale, bias_scale = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(rounds):
        score = np.bincount(row, value * weights[feature], len(target)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - target
        slope = np.bincount(feature, value * error[row], FEATURES) / len(target) + decay * weights
        scale += slope ** 2
        bias_scale += error.mean() ** 2
        weights -= rate * slope / np.sqrt(scale)
        bias -= 0.1 * rate * error.mean() / np.sqrt(bias_scale)
    return weights, bias


def vote_patterns(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """How many different texts of ``docs`` get each pattern of votes, a bit for each check."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunks(batch.column(0)):
                places, texts = (batch.column(i).slice(low, high - low) for i in (1, 0))
                pattern = _votes(_words(texts)) @ (1 << np.arange(len(CHECKS)))
                yield pa.RecordBatch.from_arrays([places, pa.array(pattern.astype(np.int32))], ["place", "pattern"])

    rows = docs.select(F.col(text).cast("string").alias("text")).where("text IS NOT NULL").withColumn(
        "place", F.xxhash64("text"))
    return dict(rows.mapInArrow(run, "place long, pattern int").distinct().groupBy("pattern").count().collect())


def learn_quality(docs: DataFrame, text: str = "text", max_texts: int = 20_000) -> Model:
    """Estimate the checks' rates from all texts, and fit the scorer on at most ``max_texts``.

    Those are the texts with the smallest hashes. Copies count once in both. Without texts the
    model keeps everything.
    """
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunks(batch.column(0)):
                words = _words(batch.column(0).slice(low, high - low))
                row, feature, value = _shapes(words)
                pattern = _votes(words) @ (1 << np.arange(len(CHECKS)))
                ends = np.searchsorted(row, np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pattern.astype(np.int32)),
                     pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(value))], ["pattern", "features", "shares"])

    counted = vote_patterns(docs, text)
    if not counted:
        return Model({}, np.zeros(FEATURES), -1.0)
    patterns = np.array(sorted(counted))
    votes = (patterns[:, None] >> np.arange(len(CHECKS))) & 1 == 1
    junk, rates = estimate_rates(votes, np.array([counted[p] for p in patterns.tolist()]))

    sample = docs.select(F.col(text).cast("string").alias("text")).where("text IS NOT NULL").withColumn(
        "place", F.xxhash64("text"))
    # A cut-off by hash keeps the texts themselves out of any sort. Copies share a hash, so they count once.
    likely = 4 * max_texts / sum(counted.values())
    chosen = sample.where(F.col("place") / 2.0 ** 64 + 0.5 <= likely).select("place").distinct().orderBy(
        "place").limit(max_texts).agg(F.max("place")).first()[0]
    rows = sample.where(F.col("place") <= chosen).dropDuplicates(["place"]).select("text").mapInArrow(
        shapes, "pattern int, features array<int>, shares array<double>").toArrow()
    features_of, shares_of = (rows[c].combine_chunks() for c in ("features", "shares"))
    owner = np.repeat(np.arange(rows.num_rows), features_of.value_lengths().to_numpy())
    target = junk[np.searchsorted(patterns, rows["pattern"].to_numpy())]
    weights, bias = _fit(owner, features_of.flatten().to_numpy(), shares_of.flatten().to_numpy(), target)
    return Model({name: (float(on_junk), float(on_clean)) for name, on_clean, on_junk in zip(CHECKS, *rates, strict=True)},
                 weights, bias)


def score_quality(docs: DataFrame, model: Model, text: str = "text", score: str = "quality_score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that the whole text is not junk, in column ``score``.

    A text without words, null included, is scored by the bias alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for low, high in chunks(batch.column(0)):
                row, feature, value = _shapes(_words(batch.column(0).slice(low, high - low)))
                odds = np.bincount(row, value * model.weights[feature], high - low) + model.bias
                scores.append(1 / (1 + np.exp(np.clip(odds, -500, 500))))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(scores or [[]]))],
                                             [*batch.schema.names[1:], score])

    docs, restore = set_aside(docs, text)
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType())])
    return restore(docs.select(F.col(text).cast("string").alias("_text"), *docs.columns).mapInArrow(run, schema))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def without_junk(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is likelier clean than junk, unchanged."""
    docs, restore = set_aside(docs, text)
    scored = score_quality(docs, learn_quality(docs, text), text, "_quality")
    return restore(scored.where("_quality >= 0.5").drop("_quality"))
