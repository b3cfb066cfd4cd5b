"""Preference pairs as training text: one prompt, two completions, loss masks.

The turns with which both conversations of a pair begin are rendered once as the prompt. What
follows is rendered for each side, with the character ranges of the assistant's words, so that
a loss is taken on nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each ``key`` with its ``turns`` in order.

    Turns without a number come last, ties are ordered by role and text, and exact repeats
    count once.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy(key).agg(F.array_sort(F.collect_set(turn)).alias("turns"))


def _rendered(turns: Column, template: str) -> Column:
    """The text of ``turns``, and the ranges in it that hold an assistant's words and end mark."""
    opening, rest = template.split("{role}")
    middle, closing = rest.split("{text}")
    head = lambda t: F.concat(F.lit(opening), t["role"], F.lit(middle))
    body = lambda t: F.concat(t["text"], F.lit(closing))
    start = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["size"] + F.length(head(t))
        end = begin + F.length(body(t))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("size"), F.when(t["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.struct(F.array_join(F.transform(turns, lambda t: F.concat(head(t), body(t))), "").alias("text"),
                    F.aggregate(turns, start, add, lambda s: s["spans"]).alias("loss_spans"))


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id",
                       template: str = TURN) -> DataFrame:
    """``prompt``, ``chosen`` and ``rejected`` of every ``key`` that both tables of turns have.

    Completions are structs of ``text`` and ``loss_spans`` (character ranges). ``n_shared`` is
    the number of turns in the prompt. Two equal conversations give two empty completions, and
    conversations that differ from the first turn on an empty prompt. Null keys never pair.
    """
    pairs = conversations(chosen, key).withColumnRenamed("turns", "c").join(
        conversations(rejected, key).withColumnRenamed("turns", "r"), key)
    shared = F.expr("""coalesce(array_min(filter(sequence(0, least(size(c), size(r)) - 1),
        i -> c[i].role != r[i].role OR c[i].text != r[i].text)), least(size(c), size(r)))""")
    after = lambda side: F.slice(side, F.col("n_shared") + 1, F.size(side))
    return pairs.withColumn("n_shared", shared).select(
        key, "n_shared", _rendered(F.slice("c", F.lit(1), F.col("n_shared")), template)["text"].alias("prompt"),
        _rendered(after("c"), template).alias("chosen"), _rendered(after("r"), template).alias("rejected"))
