"""Mixing document sources to target weights along a training run.

A schedule gives every source a weight in each phase of the run. Its integral is the
source's share of all words, and multiplied by the words to train on it is a demand curve
over time. Documents of a source stand in a fixed random order; the words before a document
are the demand at which its turn comes, so inverting the curve gives its training position.
A source whose demand exceeds its size is passed through again. Sorting by position by range
yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.columns import set_aside
from ledgerlake.tables import read_table

# Documents of a source are ordered bucket by bucket, so no task sums up a whole source.
ORDER_BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: str) -> Column:
    """A join key that keeps a null source apart from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))


def cycling_weights(docs: DataFrame, source: str = "source", weights: tuple = (1, 2, 3)) -> DataFrame:
    """A one-phase schedule: sources in code point order, null last, take the weights in turn."""
    names = docs.select(source).distinct()
    place = F.row_number().over(Window.orderBy(F.col(source).isNull(), source))
    return names.select(source, F.lit(0).alias("phase"), F.lit(1.0).alias("length"), F.element_at(
        F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1).cast("double").alias("weight"))


def source_demand(sizes: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """``target`` words and demand ``curve`` of every source of ``sizes`` (source_key, source_size).

    The words of all sources are shared out by the integrated weights. No source gives more
    than ``max_repeats`` times its size; what it can't give goes to the others by weight. A
    source without a weight gets none. Works on one row per source and phase.
    """
    phase, upto = Window.partitionBy("phase"), Window.partitionBy("source_key").orderBy("phase")
    share = F.try_divide(F.col("weight"), F.sum("weight").over(phase)) * F.col("length")
    curves = schedule.withColumn("share", F.coalesce(share, F.lit(0.0))).select(
        "source_key", "phase", F.struct(
            (F.sum("length").over(upto) - F.col("length")).alias("since"), F.col("length"),
            (F.sum("share").over(upto) - F.col("share")).alias("before"), "share").alias("part")
    ).groupBy("source_key").agg(F.array_sort(F.collect_list("part")).alias("curve"),
                                F.sum("part.share").alias("share"))
    known = sizes.join(curves, "source_key", "left").withColumns({
        "share": F.coalesce("share", F.lit(0.0)), "most": F.col("source_size") * float(max_repeats)})

    # Sources fill up in the order of most/share. The level is the words per unit of share once
    # those before have filled up: right for the first source that can take it.
    order = Window.orderBy(F.try_divide("most", "share").asc_nulls_last(), "source_key")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = F.try_divide(rest, F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levelled = known.withColumns({"level": level, "place": F.row_number().over(order)}).withColumn(
        "fits", F.expr("level * share <= most * (1 + 1e-12) AND share > 0"))
    final = F.min_by(F.when(F.col("fits"), F.col("level")), F.when(F.col("fits"), F.col("place"))).over(everything)
    return levelled.withColumn("final", final).select(
        "source_key", "source_size", "curve", "share",
        F.when(F.col("share") > 0, F.least("most", F.coalesce(F.col("final") * F.col("share"), "most")))
        .otherwise(0.0).alias("target"))


def mix(docs: DataFrame, schedule: DataFrame, key: str = "doc_id", text: str = "text",
        source: str = "source", max_repeats: int = 3) -> DataFrame:
    """``docs`` with the ``positions`` (0 to 1) at which each document is trained on.

    ``schedule`` has ``source``, ``phase`` (ordered), ``length`` (its part of the run; all
    parts sum to 1) and ``weight``. Adds ``mix_size`` (words), ``source_size``, ``target`` (the
    source's words to train on) and ``positions``, empty for a document left out. A null text
    has no words; a null source is a source of its own. The order hangs on the keys alone, so
    reruns agree; rows with one key are ordered by size.
    """
    docs, restore = set_aside(docs, key, text, source)
    sized = docs.withColumns({
        "mix_size": word_count(text), "source_key": _source_key(source),
        "mix_order": F.xxhash64(F.col(key))}).withColumn(
        "mix_bucket", F.pmod(F.shiftright("mix_order", 20), F.lit(ORDER_BUCKETS)))
    buckets = sized.groupBy("source_key", "mix_bucket").agg(F.sum("mix_size").alias("bucket_size"))
    in_source = Window.partitionBy("source_key")
    buckets = buckets.withColumns({
        "bucket_start": F.sum("bucket_size").over(in_source.orderBy("mix_bucket")) - F.col("bucket_size")})
    sizes = sized.groupBy("source_key").agg(F.sum("mix_size").alias("source_size"))
    demand = source_demand(sizes, schedule.withColumn("source_key", _source_key(source)), max_repeats)
    starts = buckets.drop("bucket_size").join(demand, "source_key")

    inside = Window.partitionBy("source_key", "mix_bucket").orderBy("mix_order", key, "mix_size")
    placed = sized.withColumn("in_bucket", F.sum("mix_size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix_size"))
    # A pass is taken if the middle of the document lies below the target.
    positions = F.expr(f"""transform(filter(transform(sequence(0, {max_repeats} - 1),
            pass -> pass * source_size + bucket_start + in_bucket + mix_size / 2), at -> at < target),
        at -> transform(filter(curve, c -> at / target * share <= (c.before + c.share) * (1 + 1e-12)),
            c -> least(1D, c.since + (at / target * share - c.before) / c.share * c.length))[0])""")
    return restore(placed.join(starts, ["source_key", "mix_bucket"]).withColumn("positions", positions).select(
        *docs.columns, "mix_size", "source_size", "target", "positions"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is trained on, sorted by its ``position``."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every row of ``documents`` a mix by source weights takes, first used first."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix(docs, cycling_weights(docs))
    # The second key spreads documents left out, which have no position, over many tasks.
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target",
        (F.col("mix_size") * F.size("positions")).alias("taken"),
        F.get("positions", F.lit(0)).alias("first_position")).orderBy(
        F.col("first_position").asc_nulls_last(), F.xxhash64("doc_id"))
