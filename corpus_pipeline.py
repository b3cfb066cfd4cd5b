"""From raw documents to a training sequence, in stages that each write a table.

Every stage takes (spark, documents, folder of the input tables) and returns the documents it
keeps; the last returns them in training order, a row for each time one is trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import without_benchmark_texts
from ledgerlake.llm.line_templates import without_template_lines
from ledgerlake.llm.mixing import cycling_weights, in_training_order, mix
from ledgerlake.llm.simhash import without_near_duplicates
from ledgerlake.llm.weak_labels import without_junk
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table
from ledgerlake.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_junk(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts lose their boilerplate lines; ``n_chars`` follows."""
    return without_template_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_texts(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_training_order(mix(docs, cycling_weights(docs)))


STAGES = [
    ("quality classifier", drop_junk),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), work_folder(spark, name.replace(" ", "-")))
    return docs
