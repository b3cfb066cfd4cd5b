"""Learning beside very many copies, long passages, and workers without this package. Texts are made up."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerlake.llm import quality_rules, substrings, weak_labels, words


@pytest.mark.parametrize("seed", range(3))
def test_a_million_copies_of_three_texts_teach_something(spark, seed):
    texts = [f"the first text of trial {seed} " * 9, f"another one {seed}, quite plain " * 9, f"$$ ## {seed} ** " * 30]
    docs = spark.range(1_000_000).select(F.get(F.lit(texts), (F.col("id") % 3).cast("int")).alias("text"))
    assert weak_labels.learn_quality(docs).weights.any()


def test_rare_checks_are_judged_by_all_texts(spark):
    """Made-up texts: three that shout among 60,000 plain ones, one of them copied."""
    plain = spark.range(60_000).select(F.concat(F.lit("a plain text of number "), "id").alias("text"))
    loud = spark.createDataFrame([("BUY THIS NOW",), ("BUY THAT NOW",), ("BUY ALL NOW",), ("BUY ALL NOW",), (None,), ("",)],
                                 "text string")
    docs = plain.unionByName(loud)
    shouting = 1 << list(weak_labels.CHECKS).index("shouting")
    assert weak_labels.vote_patterns(docs) == {0: 60_001, shouting: 3}
    on_junk, on_clean = weak_labels.learn_quality(docs, max_texts=500).rates["shouting"]
    assert on_junk > 10 * on_clean


def test_rules_are_learned_beside_equal_rows(spark):
    names = list(quality_rules.RATIOS)
    varied = spark.range(6000).select(*(((F.xxhash64("id", F.lit(i)) % 1000) / 1000.0).alias(n) for i, n in enumerate(names)))
    varied = varied.withColumn("bad", F.col(names[1]) > 0.4)
    equal = spark.range(60_000).select(*(F.lit(0.25).alias(n) for n in names), F.lit(False).alias("bad"))
    rules = quality_rules.learn_rules(varied.unionByName(equal))
    found = varied.withColumn("found", quality_rules.decision_list(rules) > 0)
    assert found.where("found = bad").count() > 0.9 * 6000


@pytest.mark.parametrize("size", [102, 120])
def test_long_passages(spark, size):
    text = " ".join(f"w{i * i % 977}" for i in range(300))
    docs = spark.createDataFrame([(1, text), (2, "own words " + text), (3, text[: len(text) // 4])], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in substrings.without_shared_passages(docs, size).collect()}
    assert got == {1: 0, 2: 300, 3: 0}


def test_word_hashing_runs_without_this_package(tmp_path):
    words.RunHasher(words.np.ones(5, words.np.uint64))  # what is kept from this must not be sent
    sent = cloudpickle.dumps(words.word_hashes)
    assert len(sent) < 100_000
    code = ("import pickle, sys, numpy as np; f = pickle.load(sys.stdin.buffer); "
            "print(*f(np.frombuffer(b'ab cd', 'u1'), np.array([0, 3]), np.array([2, 5])))")
    run = subprocess.run([sys.executable, "-P", "-c", code], input=sent, capture_output=True, cwd=tmp_path,
                         env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"}, check=True)
    want = words.word_hashes(words.np.frombuffer(b"ab cd", "u1"), words.np.array([0, 3]), words.np.array([2, 5]))
    assert run.stdout.decode().split() == [str(x) for x in want]
