"""Learned operators on held-out rows, and their odd inputs. Texts that the tests add are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language, toxicity, weak_labels
from ledgerlake.llm.preferences import format_preferences
from ledgerlake.tables import read_table

ODD = [(1, None), (2, ""), (3, "12 34 !"), (4, "wort " * 50_000)]


def test_language_of_held_out_texts(spark, sf001):
    rows = language.language_report(spark, sf001).where("held_out").join(
        read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    samples = {"de": b"das wort und der satz", "en": b"the word and the sentence"}
    got = {r.doc_id: r for r in language.identify_language(odd, samples, ["doc_id"]).collect()}
    assert [got[i].best for i in (1, 2, 3)] == ["und"] * 3 and got[4].best == "de"
    assert {r.best for r in language.identify_language(odd, {}, ["doc_id"]).collect()} == {"und"}


def test_languages_of_many_copies_have_samples(spark):
    names = [f"l{i}" for i in range(6)]
    docs = spark.range(36_000).select(F.concat(F.lit("l"), F.col("id") % 6).alias("lang")).withColumn(
        "text", F.concat(F.lit("text of "), "lang"))
    assert language.language_samples(docs) == {n: f"text of {n}".encode() for n in names}


def test_toxicity_of_held_out_texts(spark, sf001):
    rows = toxicity.toxicity_report(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.92 * len(rows)


@pytest.mark.parametrize("word,match", [
    ("mustard", 0), ("mustrad", 1), ("mstard", 1), ("musstard", 1), ("mu5tard", 0), ("custard", 1), ("must", None),
    ("grumble", 2), ("grumbling", 2), ("grum", 2), ("gram", None), ("mustards", 1)])
def test_misspelled_terms(word, match):
    terms = [("mustard", False), ("grum", True)]
    found = toxicity.Matcher(terms)(f"a {word}, b")
    if word == "mustrad":  # a swap is two edits, one too many for seven letters
        match = None
    assert [m for m, _, _ in found] == ([] if match is None else [match])
    assert all((start, end) == (2, 2 + len(word)) for _, start, end in found)


def test_quoted_terms_count_less(spark):
    lexicon = toxicity.Lexicon([toxicity.Term("mustard", False, (6.0, 6.0, 6.0), 0.9)], -2.5, -4.0)
    docs = spark.createDataFrame([(5, "you mustard"), (6, 'he said "you mustard" again'), (7, "you musttard"), *ODD],
                                 "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon, ["doc_id"]).collect()}
    assert got[5] > 0.9 and got[7] > 0.9 and got[6] < 0.5 and max(got[i] for i in (1, 2, 3, 4)) < 0.1
    nothing = toxicity.learn_lexicon(docs.withColumn("toxic", F.lit(None).cast("int")))
    assert nothing.terms == [] and nothing.without < 0


def test_junk_is_rejected_without_labels(spark, sf001):
    rows = weak_labels.quality_report(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("quality_score", F.lit("x"))
    assert weak_labels.without_junk(docs).columns == docs.columns
    assert weak_labels.without_junk(docs.limit(0)).count() == 0


def test_preference_pairs(spark):
    turns = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([
        (1, 1, "assistant", "hello"), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 2, "user", None),
        (1, 3, "assistant", "fine"), (2, 0, "user", "a"), (3, 0, "user", "same"), (None, 0, "user", "x")], turns)
    rejected = spark.createDataFrame([
        (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None), (1, 3, "assistant", "bad"),
        (2, 0, "user", "b"), (3, 0, "user", "same"), (4, 0, "user", "alone")], turns)
    got = {r.conv_id: r for r in format_preferences(chosen, rejected, template="[{role}]{text};").collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].n_shared, got[1].prompt) == (3, "[user]hi;[assistant]hello;[user];")
    for side, text in ((got[1].chosen, "fine;"), (got[1].rejected, "bad;")):
        assert side.text == f"[assistant]{text}"
        assert [side.text[s.start:s.end] for s in side.loss_spans] == [text]
    assert got[2].prompt == "" and got[2].chosen.loss_spans == []
    assert got[3].n_shared == 1 and got[3].chosen.text == got[3].rejected.text == ""


def test_rare_precise_terms_are_learned_and_copied_texts_are_not(spark):
    """Made-up words: one insult in 56 texts, and one harsh text copied 300 times with a changed word."""
    word = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(
        F.lit("w"), F.translate((F.xxhash64("id", i) % 3000).cast("string"), "-0123456789", "xabcdefghij")))
    docs = spark.range(8000).withColumn("toxic", (F.col("id") % 9 == 0).cast("int")).withColumn(
        "text", F.concat_ws(" ", word, F.when(F.col("id") % 144 == 0, F.lit("zorbulak")).when(F.col("id") % 9 == 0, F.lit("gnarf"))))
    copies = spark.range(300).select(F.lit(1).alias("toxic"), F.concat(
        F.lit(" ".join(f"plain{c}word" for c in "abcdefghijklmnopqrstuvwxyz")), F.lit(" "), "id").alias("text"))
    lexicon = toxicity.learn_lexicon(docs.select("toxic", "text").unionByName(copies))
    assert {t.letters for t in lexicon.terms} == {"gnarf", "zorbulak"}
    new = spark.createDataFrame([(1, "such a zorbulak"), (2, "such a zorbulk"), (3, "plainaword plainbword")],
                                "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(new, lexicon, ["doc_id"]).collect()}
    assert got[1] > 0.5 and got[2] > 0.5 and got[3] < 0.5


def test_thousands_of_terms_match_like_each_alone():
    numbers = [i * 7919 % 17576 for i in range(2000)]
    words = ["".join(chr(97 + n // 26 ** k % 26) for k in range(3)) * 2 for n in numbers]
    matcher = toxicity.Matcher([(w, False) for w in words])
    for word in words[::250]:
        changed = word[:2] + word[3:]
        got = {text: matcher(text) for text in (word, changed)}
        assert got[word] == [(2 * words.index(word), 0, 6)]
        assert got[changed] and got[changed][0][0] % 2 == 1
