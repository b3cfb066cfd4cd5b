"""Operators on texts against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (decontamination, line_templates, mixing, quality_rules, simhash, substrings,
                            weak_labels)
from ledgerlake.session import checkpoint_root
from ledgerlake.sinks import list_children

DOCS = "doc_id long, text string, source string, items string, shard string"


def made_up_docs(spark, rows: int = 60):
    """Texts with shared passages, repeated rows, nulls, and columns named like internal ones."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "ré") for b in ("ba", "do", "fe", "gi")]
    passage = [" ".join(rng.choices(words, k=70)) for _ in range(3)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(120))) + rng.choice(["", "\n", "  "])
             + rng.choice(["", *passage]) + " " + " ".join(rng.choices(words, k=9)) for _ in range(rows)]
    texts += [None, "", " \t\n", "one", texts[0], "Ká " * 3000]
    data = [(i, t, rng.choice(["a", "b", None]), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*data, data[3], (None, texts[1], "a", "x", "y")], DOCS).repartition(3), data, passage


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_benchmark_phrases(spark):
    docs, data, passage = made_up_docs(spark)
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, passage[0].upper()), (2, "one"), (3, None), (4, "--"), (4, passage[1]), (5, "kaba never seen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.search(decontamination.indexed(docs), benchmark)
    got = {r.key: (r.n_words, r.n_hit, r["items"]) for r in found.withColumn(
        "n_hit", decontamination.covered_words("spans")).where("key IS NOT NULL").collect()}
    phrases: dict = {}
    for item, text in items:
        own = pattern.findall(ascii_lower(text))
        for i in range(max(1, len(own) - 9) if own else 0):
            phrases.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    for key, text, *_ in data:
        words, hit, names = pattern.findall(ascii_lower(text)), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in phrases:
                    hit.update(range(i, i + size))
                    names |= phrases[tuple(words[i:i + size])]
        assert got[key] == (len(words), len(hit), sorted(names))
    assert found.count() == len(data) + 2
    kept = decontamination.without_benchmark_texts(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.where("doc_id IS NOT NULL").distinct().count() == sum(not n for _, n, _ in got.values())
    assert decontamination.search(decontamination.indexed(empty(spark)), benchmark).count() == 0
    assert decontamination.search(decontamination.indexed(docs), benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_words_near_each_other_are_found(spark):
    docs = spark.createDataFrame([(1, "aa bb xx cc dd"), (2, "dd cc bb aa"), (3, "aa bb xx yy zz cc dd")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "aa bb cc dd")], "item_id long, text string")
    for rows in (docs, docs.coalesce(1)):  # apart, and side by side in one shard
        found = decontamination.search(decontamination.indexed(rows), items, slack=3)
        assert {r.key: (len(r.spans), r.n_near) for r in found.collect()} == {1: (0, 1), 2: (0, 1), 3: (0, 1)}
    found = decontamination.search(decontamination.indexed(docs.coalesce(1)), items, slack=1)
    assert {r.key: (len(r.spans), r.n_near) for r in found.collect()} == {1: (0, 1), 2: (0, 1), 3: (0, 0)}


@pytest.mark.parametrize("size", [50, 7])
def test_shared_passages(spark, size):
    docs, data, _ = made_up_docs(spark)
    first: dict = {}
    texts = {key: (text or "").split() for key, text, *_ in data}
    for key, words in sorted(texts.items()):
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i:i + size]), key)
    rows = substrings.without_shared_passages(docs, size).collect()
    assert len(rows) == len(data) + 2
    for row in rows:
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        words, gone = texts[row.doc_id], set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < row.doc_id:
                gone.update(range(i, i + size))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert substrings.without_shared_passages(empty(spark)).count() == 0


def test_near_fingerprints_are_linked(spark):
    rng = random.Random(3)
    prints = {0}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 150])):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8)))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert all(bin((r.a ^ r.b) & (1 << 64) - 1).count("1") <= 4 for r in links)

    def groups(pairs):
        root = {p: p for p in signed}
        find = lambda p: p if root[p] == p else find(root[p])
        for a, b in pairs:
            root[find(a)] = find(b)
        out: dict = {}
        for p in signed:
            out.setdefault(find(p), set()).add(p)
        return sorted(map(sorted, out.values()))

    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i]
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= 4]
    assert groups(near) == groups([(r.a, r.b) for r in links])


def test_one_of_each_near_duplicate_stays(spark):
    docs, data, _ = made_up_docs(spark)
    kept = simhash.without_near_duplicates(docs)
    rows = kept.collect()
    assert kept.columns == docs.columns and len({r.doc_id for r in rows}) == len(rows)
    ids = {r.doc_id for r in rows}
    assert 0 in ids and 64 not in ids  # row 64 repeats the text of row 0
    assert len(ids & {60, 61, 62}) == 1  # texts without words
    assert simhash.without_near_duplicates(empty(spark)).count() == 0


def test_lines_recurring_across_documents_go(spark):
    rng = random.Random(1)
    own = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))
    rows = [(i, f"{own()}\nPage {i} of 99 in this fine book\n\n{own()}", None, "", "") for i in range(30)]
    copied = f"{own()}\n{own()}\n{own()}"
    rows += [(100 + i, copied, None, "", "") for i in range(40)] + [(200, None, None, "", ""), (201, "", None, "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in line_templates.without_template_lines(docs).collect()}
    for key, text, *_ in rows:
        lines = text and [line for line in text.split("\n") if not line.startswith("Page")]
        assert got[key].text == (text and "\n".join(lines))
    assert got[3].n_lines_dropped == 1 and got[110].n_lines_dropped == 0
    assert line_templates.without_template_lines(empty(spark)).count() == 0


def test_templates_with_the_same_opening_go(spark):
    """Made-up pages: two templates and ordinary lines that share length and opening."""
    def word(*of):
        return F.translate((F.xxhash64("id", *map(F.lit, of)) % 100_000).cast("string"), "-0123456789", "xabcdefghij")

    own = F.concat_ws(" ", *(word("own", i) for i in range(12)))
    prose = F.concat_ws(" ", F.lit("Click here to"), *(word("prose", i) for i in range(5)))
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat_ws(
        "\n", own, F.when(F.col("id") % 3 == 0, F.concat_ws(" ", F.lit("Click here to read more about"), word("a"), F.lit("today")))
        .when(F.col("id") % 3 == 1, F.concat_ws(" ", F.lit("Click here to buy a ticket for"), word("b"))).otherwise(prose)).alias("text"))
    got = line_templates.without_template_lines(docs).groupBy(F.col("doc_id") % 3, "n_lines_dropped").count().collect()
    assert sorted(map(tuple, got)) == [(0, 1, 500), (1, 1, 500), (2, 0, 500)]


def test_blocks_of_boilerplate_go_and_copied_pages_stay(spark):
    rng = random.Random(3)

    def prose(words):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))

    footer = [prose(6) for _ in range(5)]
    pages = [[prose(12)] for _ in range(100)]
    copied, edited = [prose(30) for _ in range(4)], [prose(150) for _ in range(2)]
    near = []
    for _ in range(60):  # one word of one line differs
        lines = [line.split() for line in edited]
        lines[rng.randrange(2)][rng.randrange(150)] = prose(1)
        near.append([" ".join(line) for line in lines])
    bodies = [*pages, *[copied] * 600, *near]
    docs = spark.createDataFrame([(i, "\n".join(b + footer)) for i, b in enumerate(bodies)],
                                 "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in line_templates.without_template_lines(docs).collect()}
    assert got == {i: "\n".join(b) for i, b in enumerate(bodies)}


def test_mix_meets_targets(spark):
    docs, data, _ = made_up_docs(spark, 400)
    schedule = spark.createDataFrame(
        [("a", 0, 0.5, 1.0), ("b", 0, 0.5, 1.0), ("a", 1, 0.5, 3.0), ("b", 1, 0.5, 1.0)],
        "source string, phase int, length double, weight double")
    rows = mixing.mix(docs, schedule).collect()
    total = sum(r.mix_size for r in rows)
    for source, share in (("a", 0.625), ("b", 0.375), (None, 0.0)):
        own = [r for r in rows if r.source == source]
        size = sum(r.mix_size for r in own)
        taken = sum(r.mix_size * len(r.positions) for r in own)
        assert all(r.source_size == size and abs(r.target - min(3 * size, share * total)) < 1 for r in own)
        assert abs(taken - own[0].target) <= max(r.mix_size for r in own)
        if source == "a":  # a third of a's words belong to the first half of the run
            early = sum(r.mix_size for r in own for p in r.positions if p < 0.5)
            assert abs(early / taken - 0.4) < 0.05
    places = [r.position for r in mixing.in_training_order(mixing.mix(docs, schedule)).collect()]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    assert mixing.mix(empty(spark), schedule).count() == 0


def test_text_statistics(spark):
    docs, data, _ = made_up_docs(spark)
    docs = docs.where("doc_id IS NOT NULL").withColumn("text", F.concat("text", F.lit("\n#a & b!\n#a & b!")))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id]
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(twice))


def test_rules_find_a_planted_threshold(spark):
    rows = [(*[(i * k % 97) / 97 for k in (1, 5, 7, 11, 13, 17)], (i * 5 % 97) / 97 > 0.7) for i in range(2000)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in quality_rules.RATIOS) + ", bad boolean")
    rules = quality_rules.learn_rules(table)
    found = table.withColumn("rule", quality_rules.decision_list(rules))
    assert found.where("bad = (rule > 0)").count() > 1900
    assert quality_rules.learn_rules(table.limit(0)) == []


def test_extra_columns_keep_their_names_and_values(spark):
    docs, data, _ = made_up_docs(spark)
    names = ["_digest", "_row", "_lines", "_text", "_quality", "_extra_0", "share", "Curve", "source_key",
             "mix_bucket", "in_bucket", "fingerprint", "a.b"]
    docs = docs.drop("items", "shard").where("doc_id IS NOT NULL").distinct().withColumns(
        {n: F.concat(F.lit(f"{n} "), "doc_id") for n in names})
    replaced = docs.withColumns({n: F.lit("old") for n in ("Target", "positions", "n_lines_dropped")})
    benchmark = spark.createDataFrame([(1, "never seen")], "item_id long, text string")
    schedule = mixing.cycling_weights(docs)
    for result, rows in [
            (decontamination.without_benchmark_texts(docs, benchmark), len(data)),
            (simhash.without_near_duplicates(docs), None),
            (weak_labels.without_junk(docs), None),
            (line_templates.without_template_lines(replaced), len(data)),
            (mixing.mix(replaced, schedule), len(data))]:
        found = result.collect()
        assert found and rows in (None, len(found))
        assert len({c.lower() for c in result.columns}) == len(result.columns)
        assert all(r[n] == f"{n} {r.doc_id}" for r in found for n in names)
    assert {r.target for r in mixing.mix(replaced, schedule).select("target").collect()} != {"old"}


def test_texts_stay_in_place_while_few_hold_benchmark_phrases(spark, capsys):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('some words of text ', id) AS text")
    items = spark.createDataFrame([(1, "text 77")], "item_id long, text string")
    kept = decontamination.without_benchmark_texts(docs, items)
    assert kept.count() == 19_999
    kept.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_benchmark_search_leaves_no_index_behind(spark):
    def indexes():
        return {name for name in list_children(spark, checkpoint_root(spark)) if name.startswith("phrase-index")}

    docs = spark.createDataFrame([(1, "some text 77 here"), (2, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text 77")], "item_id long, text string")
    before = indexes()
    kept = decontamination.without_benchmark_texts(docs, items)
    assert indexes() == before
    assert [r.doc_id for r in kept.collect()] == [2]
