"""Spelling variants against a comparison of all words. The words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerlake.llm.spelling import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a != b and len(b) - len(a) < 2 and a[start + (len(a) == len(b)):] == b[start + 1:]


def plain_variants(rows, min_length: int = 5) -> dict:
    counts = Counter()
    for word, n in rows:
        counts[word] += n
    counts = {w: n for w, n in counts.items() if w and len(w) >= min_length and n >= 3}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None)
            for w, n in counts.items()}


@pytest.mark.parametrize("letters, min_length", [("ab", 5), ("abcdeé", 4), ("😀xyzß", 5)])
def test_variants_equal_those_of_all_pairs(spark, letters, min_length):
    rng = random.Random(4)
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 10))) for _ in range(500)]
    words += [w[:i] + w[i + 1:] for w in words[:200] for i in [rng.randrange(len(w))]] + ["a" * 3000, "a" * 3001]
    rows = [(w, rng.choice([1, 3, 4, 8, 20, 300])) for w in words] + [(words[0], 5), ("", 9)]
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 7, "x")], "word string, n int, near string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table.repartition(3), min_length).collect()}
    assert got == plain_variants(rows, min_length)


def test_tables_without_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError, match="four characters"):
        spelling_variants(spark.createDataFrame([], "word string, n long"), min_length=3)
