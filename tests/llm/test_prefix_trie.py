"""The conversation trie against a plain Python version. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, node long"


def made_up_turns():
    """Conversations with shared beginnings, many equal ones, nulls, repeats and odd turn numbers."""
    rng = random.Random(3)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            said = "hello" if conv % 3 == 0 else f"héllo {rng.randrange(3)}"
            rows.append((conv * 7 % 300, turn, ["user", "bot"][turn % 2], said))
    rows += [(5, None, None, None), (5, None, None, None), (6, -1, "", ""), (6, 9, "user", "x" * 5000)]
    return [*rows, rows[0], *((400, turn, "user", "again") for turn in range(200)),
            *((401, turn, "user", "again") for turn in range(150))]


def plain_trie(turns, ids) -> Counter:
    talks = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        talks.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(x[1:] for x in sorted(t)) for c, t in talks.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, talk in sorted(talks.items()):
        ends[talk].append(conv)
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    return Counter((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_every_node_has_its_totals(spark, shards):
    turns = made_up_turns()
    table = spark.createDataFrame([(*t, "x", 1) for t in turns] + [(None, 0, "user", "lost", "x", 1)], TURNS)
    ids = spark.createDataFrame([(0,), (900,), (901,)], "conv_id long")
    got = prefix_trie(table.repartition(4), ids, shards=shards)
    assert Counter(map(tuple, got.collect())) == plain_trie(turns, [900, 901])


def test_tables_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(8,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == list(plain_trie([], [3, 8]))
