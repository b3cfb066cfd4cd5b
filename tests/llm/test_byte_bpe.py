"""Token ids against the tiktoken library, and the way back. The texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlake.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def odd_texts() -> list:
    rng = random.Random(2)
    return [None, "", " ", "a  ", "\n\n a", "don't 'tis 's's \n's", "x" * 40_000, "é" * 50, " \t　x", "<|endoftext|>",
            "日本語テキスト 1234 ١٢", "word " * 30_000, *("".join(rng.choices("ab'st \n\té日1٣.!😀", k=rng.randrange(60)))
                                                    for _ in range(1500))]


def test_ids_are_those_of_tiktoken(spark, ranks):
    texts = odd_texts()
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)] + [(None, "a b", "kept", 7)],
                                 "doc_id long, text string, `odd.name` string, _source int").repartition(3)
    bpe = byte_bpe.ByteBpe(ranks)
    found = byte_bpe.decode(byte_bpe.encode(docs, bpe), bpe)
    assert found.columns == [*docs.columns, "ids", "decoded"]
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        assert got[i]["ids"] == plain.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]).decode() == (text or "") and got[i]["odd.name"] == "kept"
    assert byte_bpe.encode(docs.limit(0), bpe).count() == 0


def test_an_own_vocabulary(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 258, b"ba": 257}
    bpe = byte_bpe.ByteBpe(ranks, pattern=r"\S+|\s+")
    docs = spark.createDataFrame([("abab babab",)], "text string")
    assert byte_bpe.encode(docs, bpe, ids="text").first()[0] == [258, 32, 98, 258]
    nothing = docs.select(F.lit(None).cast("array<int>").alias("ids"))
    assert bytes(byte_bpe.decode(nothing, bpe).first()["decoded"]) == b""
    with pytest.raises(ValueError, match="single bytes"):
        byte_bpe.ByteBpe({b"a": 0})


@pytest.mark.parametrize("size", [0, 1, 2, 3000])
def test_every_key_has_its_own_place(size):
    keys = [f"{i * i}{'-' * (i % 40)}".encode() for i in range(size)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.order.tolist()) == list(range(size))
    data = b"".join(keys) + b"absent" + b"z" * 80
    cuts = [0]
    for key in [*keys, b"absent", b"z" * 80]:
        cuts.append(cuts[-1] + len(key))
    cuts = byte_bpe.np.array(cuts)
    found = table.find(byte_bpe.np.frombuffer(data, "u1"), cuts[:-1], cuts[1:])
    assert found.tolist() == [*range(size), -1, -1]
