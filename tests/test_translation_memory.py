"""Texts are sent until they have a translation, and never again."""

from __future__ import annotations

import json
import os

from pyspark import TaskContext

from ledgerlake.plans.translation import translate
from ledgerlake.plans.translation_memory import (memory_store, remembered_outcomes,
                                                 translate_with_memory)
from support import rows_of

# Made-up requests; the text "shaky" fails on its first call only.
REQUESTS = [(1, "hello", "EN ", "vi", 1), (2, "hello", "en", None, 2), (3, "shaky", "en", "vi", 3),
            (4, "shaky", "en", "vi", 4), (5, "shaky", "en", "vi", 5), (6, "hello", "en", "fr", 6),
            (7, " ", "en", "vi", 7), (8, "hello", "xx", "vi", 8), (9, "hello", "en", "vi", 9)]
WANTED = [(1, "en", "vi", True, "HELLO", 1), (2, "en", "vi", False, "HELLO", 1),
          (3, "en", "vi", True, None, None), (4, "en", "vi", True, "SHAKY", 4),
          (5, "en", "vi", False, "SHAKY", 4), (6, "en", "fr", True, "HELLO", 6),
          (9, "en", "vi", False, "HELLO", 1)]


def _service(calls: str):
    def make_send():
        def send(body: str) -> str:
            text = json.loads(body)["messages"][1]["content"]
            with open(calls, "a") as log:
                log.write(text + "\n")
            with open(calls) as log:
                if text == "shaky" and log.read().count("shaky") == 1:
                    raise TimeoutError("made-up failure")
            return json.dumps({"choices": [{"message": {"content": text.upper()}}]})
        return send
    return make_send


def test_batches_do_not_change_the_outcome(spark, tmp_path):
    languages = spark.createDataFrame([("en", True), ("vi", True), ("fr", True), ("xx", False)],
                                      "lang_code string, offered boolean")
    requests = spark.createDataFrame(
        REQUESTS, "request_id bigint, text string, src string, dest string, requested_at int")
    for cuts in ([0, 9], [0, 3, 4, 9]):
        calls = os.path.join(tmp_path, f"calls-{len(cuts)}")
        store = memory_store(spark, os.path.join(tmp_path, f"memory-{len(cuts)}"))
        for low, high in zip(cuts, cuts[1:]):
            batch = requests.where(f"request_id > {low} AND request_id <= {high}")
            for again in range(2):
                applied = translate_with_memory(store, batch, languages, _service(calls), f"to-{high}")
                assert applied == (again == 0)
        assert sorted(rows_of(remembered_outcomes(store))) == WANTED
        with open(calls) as log:
            assert sorted(log.read().split()) == ["hello", "hello", "shaky", "shaky"]


def test_calls_spread_over_the_requested_tasks(spark):
    def make_send():
        task = TaskContext.get().partitionId()
        return lambda body: json.dumps({"choices": [{"message": {"content": str(task)}}]})

    languages = spark.createDataFrame([("en", True), ("vi", True)], "lang_code string, offered boolean")
    requests = spark.range(80).selectExpr("id AS request_id", "concat('text ', id % 40) AS text",
                                          "'en' AS src", "'vi' AS dest")
    rows = translate(requests, languages, make_send, tasks=4).collect()
    assert len(rows) == 80 and {r.translation for r in rows} == {"0", "1", "2", "3"}
