"""Stored translations that later requests for the same text and languages reuse."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.translation import request_body
from ledgerlake.operators.remote import Send
from ledgerlake.plans.translation import check_requests
from ledgerlake.sinks import KeyedTable

KEY = ["text", "src", "dest"]
# ``text`` is kept only with answers that can be reused, so each text is stored once.
MEMORY_DDL = ("request_id bigint, src string, dest string, sent boolean, translation string, "
              "source_id bigint, text string")


def memory_store(spark: SparkSession, root: str, width: int = 1 << 22) -> KeyedTable:
    """The stored outcomes at ``root``, which are the memory as well."""
    return KeyedTable(spark, root, "request_id", MEMORY_DDL, width)


def remembered_outcomes(store: KeyedTable) -> DataFrame:
    """(request_id, src, dest, sent, translation, source_id) of every request translated so far."""
    return store.current().drop("text")


def _reply_text(reply: str | None) -> str | None:
    try:
        text = json.loads(reply)["choices"][0]["message"]["content"]
    except (TypeError, ValueError, LookupError):
        return None
    return text if isinstance(text, str) else None


def _ask_in_order(requests: DataFrame, make_send: Callable[[], Send], max_in_flight: int,
                  tasks: int) -> DataFrame:
    """Send requests until their text has a translation, which the later ones get too.

    Requests of one text wait for each other, so they pass through one task, as a stream; up to
    ``max_in_flight`` texts are asked for at a time in each task.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_send()

        def ask(rows: pd.DataFrame, known: tuple) -> list[tuple]:
            answers = []
            for request_id, body in zip(rows["request_id"], rows["body"]):
                sent = known[0] is None
                if sent:
                    try:
                        text = _reply_text(send(body))
                    except Exception:  # any failure of the service leaves the text open
                        text = None
                    known = (text, None if text is None else request_id)
                answers.append((sent, *known))
            return answers

        last, known = None, (None, None)
        with ThreadPoolExecutor(max_in_flight) as pool:
            for frame in frames:
                if frame.empty:
                    continue
                keys, groups = zip(*frame.groupby(KEY, sort=False))
                before = [known if key == last else (None, None) for key in keys]
                answers = [a for group in pool.map(ask, groups, before) for a in group]
                last, known = keys[-1], answers[-1][1:]
                sent, texts, sources = zip(*answers)
                yield frame[["request_id", *KEY]].assign(
                    sent=list(sent), translation=pd.Series(texts, frame.index, dtype=object),
                    source_id=pd.array(sources, dtype="Int64"))

    ordered = requests.repartition(tasks, *KEY).sortWithinPartitions(*KEY, "requested_at", "request_id")
    return ordered.select("request_id", *KEY, "body").mapInPandas(
        run, "request_id bigint, text string, src string, dest string, sent boolean, "
             "translation string, source_id bigint")


def translate_with_memory(store: KeyedTable, requests: DataFrame, languages: DataFrame,
                          make_send: Callable[[], Send], batch_id, body: Column | None = None,
                          max_in_flight: int = 4, tasks: int = 16) -> bool:
    """Translate a batch of requests, sending only texts without a stored translation.

    Requests count in the order of requested_at, then request_id; batches must come in that
    order too. Unsendable requests are left out. A request whose text, src and dest have been
    translated reuses that; any other is sent, and its answer is reused from then on. After a
    failure the next request with that text is sent again. ``body`` is what is sent, by default
    the service's JSON request. A ``batch_id`` applied before is skipped without a call.
    """
    if store.has_batch(batch_id):
        return False
    others = [c for c in requests.columns if c not in ("request_id", *KEY)]
    open_requests = (check_requests(requests, languages, others).where(F.col("status") == "ok")
                     .withColumn("body", request_body() if body is None else body))
    # The memory is scanned in place; only what this batch asks for is joined to its requests.
    memory = store.current().where(F.col("text").isNotNull()).select(
        *KEY, "translation", F.col("request_id").alias("source_id"))
    useful = memory.join(open_requests.select(*KEY).distinct(), KEY, "left_semi")
    matched = open_requests.join(useful, KEY, "left")
    reused = matched.where(F.col("source_id").isNotNull()).select(
        "request_id", *KEY, F.lit(False).alias("sent"), "translation", "source_id")
    asked = _ask_in_order(matched.where(F.col("source_id").isNull()), make_send, max_in_flight, tasks)
    outcomes = reused.unionByName(asked).withColumn(
        "text", F.when(F.col("sent") & F.col("translation").isNotNull(), F.col("text")))

    def add(old: DataFrame | None, fresh: DataFrame) -> DataFrame:
        if old is None:
            return fresh
        return old.unionByName(fresh.join(old.select("request_id"), "request_id", "left_anti"))

    return store.merge(batch_id, outcomes, add)
