"""Calling a remote service once per row from the executors."""

from __future__ import annotations

import os
import time
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

Send = Callable[[str], str]


def call_per_row(df: DataFrame, body_col: str, make_send: Callable[[], Send],
                 max_in_flight: int = 4, response_col: str = "response",
                 error_col: str = "call_error", retries: int = 0,
                 backoff_seconds: float = 0.5) -> DataFrame:
    """Send ``body_col`` of every row through ``make_send()`` and add the reply or the failure.

    ``make_send`` runs once per task on the executor, so connections and
    credentials are set up there and never travel in a column. Each call that
    raises is captured as text in ``error_col``; a null body makes no call.
    Calls run ``max_in_flight`` at a time within a task; total concurrency is
    that times the number of tasks, so callers size partitions to the
    service's limits. A failed call is tried again up to ``retries`` times,
    waiting ``backoff_seconds`` doubled after each failure; the error kept is
    the last one. Task retries repeat calls: write results once, keyed by the
    request, and skip keys already written.
    """
    schema = StructType(df.schema.fields + [StructField(response_col, StringType()),
                                            StructField(error_col, StringType())])

    def run(batches):
        send = make_send()

        def one(body):
            if body is None:
                return None, None
            error = None
            for attempt in range(retries + 1):
                if attempt:
                    time.sleep(backoff_seconds * 2 ** (attempt - 1))
                try:
                    return send(body), None
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
            return None, error

        with ThreadPoolExecutor(max_workers=max(1, max_in_flight)) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf[body_col].tolist()))
                pdf = pdf.copy()
                pdf[response_col] = pd.Series([r for r, _ in results], index=pdf.index,
                                              dtype=object)
                pdf[error_col] = pd.Series([e for _, e in results], index=pdf.index, dtype=object)
                yield pdf

    return df.mapInPandas(run, schema)


def http_sender(url: str, key_env: str = "TRANSLATION_API_KEY", timeout: float = 30.0
                ) -> Callable[[], Send]:
    """A ``make_send`` that POSTs JSON bodies to ``url`` with a bearer key read on the executor.

    The key is taken from the executor's environment variable ``key_env``. A
    non-2xx status raises, so it is captured as the row's error.
    """
    def make_send() -> Send:
        key = os.environ.get(key_env, "")

        def send(body: str) -> str:
            request = urllib.request.Request(
                url, data=body.encode("utf-8"), method="POST",
                headers={"Content-Type": "application/json",
                         **({"Authorization": f"Bearer {key}"} if key else {})})
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.read().decode("utf-8")
        return send
    return make_send
