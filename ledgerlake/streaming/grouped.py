"""Applying a pandas function to the groups of a stream, with state that outlives a restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Step = Callable[[tuple | None, pd.DataFrame], tuple[tuple, pd.DataFrame | None]]


class _Groups(StatefulProcessor):
    def __init__(self, step: Step, order: list[str], state: str):
        self.step, self.order, self.ddl = step, order, state

    def init(self, handle) -> None:
        self.state = handle.getValueState("group", self.ddl)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(rows, ignore_index=True).sort_values(self.order, kind="stable", ignore_index=True)
        state, found = self.step(self.state.get(), rows)
        self.state.update(state)
        if found is not None and len(found):
            yield found

    def close(self) -> None:
        pass


def apply_to_groups(stream: DataFrame, key: str, order: list[str], step: Step, state: str, output: str
                    ) -> DataFrame:
    """Rows that ``step`` gives for the groups of ``stream`` by ``key``, in append mode.

    For each group with new rows in a micro-batch, ``step`` gets the group's state (null at
    first) and the new rows sorted by ``order``, and returns the new state and any result
    rows. If rows arrive in ``order`` and ``step`` works its way through them one by one, the
    results don't depend on how the stream is cut into micro-batches, nor on restarts.

    ``state`` and ``output`` are column lists with types. A task holds one group's new rows at
    a time. Start the query within ``state_on_disk``.
    """
    return stream.groupBy(key).transformWithStateInPandas(
        _Groups(step, order, state), outputStructType=output, outputMode="Append", timeMode="None")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which grouped state needs."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)
