"""Per-group reduction with caller-supplied pandas functions."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def reduce_groups(df: DataFrame, key: str, function: Callable[[pd.DataFrame], object],
                  combine: Callable[[pd.Series], object] | None = None, value_type: str = "double",
                  value_name: str = "value", columns: list[str] | None = None) -> DataFrame:
    """Reduce each group of ``df`` by ``key`` to one value.

    ``function`` maps all rows of a group to its value, so any reduction is right; a task
    holds one group at a time. For groups too large for that, also give ``combine``: then
    ``function`` maps parts of a group to partial values, which ``combine`` maps to the final
    one, as with sum and sum or len and sum. ``columns`` names the columns that ``function``
    reads (default all). Rows with a null key belong to no group and are dropped.

    Rows are partitioned and sorted by key and worked off in Arrow batches, which avoids a
    Python call of its own for every group.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    df = df.where(F.col(key).isNotNull()).select(key, *columns)
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, `{value_name}` {value_type}"

    def reduced(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.groupby(key, sort=False)[columns].apply(function)
        return pd.DataFrame({key: values.index.to_numpy(), value_name: values.to_numpy()})

    def combined(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.groupby(key, sort=False)[value_name].agg(combine)
        return pd.DataFrame({key: values.index.to_numpy(), value_name: values.to_numpy()})

    if combine is None:
        return _by_sorted_key(df, key, reduced, schema)
    parts = df.mapInPandas(lambda batches: (reduced(b) for b in batches if len(b)), schema)
    return _by_sorted_key(parts, key, combined, schema)


def _by_sorted_key(df: DataFrame, key: str, reduce: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``reduce`` to batches of whole groups."""
    def run(batches):
        held: list[pd.DataFrame] = []  # pieces of the last group so far
        for pdf in batches:
            if pdf.empty:
                continue
            if held and pdf[key].iloc[0] != held[0][key].iloc[0]:
                yield reduce(pd.concat(held, ignore_index=True))
                held = []
            tail = pdf[key] == pdf[key].iloc[-1]
            if not tail.all():
                yield reduce(pd.concat([*held, pdf[~tail]], ignore_index=True))
                held = []
            held.append(pdf[tail])
        if held:
            yield reduce(pd.concat(held, ignore_index=True))

    return df.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)
