"""Keeping the columns that a table happens to have apart from an operator's own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but ``used`` under neutral names, and a function that gives
    the names back. Where a result has a new column of the same name, the new one stays.
    """
    names = {f"_extra_{i}": c for i, c in enumerate(docs.columns) if c not in used}
    neutral = {c: n for n, c in names.items()}

    def restore(result: DataFrame) -> DataFrame:
        new = {c.lower() for c in result.columns if c not in names}
        kept = result.drop(*(c for c in result.columns if names.get(c, "").lower() in new))
        return kept.toDF(*(names.get(c, c) for c in kept.columns))

    return docs.toDF(*(neutral.get(c, c) for c in docs.columns)), restore
