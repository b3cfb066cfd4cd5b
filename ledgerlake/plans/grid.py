"""Missing values in the numeric grid: column means, mean fill, empty-row drop.

A value is missing when it is null, or NaN in a float column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

GRID_VALUES = ("c0", "c1", "c2", "c3", "c4")

COLUMN_MEANS_GRID_SQL = """
SELECT AVG(CASE WHEN isnan(c0) THEN NULL ELSE c0 END) AS c0,
       AVG(CASE WHEN isnan(c1) THEN NULL ELSE c1 END) AS c1,
       AVG(CASE WHEN isnan(c2) THEN NULL ELSE c2 END) AS c2,
       AVG(c3)::DOUBLE AS c3,
       AVG(CASE WHEN isnan(c4) THEN NULL ELSE c4 END) AS c4
FROM number_grid
"""

FILL_MEAN_GRID_SQL = f"""
WITH m AS ({COLUMN_MEANS_GRID_SQL})
SELECT row_id,
       CASE WHEN g.c0 IS NULL OR isnan(g.c0) THEN m.c0 ELSE g.c0 END AS c0,
       CASE WHEN g.c1 IS NULL OR isnan(g.c1) THEN m.c1 ELSE g.c1 END AS c1,
       CASE WHEN g.c2 IS NULL OR isnan(g.c2) THEN m.c2 ELSE g.c2 END AS c2,
       COALESCE(g.c3::DOUBLE, m.c3) AS c3,
       CASE WHEN g.c4 IS NULL OR isnan(g.c4) THEN m.c4 ELSE g.c4 END AS c4,
       note
FROM number_grid g CROSS JOIN m
"""

DROP_EMPTY_GRID_ROWS_SQL = """
SELECT * FROM number_grid
WHERE NOT ((c0 IS NULL OR isnan(c0)) AND (c1 IS NULL OR isnan(c1)) AND (c2 IS NULL OR isnan(c2))
           AND c3 IS NULL AND (c4 IS NULL OR isnan(c4)) AND note IS NULL)
"""


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _value(df: DataFrame, c: str):
    """The column with NaN turned into null (float columns only)."""
    col = F.col(c)
    return F.when(~F.isnan(col), col) if _is_float(df, c) else col


def column_means(df: DataFrame, columns: Sequence[str] = GRID_VALUES) -> DataFrame:
    """One row: the mean of each column over its non-missing values (null if none).

    A single aggregate with one partial average per column: one pass, one row
    per task through the shuffle.
    """
    return df.agg(*[F.avg(_value(df, c)).cast("double").alias(c) for c in columns])


def fill_mean(df: DataFrame, columns: Sequence[str] = GRID_VALUES) -> DataFrame:
    """Replace missing values of ``columns`` by their column mean, as doubles.

    The means are one aggregate row, computed in one pass and read back as
    literals, so the fill itself is a plain projection with no join. Columns
    with no values stay null; other columns are untouched.
    """
    means = column_means(df, columns).first()
    return df.select(*[
        F.coalesce(_value(df, c).cast("double"), F.lit(means[c]).cast("double")).alias(c)
        if c in columns else F.col(c)
        for c in df.columns])


def drop_all_missing(df: DataFrame, columns: Sequence[str] = (*GRID_VALUES, "note")
                     ) -> DataFrame:
    """Keep rows with at least one non-missing value among ``columns``; an empty string counts."""
    keep = F.lit(False)
    for c in columns:
        keep = keep | _value(df, c).isNotNull()
    return df.where(keep)
