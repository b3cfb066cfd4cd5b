"""Closed-form solution of a linear equation a*x + b = 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_status(a: str = "a", b: str = "b") -> Column:
    """'infinite' (0x + 0), 'none' (0x + b, b != 0), 'unique'; null if a or b is null or NaN.

    Negative zero compares equal to zero.
    """
    ca, cb = F.col(a), F.col(b)
    missing = ca.isNull() | cb.isNull() | F.isnan(ca) | F.isnan(cb)
    return (F.when(missing, F.lit(None).cast("string"))
            .when((ca == 0.0) & (cb == 0.0), F.lit("infinite"))
            .when(ca == 0.0, F.lit("none"))
            .otherwise(F.lit("unique")))


def linear_root(a: str = "a", b: str = "b") -> Column:
    """x = -b / a in double arithmetic for a unique solution, else null.

    Overflow gives an infinity; adding 0.0 turns a negative-zero root into 0.0.
    """
    ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
    return F.when(linear_status(a, b) == "unique", (-cb) / ca + F.lit(0.0))
