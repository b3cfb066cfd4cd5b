"""Sales line arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a value is neither null nor NaN (NaN counts as missing)."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def line_total(price: str | Column = "UnitPrice", quantity: str | Column = "Quantity",
               discount: str | Column = "Discount") -> Column:
    """UnitPrice x Quantity x (1 - Discount); null when any input is null or NaN.

    Negative quantities (returns) and discounts outside [0, 1] are used as they are.
    """
    p, q, d = col_of(price), col_of(quantity), col_of(discount)
    return F.when(~F.isnan(p) & ~F.isnan(d), p * q * (F.lit(1.0) - d))
