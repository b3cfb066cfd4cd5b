"""Solve every row of ``linear_equations``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.functions.equations import linear_root, linear_status

SOLVE_LINEAR_EQUATIONS_SQL = """
SELECT eq_id,
       CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) THEN NULL
            WHEN a = 0 AND b = 0 THEN 'infinite'
            WHEN a = 0 THEN 'none'
            ELSE 'unique' END AS status,
       CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) OR a = 0 THEN NULL
            ELSE (-b) / a + 0.0 END AS x
FROM linear_equations
"""


def solve_linear(equations: DataFrame) -> DataFrame:
    """(eq_id, status, x) for each row of coefficients (a, b)."""
    return equations.select("eq_id", linear_status().alias("status"), linear_root().alias("x"))
