"""Comparison helpers shared by the tests: DuckDB views and tolerant row comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

TABLES = ["order_lines", "sales_files", "product_records", "store_customers", "store_invoices",
          "invoice_lines", "translation_requests", "translation_replies", "linear_equations",
          "number_grid", "languages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _bag_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def _loose_key(row: tuple) -> tuple:
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in row)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_bag_key) == sorted(b, key=_bag_key)


def assert_close_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                      rel: float = 1e-9):
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_loose_key), sorted(expected, key=_loose_key)
    for x, y in zip(actual, expected):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=rel, abs=1e-6), (x, y)
            else:
                assert u == v, (x, y)
