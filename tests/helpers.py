"""Shared test helpers: table folders, DuckDB runs, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from kontor.sources.tables import SCHEMAS, table_path

ORACLE_TABLES = list(SCHEMAS)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for t in ORACLE_TABLES:
        path = table_path(folder, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns, context=""):
    """Multiset equality of two row lists, with a tolerance for numbers."""
    act = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(act) == len(exp), f"{context}: {len(act)} rows, expected {len(exp)}"
    for i, (a, e) in enumerate(zip(act, exp)):
        for c, x, y in zip(columns, a, e):
            assert _close(x, y), f"{context}: row {i} column {c}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, sql: str, folder: str, context: str = "") -> None:
    """The Spark result ``df`` equals DuckDB's result of ``sql`` on ``folder``."""
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, f"{context}: columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, cols, context)
