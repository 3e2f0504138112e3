"""Order-insensitive comparison of query results with reference rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = [
    "property_master",
    "search_log",
    "pv_log",
    "favorite_log",
    "property_features_daily",
    "activity_counts",
    "export_requests",
    "fetch_responses",
]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.9e}")
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, int):
        return ("i", str(v))
    return ("s", str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)
    if isinstance(a, datetime) or isinstance(b, datetime):
        return _norm(a) == _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-12)
    return a == b


def _row_key(row: tuple) -> tuple:
    return tuple(_norm(v) for v in row)


def diff_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they agree)."""
    a, e = sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} != {len(e)}")
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
