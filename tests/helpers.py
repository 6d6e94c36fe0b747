"""Comparison helpers: run reference SQL in DuckDB and compare rows order-insensitively."""

from __future__ import annotations

import math

import duckdb

TABLES = ["fcd_messages", "emission_messages", "fcd_trace", "emission_trace", "offset_commits", "numbered_fcd_messages"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def _coarse(row: tuple) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets; doubles may differ by summation order (relative 1e-9)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(sorted(a, key=_coarse), sorted(b, key=_coarse)):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False
    return True
