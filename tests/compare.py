"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("dump_records", "revision_feed", "link_lists", "edge_list", "rank_runs", "rank_checkpoints")


def duckdb_rows(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder / (name + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int | None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int | None = None) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def close_rows(left, right, key_len: int, tol: float = 1e-9) -> list[str]:
    """Differences between row lists keyed by their first ``key_len`` columns; floats within tol."""
    a = {tuple(_norm(x, None) for x in r[:key_len]): r[key_len:] for r in left}
    b = {tuple(_norm(x, None) for x in r[:key_len]): r[key_len:] for r in right}
    problems = [f"only in spark: {k}" for k in a.keys() - b.keys()]
    problems += [f"only in duckdb: {k}" for k in b.keys() - a.keys()]
    for k in a.keys() & b.keys():
        for x, y in zip(a[k], b[k]):
            if x is None and y is None:
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or abs(x - y) > tol * max(1.0, abs(y)):
                    problems.append(f"{k}: {x} != {y}")
            elif _norm(x, None) != _norm(y, None):
                problems.append(f"{k}: {x} != {y}")
    return problems
