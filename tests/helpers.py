"""Small helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pytest


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def by_id(df, cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    table = con.execute(sql).to_arrow_table()
    return [tuple(r.values()) for r in table.to_pylist()]


def norm(v):
    """Comparable form: NaN as a string, instants as epoch ms, dates as ISO text."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "hour") and hasattr(v, "timestamp"):
        if v.tzinfo is None:
            import datetime as dt

            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1000))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    # Exact columns first; floats only as a coarse tie-breaker.
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    coarse = tuple(round(x, 3) for x in row if isinstance(x, float))
    return exact, coarse


def normalised(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key)


def same_rows(got, want, rel: float = 1e-9) -> bool:
    """Equal row lists, with floats equal within a relative tolerance."""
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                    return False
            elif x != y:
                return False
    return True


def scale_dir(root: str, scale: str) -> str:
    """A scale folder under the test data root; the odd-rows copy is optional."""
    path = os.path.join(root, scale)
    if scale == "odd" and not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return path
