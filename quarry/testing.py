"""Comparison helpers for checking a job against SQL run in DuckDB over the same Parquet tables.

DuckDB is an optional dependency, used only here; the jobs themselves never import it.
"""

from __future__ import annotations

import glob
import math
import os

import pandas as pd


class Rows:
    """A result as plain Python rows with column names (exact 64-bit integers, unlike pandas)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)

    @classmethod
    def of_spark(cls, df):
        return cls(df.columns, [tuple(r) for r in df.collect()])


def duckdb_frame(sql: str, root: str) -> Rows:
    """Run ``sql`` in DuckDB with every ``<root>/*.parquet`` table registered as a view of its name.

    NaN tests in the SQL compare the value's text form: DuckDB folds ``isnan`` to false on Parquet
    scans whose statistics do not record NaN.
    """
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Rows([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return float(v) if v != v.to_integral_value() else int(v)
    except Exception:
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def rows_of(res: Rows, columns) -> list[tuple]:
    idx = [res.columns.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in res.rows]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_frames(got: Rows, want: Rows, keys, rel: float = 1e-6, abs_: float = 1e-9) -> list[str]:
    """Differences between two result frames matched on ``keys`` (empty list when equal)."""
    problems = []
    cols = list(want.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    g = {tuple(r[:len(keys)]): r for r in rows_of(got, list(keys) + [c for c in cols if c not in keys])}
    w = {tuple(r[:len(keys)]): r for r in rows_of(want, list(keys) + [c for c in cols if c not in keys])}
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for k in list(w)[:100000]:
        if k not in g:
            problems.append(f"missing key {k}")
        elif not all(_close(a, b, rel, abs_) for a, b in zip(g[k], w[k])):
            problems.append(f"key {k}: got {g[k]} want {w[k]}")
        if len(problems) > 10:
            break
    for k in g:
        if k not in w and len(problems) <= 10:
            problems.append(f"extra key {k}")
    return problems
