"""Row comparison for tests: Spark rows against DuckDB or hand-computed rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dt.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, tuple) else v) for v in row)


def assert_same_rows(
    got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9
) -> None:
    """Same columns (by name), same number of rows and equal values, matched by ``keys``
    (or by full sort when no keys are given)."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(want.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        gm = {tuple(r[i] for i in idx): r for r in g}
        wm = {tuple(r[i] for i in idx): r for r in w}
        assert len(gm) == len(g), "repeated keys in result"
        missing = set(wm) - set(gm)
        assert not missing, f"missing keys, e.g. {list(missing)[:3]}"
        pairs = [(gm[k], wm[k]) for k in wm]
    else:
        pairs = list(zip(sorted(g, key=_sort_key), sorted(w, key=_sort_key)))
    bad = [(a, b) for a, b in pairs if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g.\n got  {bad[0][0]}\n want {bad[0][1]}"
