"""Shared helpers: DuckDB views over a data folder and frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from learnlytics.schema import TABLES


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per input table."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [(_norm(x)) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v).to_pydatetime()
    return v


def _close(a, b, atol, rtol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, atol, rtol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None,
                        atol: float = 1e-9, rtol: float = 1e-9, tol: dict[str, float] | None = None,
                        max_mismatch: int = 0):
    """Same columns (by name), same row count and values equal within tolerance.

    Rows are matched by ``key`` (or by every column when ``key`` is None).
    ``tol`` gives per-column absolute tolerances; ``max_mismatch`` allows that
    many differing cells (for values near a rounding midpoint).
    """
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False, name=None)]
    w = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False, name=None)]
    kidx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in kidx))

    g.sort(key=sort_key)
    w.sort(key=sort_key)
    bad = []
    for rg, rw in zip(g, w):
        for i, c in enumerate(cols):
            t = (tol or {}).get(c, atol)
            if not _close(rg[i], rw[i], t, rtol):
                bad.append((c, rg, rw))
    assert len(bad) <= max_mismatch, f"{len(bad)} mismatches, first: {bad[:3]}"
