"""Comparison of result tables from Spark and from reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def _rows(df: pd.DataFrame, key: list[str]) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    idx = [list(df.columns).index(k) for k in key]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal rows after sorting by ``key``."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = _rows(got, key), _rows(want, key)
    for rg, rw in zip(g, w):
        for col, a, b in zip(got.columns, rg, rw):
            assert _close(a, b, rel), f"{col}: {a!r} != {b!r} in row {rg} vs {rw}"
