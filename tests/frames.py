"""Helpers to compare query results as unordered rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def normalized(df: pd.DataFrame) -> list[tuple]:
    """Rows as tuples sorted by their text form; timestamps as naive UTC, dates as midnight, NaN and NaT as None."""
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    rows = []
    for row in out.itertuples(index=False):
        vals = []
        for v in row:
            if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not hasattr(v, "item"):
                vals.append(tuple(v))
            elif hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
                vals.append(tuple(v.tolist()))
            elif v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif isinstance(v, pd.Timestamp):
                vals.append(v.to_pydatetime())
            elif isinstance(v, dt.date) and not isinstance(v, dt.datetime):
                vals.append(dt.datetime(v.year, v.month, v.day))
            elif hasattr(v, "item"):
                vals.append(v.item())
            else:
                vals.append(v)
        rows.append(tuple(vals))
    return sorted(rows, key=repr)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(left.columns) == list(right.columns)
    a, b = normalized(left), normalized(right)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
