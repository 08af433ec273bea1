"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) >= 1:
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns, json_cols=()) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        row = []
        for c, v in zip(columns, rec):
            v = _norm(v)
            if c in json_cols and isinstance(v, str):
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, json_cols=(), rel: float = 1e-6, abs_: float = 1e-9):
    """Asserts both results hold the same multiset of rows (columns matched by name)."""
    columns = spark_df.columns
    missing = [c for c in columns if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    left = sorted(_rows(spark_df.toPandas(), columns, json_cols), key=_key)
    right = sorted(_rows(duck_df, columns, json_cols), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark     {a}\n reference {b}\n columns   {columns}"
