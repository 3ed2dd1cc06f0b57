"""Order-insensitive comparison of two pandas frames with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            out[c] = s.map(lambda v: repr(list(v)) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    out = out.astype(object).where(out.notna(), None)
    return out


def _sort_key(v):
    if v is None:
        return (True, "")
    if isinstance(v, float):
        return (False, f"{v:.6e}")
    return (False, str(v))


def difference(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (in any order); else the first difference."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"rows {len(got)} != {len(want)}"
    a, b = _normalise(got), _normalise(want)
    keys = list(a.columns)
    a = a.sort_values(keys, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
    b = b.sort_values(keys, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
    for c in keys:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if x is None and y is None:
                continue
            numeric = isinstance(x, (float, int)) and isinstance(y, (float, int))
            if numeric and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"{c} row {i}: {x!r} != {y!r}"
            elif x != y and str(x) != str(y):
                return f"{c} row {i}: {x!r} != {y!r}"
    return None
