"""Comparing a Spark result with a reference result, row by row on a key."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _same(x, y, rel: float) -> bool:
    if _missing(x) or _missing(y):
        return _missing(x) and _missing(y)
    if isinstance(x, float) or isinstance(y, float):
        try:
            xf, yf = float(x), float(y)
        except (TypeError, ValueError):
            return False
        if math.isinf(xf) or math.isinf(yf):
            return xf == yf
        return abs(xf - yf) <= rel * max(1.0, abs(xf), abs(yf))
    if hasattr(x, "tolist"):
        x = x.tolist()
    if hasattr(y, "tolist"):
        y = y.tolist()
    if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
        return pd.Timestamp(x).tz_localize(None) == pd.Timestamp(y).tz_localize(None) if x is not None else False
    return x == y


def assert_same_rows(expected: pd.DataFrame, actual: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Same keys, and equal values (doubles within `rel`) in every shared column."""
    for df in (expected, actual):
        for col in df.columns:
            if pd.api.types.is_datetime64_any_dtype(df[col]) and getattr(df[col].dt, "tz", None) is not None:
                df[col] = df[col].dt.tz_convert("UTC").dt.tz_localize(None)
            elif df[col].dtype == object:
                sample = df[col].dropna()
                if len(sample) and isinstance(sample.iloc[0], datetime.date):
                    df[col] = pd.to_datetime(df[col])
            if pd.api.types.is_datetime64_any_dtype(df[col]):
                df[col] = df[col].astype("datetime64[us]")
    assert len(expected) == len(actual), f"row counts differ: {len(expected)} != {len(actual)}"
    merged = expected.merge(actual, on=key, how="outer", suffixes=("_e", "_a"), indicator=True)
    missing = merged[merged["_merge"] != "both"]
    assert missing.empty, f"keys differ:\n{missing[key + ['_merge']].head()}"
    bad = []
    for col in expected.columns:
        if col in key or col not in actual.columns:
            continue
        for i, (x, y) in enumerate(zip(merged[f"{col}_e"], merged[f"{col}_a"])):
            if not _same(x, y, rel):
                bad.append((col, merged.loc[i, key].to_dict(), x, y))
    assert not bad, f"{len(bad)} cells differ, first: {bad[:5]}"
