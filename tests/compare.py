"""Order-insensitive comparison of a Spark result with an expected frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    pdf = pdf[list(cols)].astype(object).where(pd.notna(pdf[list(cols)]), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns in order, same multiset of rows; floats within ``tol``
    (relative for large values)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual, actual.columns), key=_key)
    e = sorted(rows_of(expected, expected.columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re in zip(a, e):
        for va, ve, c in zip(ra, re, actual.columns):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (c, ra, re)
                assert abs(va - ve) <= tol * max(1.0, abs(ve)), (c, ra, re)
            else:
                assert va == ve, (c, ra, re)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
