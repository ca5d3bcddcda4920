"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def dicts_as_rows(dicts, cols):
    return Counter(tuple(norm(d[c]) for c in cols) for d in dicts)


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing.items())[:3]}\nextra {len(extra)}: {list(extra.items())[:3]}")
