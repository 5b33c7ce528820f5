"""Row-set comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row, keys):
    out = []
    for k in keys:
        v = _norm(row[k])
        out.append((v is None, "" if v is None else (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v)))
    return out


def same_value(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows: list[dict], ref_rows: list[dict], keys: list[str]) -> None:
    assert len(spark_rows) == len(ref_rows), f"row count {len(spark_rows)} != {len(ref_rows)}"
    cols = list(spark_rows[0].keys()) if spark_rows else []
    order = keys or cols
    s = sorted(spark_rows, key=lambda r: _sort_key(r, order))
    r = sorted(ref_rows, key=lambda r: _sort_key(r, order))
    for i, (x, y) in enumerate(zip(s, r)):
        for c in cols:
            assert same_value(x[c], y[c]), f"row {i} column {c}: {x[c]!r} != {y[c]!r} (row {x})"
