"""Order-free comparison of query results with reference rows."""

from __future__ import annotations

import datetime as dt
import math


def canon(v, digits: int = 9):
    """A hashable, order-comparable form of one value (floats rounded)."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, repr(round(v, digits) + 0.0))
    if isinstance(v, int):
        return (2, repr(float(v))) if abs(v) < 2**53 else (2, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, dict):
        return (4, tuple(canon(x, digits) for x in v.values()))
    if hasattr(v, "asDict"):
        return (4, tuple(canon(x, digits) for x in v))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return (4, tuple(canon(x, digits) for x in seq))
    return (5, str(v))


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duckdb(rel, cols):
    names = rel.columns
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(canon(rec[c]) for c in cols))
    return sorted(out)


def diff(a, b, limit: int = 10):
    """Rows only in a, rows only in b (multiset difference, first ``limit``)."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]
