"""Row comparison helpers for checking Spark results against DuckDB."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, str)) else x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and a and a[0] == "f":
        if not (isinstance(b, tuple) and b and b[0] == "f"):
            return False
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, ordered: bool) -> tuple[bool, str]:
    """Compare two row lists as sequences (``ordered``) or as multisets."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b):
            return False, f"row {i} differs: spark {a} vs duckdb {b}"
    return True, ""
