"""Comparison of query results as multisets of rows, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _exact_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "")
    if isinstance(v, tuple):
        return (2, tuple(_exact_part(x) for x in v))
    return (3, repr(v))


def _float_part(v):
    if isinstance(v, float):
        return (v,)
    if isinstance(v, tuple):
        return tuple(x for p in v for x in _float_part(p))
    return ()


def _sort_key(row):
    """Exact fields first, then floats at full precision: close values never swap places across sides."""
    return (tuple(_exact_part(v) for v in row), tuple(x for v in row for x in _float_part(v)))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_rows(actual, expected, ordered: bool = False, rel: float = 1e-6) -> tuple[bool, str]:
    """Compare two row lists as multisets (or sequences); return (ok, first difference)."""
    a, e = normalise(actual), normalise(expected)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i} differs: {x} vs {y}"
    return True, ""
