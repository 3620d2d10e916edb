"""Row comparison used to check a Spark result against a restatement of it: values
are normalised (timestamps to naive UTC, floats to 9 significant digits, nested
rows and lists to tuples) and compared as sorted multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}") if f != 0 else 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "tolist"):
        return normalise(v.tolist())
    return v


def canonical_rows(rows) -> list:
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=repr)


def diff_rows(left, right, limit: int = 5) -> str | None:
    """None when the two row collections are equal after normalisation, else a short report."""
    a, b = canonical_rows(left), canonical_rows(right)
    if a == b:
        return None
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [x for x in map(repr, a) if x not in sb][:limit]
    only_b = [x for x in map(repr, b) if x not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"
