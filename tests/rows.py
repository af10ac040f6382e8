"""Row comparison helpers for tests: order-free multiset comparison with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalized(actual), normalized(expected)
    if a != e:
        missing = list((e - a).elements())[:10]
        extra = list((a - e).elements())[:10]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
