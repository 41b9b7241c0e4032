"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math


def _norm(x):
    if isinstance(x, float):
        return ("f", x)
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", x)
    if hasattr(x, "tolist") and not isinstance(x, (str, bytes)):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return ("l", tuple(_norm(v) for v in x))
    if x is None:
        return ("n", None)
    if isinstance(x, bool):
        return ("b", x)
    if isinstance(x, int):
        return ("i", x)
    return ("s", str(x))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((1, "nan" if math.isnan(v) else "", 0.0 if math.isnan(v) else round(v, 6)))
        elif kind == "n":
            out.append((0, "", 0.0))
        else:
            out.append((2, repr(v), 0.0))
    return out


def _close(a, b, rel: float) -> bool:
    (ka, va), (kb, vb) = a, b
    if ka == "n" or kb == "n":
        return ka == kb
    if ka == "f" or kb == "f":
        va, vb = float(va), float(vb)
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        if math.isinf(va) or math.isinf(vb):
            return va == vb
        return abs(va - vb) <= rel * max(1.0, abs(va), abs(vb))
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y, rel) for x, y in zip(va, vb))
    if {ka, kb} <= {"i", "b"}:
        return int(va) == int(vb)
    return va == vb


def same_rows(left: list, right: list, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two row lists, doubles within ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"first difference at sorted row {i}: {x} vs {y}"
    return True, ""
