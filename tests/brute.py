"""Plain-Python statements of what the upload and report jobs compute, row by row.

Slow and single-threaded on purpose: the tests run them on the smallest tables and
compare with the Spark jobs.
"""

from __future__ import annotations

import csv
import math
import re
from decimal import ROUND_HALF_UP, Decimal

WS = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
GENDERS = ["Male", "Female", "Overall"]


def strip(s):
    return None if s is None else s.strip(WS)


def key(s):
    return "" if s is None else s.strip(WS)


def parse(s):
    t = strip(s)
    if t is None:
        return None
    if DECIMAL.fullmatch(t):
        return float(t)
    low = t.lower()
    if re.fullmatch(r"[+-]?nan", low):
        return math.nan
    if re.fullmatch(r"\+?inf(inity)?", low):
        return math.inf
    if re.fullmatch(r"-inf(inity)?", low):
        return -math.inf
    return None


def lines_of(content: bytes) -> list[str]:
    text = bytes(content).decode("utf-8", errors="replace")
    if text == "":
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if text.endswith(("\n", "\r")):
        parts = parts[:-1]
    return parts


def status(content: bytes) -> tuple[str, int, int]:
    lines = lines_of(content)
    data = [x for x in lines[1:] if x != ""]
    kind = "empty" if not lines else "header_only" if len(lines) == 1 else "ok"
    return kind, len(data), sum(1 for x in data if x.count(",") + 1 < 31)


def kept_rows(content: bytes) -> list[tuple[int, list[str]]]:
    """(1-based line number, 31 stripped fields) of every kept data line."""
    out = []
    for i, line in enumerate(lines_of(content)):
        if i == 0 or line == "":
            continue
        tokens = [t.strip(WS) for t in line.split(",")]
        if len(tokens) >= 31:
            out.append((i + 1, tokens[:31]))
    return out


def usage_sort_key(item):
    label, u = item
    if u is None:
        return (2, 0.0, label)
    if math.isnan(u):
        return (0, 0.0, label)
    return (1, -u, label)


def figures(rows: list[dict], k: int = 10) -> list[tuple]:
    """(section, rank, label, n_rows, usage) of the survey analysis over ``rows``."""
    out = [("total", 1, None, len(rows), None)]
    for r, g in enumerate(GENDERS, 1):
        out.append(("gender", r, g, sum(1 for x in rows if strip(x["Gender"]) == g), None))
    for section, col in (("state", "LocationDesc"), ("age", "Age")):
        sums: dict[str, list[float]] = {}
        for x in rows:
            v, w = parse(x["Data_Value"]), parse(x["Sample_Size"])
            if v is None or w is None:
                continue
            s = sums.setdefault(key(x[col]), [0.0, 0.0])
            s[0] += v / 100 * w
            s[1] += w
        means = [(lab, None if s[1] == 0 else s[0] / s[1]) for lab, s in sums.items()]
        for r, (lab, u) in enumerate(sorted(means, key=usage_sort_key)[:k], 1):
            out.append((section, r, lab, None, u))
    return out


def percent(u: float) -> str:
    if math.isnan(u):
        return "NaN"
    if math.isinf(u):
        return "Infinity" if u > 0 else "-Infinity"
    return str(Decimal(repr(u * 100)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def report(figs: list[tuple]) -> list[str]:
    n = {f[2]: f[3] for f in figs if f[0] == "gender"}
    total = [f[3] for f in figs if f[0] == "total"][0]

    def ranked(section):
        items = sorted((f for f in figs if f[0] == section), key=lambda f: f[1])
        if not items:
            return ["- "]
        return [f"- {f[2]}: n/a" if f[4] is None else f"- {f[2]}: {percent(f[4])}%" for f in items]

    return (
        [f"Number of rows in data set: {total}"]
        + [f"- {g} gender count: {n.get(g, 0)}" for g in GENDERS]
        + ["    ", "Top 10 States by Average Percentage of Usage"]
        + ranked("state")
        + ["", "Overview of Percentage Usage by Age:"]
        + ranked("age")
    )


def quoted_fields(line: str) -> list[str]:
    return next(csv.reader([line]), [""])
