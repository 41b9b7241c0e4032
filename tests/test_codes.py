"""Code-book checks compared with a row-by-row statement."""

from __future__ import annotations

import re
import unicodedata

import pytest

import brute
from compare import same_rows
from table_paths import data
from strata.plans import estimates
from strata.schema import STRATA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def books(request, spark):
    folder = data(request.param)

    def rd(t):
        return [r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()]

    return folder, rd("estimate_rows"), rd("location_codes"), rd("measure_codes"), rd("stratum_codes")


def _fold(s):
    return re.sub(r"\s+", " ", brute.strip(s)).lower()


def test_label_variants_and_normalized_counts(spark, books):
    folder, rows, _, _, strata_codes = books
    want = []
    for dim, _ in STRATA:
        labels = [s["label"] for s in strata_codes if s["category"] == dim]
        counts: dict = {}
        for r in rows:
            if r[dim] is not None and r[dim] not in labels:
                counts[r[dim]] = counts.get(r[dim], 0) + 1
        for stored, n in counts.items():
            canon = [lab for lab in labels if _fold(lab) == _fold(stored)]
            want.append((dim, stored, canon[0] if canon else None, n))
    ok, msg = same_rows([tuple(r) for r in estimates.label_variant_audit(spark, folder).collect()], want)
    assert ok, msg
    genders = [s["label"] for s in strata_codes if s["category"] == "Gender"]
    counts = {g: 0 for g in genders + ["unmatched"]}
    for r in rows:
        hit = [g for g in genders if r["Gender"] is not None and _fold(g) == _fold(r["Gender"])]
        counts[hit[0] if hit else "unmatched"] += 1
    ok, msg = same_rows([tuple(r) for r in estimates.count_by_gender_normalized(spark, folder).collect()], list(counts.items()))
    assert ok, msg


def test_location_reconciliation(spark, books):
    folder, rows, locations, _, _ = books

    def fold(s):
        return unicodedata.normalize("NFC", s).strip(brute.WS).casefold()

    book = {fold(x["LocationDesc"]): x for x in locations}
    agg: dict = {}
    for r in rows:
        s = r["LocationDesc"]
        if s is None:
            continue
        hit = book.get(fold(s))
        a = agg.setdefault(s, [hit["LocationAbbr"] if hit else None, hit["LocationDesc"] if hit else None, 0, 0])
        a[2] += 1
        if hit and brute.strip(r["LocationAbbr"]) != hit["LocationAbbr"]:
            a[3] += 1
    want = [(s, a, c, s == c, n, m) for s, (a, c, n, m) in agg.items()]
    ok, msg = same_rows([tuple(r) for r in estimates.location_reconciliation(spark, folder).collect()], want)
    assert ok, msg


def test_validate_codes(spark, books):
    folder, rows, locations, measures, strata_codes = books
    locs = {x["LocationAbbr"] for x in locations}
    meas = {x["SubMeasureID"]: x["MeasureId"] for x in measures}
    cats = {x["StratificationID"]: x["category"] for x in strata_codes}
    want = {}
    for r in rows:
        reasons = []
        if brute.strip(r["LocationAbbr"]) not in locs:
            reasons.append("LocationAbbr")
        sub = brute.strip(r["SubMeasureID"])
        if sub not in meas:
            reasons.append("SubMeasureID")
        if sub not in meas or meas[sub] != brute.strip(r["MeasureId"]):
            reasons.append("MeasureId")
        for dim, col in STRATA:
            if cats.get(brute.strip(r[col])) != dim:
                reasons.append(col)
        if reasons:
            want[(r["batch_id"], r["line_no"])] = reasons
    got = [tuple(r) for r in estimates.validate_codes_quarantine(spark, folder).collect()]
    ok, msg = same_rows(got, [(b, n, rs) for (b, n), rs in want.items()])
    assert ok, msg


def test_parse_geolocation(spark, books):
    folder, rows, locations, _, _ = books
    pat = re.compile(r"\(\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*\)")
    book = {x["LocationAbbr"]: (x["latitude"], x["longitude"]) for x in locations}
    counts: dict = {}
    for r in rows:
        g = brute.strip(r["GeoLocation"])
        m = pat.fullmatch(g) if g is not None else None
        if m:
            k = (brute.strip(r["LocationAbbr"]), float(m.group(1)), float(m.group(2)))
            counts[k] = counts.get(k, 0) + 1
    want = []
    for (a, lat, lon), n in counts.items():
        b = book.get(a)
        inb = b is not None and None not in b and abs(b[0] - lat) <= 1e-6 and abs(b[1] - lon) <= 1e-6
        want.append((a, lat, lon, n, inb))
    ok, msg = same_rows([tuple(r) for r in estimates.parse_geolocation(spark, folder).collect()], want)
    assert ok, msg


def test_column_profile(spark, books):
    folder, rows, _, _, _ = books
    dictionary = spark.read.parquet(f"{folder}/column_dictionary.parquet").collect()
    want = []
    for d in dictionary:
        vals = [r[d.column_name] for r in rows]
        nn = [v for v in vals if v is not None]
        want.append((d.position, d.column_name, len(vals) - len(nn), sum(1 for v in nn if brute.strip(v) == ""),
                     len(set(nn)), max((len(v) for v in nn), default=0)))
    ok, msg = same_rows([tuple(r) for r in estimates.column_profile(spark, folder).collect()], want)
    assert ok, msg
