"""Approximate and sampled statistics stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

import brute
from table_paths import data
from strata.plans import estimates
from strata.schema import ESTIMATE_KEY


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, spark):
    folder = data(request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/estimate_rows.parquet").collect()]
    return folder, rows


def test_approx_median_rank_error(spark, table):
    folder, rows = table
    values: dict = {}
    for r in rows:
        v, w = brute.parse(r["Data_Value"]), brute.parse(r["Sample_Size"])
        if v is not None and w is not None and not math.isnan(v):
            values.setdefault(brute.key(r["LocationDesc"]), []).append(v)
    got = {r.LocationDesc: (r.approx_median, r.n_values) for r in estimates.approx_median_value_by_state(spark, folder).collect()}
    assert set(got) == set(values)
    for loc, vs in values.items():
        vs.sort()
        m, n = got[loc]
        assert n == len(vs) and m in vs
        lo, hi = vs.index(m) + 1, len(vs) - vs[::-1].index(m)
        assert lo - 0.01 * n - 1 <= n / 2 <= hi + 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, table):
    folder, rows = table
    per_year: dict = {}
    for r in rows:
        per_year.setdefault(r["YEAR"], set()).add(tuple(r[k] for k in ESTIMATE_KEY))
    total = set().union(*per_year.values())
    got = {(r.YEAR, r.is_total): r.approx_keys for r in estimates.approx_distinct_estimates(spark, folder).collect()}
    assert abs(got[(None, True)] - len(total)) <= 0.05 * len(total)
    for y, keys in per_year.items():
        assert abs(got[(y, False)] - len(keys)) <= 0.05 * len(keys)


def test_heavy_locations(spark, table):
    folder, rows = table
    counts: dict = {}
    for r in rows:
        counts[brute.key(r["LocationDesc"])] = counts.get(brute.key(r["LocationDesc"]), 0) + 1
    n = len(rows)
    got = {r.LocationDesc: r.approx_rows for r in estimates.approx_heavy_locations(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.05 * n} <= set(got)
    assert all(counts[k] >= 0.04 * n and abs(c - counts[k]) <= 0.01 * n for k, c in got.items())


def test_sample_is_reproducible_and_within_bounds(spark, table):
    folder, rows = table
    a = estimates.stratified_sample_estimates(spark, folder, 0.01, 5)
    b = estimates.stratified_sample_estimates(spark, folder, 0.01, 5)
    ra, rb = sorted(map(tuple, a.collect()), key=repr), sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb
    counts: dict = {}
    for r in rows:
        counts[brute.key(r["LocationDesc"])] = counts.get(brute.key(r["LocationDesc"]), 0) + 1
    kept: dict = {}
    for r in ra:
        kept[brute.key(r[2])] = kept.get(brute.key(r[2]), 0) + 1
    for loc, c in counts.items():
        assert abs(kept.get(loc, 0) - 0.01 * c) <= 4 * math.sqrt(c * 0.01 * 0.99) + 1


def test_outliers_match_statement(spark, table):
    folder, rows = table
    units = {}
    for r in rows:
        v, w = brute.parse(r["Data_Value"]), brute.parse(r["Sample_Size"])
        if v is not None and w is not None and math.isfinite(v):
            units[(r["batch_id"], r["line_no"])] = (brute.key(r["SubMeasureID"]), brute.key(r["YEAR"]), v)
    groups: dict = {}
    for (sm, y, v) in units.values():
        groups.setdefault((sm, y), []).append(v)
    want = set()
    for k, (sm, y, v) in units.items():
        vs = groups[(sm, y)]
        m = sum(vs) / len(vs)
        s = math.sqrt(sum((x - m) ** 2 for x in vs) / len(vs))
        if s > 0 and abs(v - m) / s > 3:
            want.add(k)
    got = {(r.batch_id, r.line_no) for r in estimates.outlier_estimates_zscore(spark, folder).collect()}
    assert got == want


def test_bootstrap_ranks(spark):
    folder = data("sf0.001")
    got = estimates.usage_rank_bootstrap(spark, folder).collect()
    full = {r.LocationDesc: r.rank for r in estimates.weighted_usage_by_state(spark, folder).collect()}
    assert {r.LocationDesc: r.full_rank for r in got} == full
    for r in got:
        assert 0.0 <= r.share_same_rank <= 1.0 and r.rank_p05 <= r.rank_p95
