"""Smoothed estimates, level shifts and point-in-time joins against plain-Python statements."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta
from itertools import combinations

import brute
import pytest
from compare import same_rows
from strata.operators import asof
from strata.plans import estimates, uploads
from strata.schema import ESTIMATE_KEY, SURVEY_COLUMNS
from table_paths import data


def _measured(spark, folder: str) -> dict[tuple, tuple[float, float]]:
    """Value and standard error of the newest version of every estimate, if both count."""
    newest: dict[tuple, tuple] = {}
    for r in spark.read.parquet(f"{folder}/estimate_rows.parquet").collect():
        key, order = tuple(r[c] for c in ESTIMATE_KEY), (r.loaded_at, r.batch_id, r.line_no)
        if key not in newest or order > newest[key][0]:
            newest[key] = (order, brute.parse(r.Data_Value), brute.parse(r.Data_Value_Std_Err))
    return {k: (v, se) for k, (_, v, se) in newest.items() if v is not None and se is not None and math.isfinite(v) and math.isfinite(se) and se > 0}


def _variance(points: list[tuple[float, float]]) -> float:
    """By halving an interval, unlike the job."""

    def squares(a: float) -> float:
        weights = [1 / (a + se * se) for _, se in points]
        mean = sum(w * v for w, (v, _) in zip(weights, points)) / sum(weights)
        return sum(w * (v - mean) ** 2 for w, (v, _) in zip(weights, points))

    low, high = 0.0, 1e5
    if squares(0.0) <= len(points) - 1:
        return 0.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if squares(middle) > len(points) - 1 else (low, middle)
    return low


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_small_area_usage(spark, name):
    groups: dict[tuple, list] = {}
    for key, (v, se) in _measured(spark, data(name)).items():
        if 0 <= v <= 100:
            groups.setdefault((key[0], *key[2:]), []).append((key, v, se))
    want = []
    for members in groups.values():
        a = _variance([(v, se) for _, v, se in members])
        weights = [1 / (a + se * se) for *_, se in members]
        mean = sum(w * v for w, (_, v, _) in zip(weights, members)) / sum(weights)
        want += [(*key, v, (a * v + se * se * mean) / (a + se * se), mean, len(members)) for key, v, se in members]
    ok, msg = same_rows([tuple(r) for r in estimates.small_area_usage(spark, data(name)).collect()], want)
    assert ok, msg


def test_smoothed_values_are_closer_to_the_truth(spark):
    """Invented percentages of 40 places, published with noise."""
    rng = random.Random(3)
    truth = {(f"P{i}", y): rng.gauss(20, 2) for i in range(40) for y in range(2011, 2021)}
    at = datetime(2022, 1, 1)
    rows = []
    for i, ((place, year), value) in enumerate(truth.items()):
        error = rng.choice([1.0, 3.0, 6.0])
        rows.append((1, i, at, str(year), place, "s", "t", "", "", "", "", repr(value + rng.gauss(0, error)), repr(error)))
    from strata.operators.smoothing import small_area_usage

    names = ["batch_id", "line_no", "loaded_at", *ESTIMATE_KEY, "Data_Value", "Data_Value_Std_Err"]
    got = small_area_usage(spark.createDataFrame(rows, names)).collect()
    missed = lambda column: sum((r[column] - truth[r.LocationAbbr, int(r.YEAR)]) ** 2 for r in got)
    assert len(got) == 400 and missed("smoothed") < 0.5 * missed("value")


def _level(run: list[tuple]) -> float:
    return sum(v / se**2 for _, v, se in run) / sum(1 / se**2 for *_, se in run)


def _shifts(points: list[tuple], penalty: float) -> list[tuple]:
    """Tries every way to cut the series."""
    ways = []
    for count in range(len(points)):
        for cuts in combinations(range(1, len(points)), count):
            edges = (0, *cuts, len(points))
            runs = [points[a:b] for a, b in zip(edges, edges[1:])]
            ways.append((sum((v - _level(r)) ** 2 / se**2 for r in runs for _, v, se in r) + penalty * len(runs), len(runs), cuts, runs))
    least = min(w[0] for w in ways)
    runs = min((w for w in ways if w[0] <= least + 1e-9), key=lambda w: w[1:3])[3]
    return [(new[0][0], _level(old), _level(new), len(new)) for old, new in zip(runs, runs[1:])]


@pytest.mark.parametrize("penalty", [10.0, 2.0])
def test_usage_change_points(spark, small, penalty):
    series: dict[tuple, list] = {}
    for key, (v, se) in _measured(spark, small).items():
        if re.fullmatch("[0-9]{4}", key[0] or ""):
            series.setdefault(key[1:], []).append((key[0], v, se))
    want = [(year, *key, *rest) for key, points in series.items() for year, *rest in _shifts(sorted(points), penalty)]
    got = [tuple(r) for r in estimates.usage_change_points(spark, small, penalty).collect()]
    assert penalty > 2 or got
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_change_points_of_made_up_series(spark):
    """A clear shift, two equal ways to cut, a long noisy series and one without a shift."""
    from strata.operators.smoothing import usage_change_points

    rng = random.Random(5)
    series = {
        "shift": [10, 10.2, 9.9, 20, 20.1, 19.8],
        "tie": [0, 5, 10],
        "noisy": [rng.choice([10, 14, 30]) + rng.random() for _ in range(13)],
        "flat": [7.0] * 6,
        "single": [1.0],
    }
    at = datetime(2022, 1, 1)
    rows = [(1, 100 * k + i, at, str(2001 + i), name, "s", "t", "", "", None, "", repr(float(v)), "1.0") for k, (name, vs) in enumerate(series.items()) for i, v in enumerate(vs)]
    names = ["batch_id", "line_no", "loaded_at", *ESTIMATE_KEY, "Data_Value", "Data_Value_Std_Err"]
    schema = ", ".join(f"{n} {'timestamp' if n == 'loaded_at' else 'bigint' if n in ('batch_id', 'line_no') else 'string'}" for n in names)
    got = usage_change_points(spark.createDataFrame(rows, schema)).collect()
    for name, values in series.items():
        want = _shifts([(str(2001 + i), float(v), 1.0) for i, v in enumerate(values)], 10.0)
        found = sorted((r.YEAR, r.old_level, r.new_level, r.n_years) for r in got if r.LocationAbbr == name)
        ok, msg = same_rows(found, want)
        assert ok, (name, msg)
    assert any(r.LocationAbbr == "tie" for r in got)


def _valid_at(versions: dict[tuple, list], key: tuple, at) -> tuple | None:
    return max((v for v in versions.get(key, []) if v[0] <= at), default=None, key=lambda v: v[:3])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_uploads_against_estimates_as_of(spark, name):
    versions: dict[tuple, list] = {}
    for r in spark.read.parquet(f"{data(name)}/estimate_rows.parquet").collect():
        versions.setdefault(tuple(brute.key(r[c]) for c in ESTIMATE_KEY), []).append((r.loaded_at, r.batch_id, r.line_no, brute.parse(r.Data_Value)))
    want = []
    for u in spark.read.parquet(f"{data(name)}/csv_uploads.parquet").collect():
        for i, line in enumerate(brute.lines_of(u.content)):
            fields = [f.strip(brute.WS) for f in brute.quoted_fields(line)] if i and line else []
            if len(fields) < 31:
                continue
            row = dict(zip(SURVEY_COLUMNS, fields))
            value, found = brute.parse(row["Data_Value"]), _valid_at(versions, tuple(row[c] for c in ESTIMATE_KEY), u.uploaded_at)
            if found is None:
                want.append((u.upload_id, i + 1, "new", None, None, value, None))
            else:
                same = value == found[3] or (value is not None and found[3] is not None and math.isnan(value) and math.isnan(found[3]))
                want.append((u.upload_id, i + 1, "same" if same else "different", found[1], found[2], value, found[3]))
    got = [tuple(r) for r in uploads.uploads_against_estimates_as_of(spark, data(name)).collect()]
    assert {"new", "different"} <= {r[2] for r in got}
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_versions_of_one_key_spread_over_tasks(spark):
    """Invented versions: one key holds most of them, and one event long after its key's last version."""
    start = datetime(2020, 1, 1)
    versions = [("hot", start + timedelta(minutes=i), i) for i in range(3000)] + [(None, start, -1), ("old", start, -2)]
    events = [("hot", start + timedelta(seconds=37 * i), i) for i in range(-5, 5500, 7)] + [(None, start, -1), ("old", start + timedelta(days=900), -2), ("unknown", start, -3)]
    left = spark.createDataFrame(events, "k string, at timestamp, event int")
    right = spark.createDataFrame(versions, "k string, loaded timestamp, n int")
    got = asof.join_as_of(left, right, ["k"], "at", ["loaded", "n"], tasks=9)
    found = {r.event: r.version and r.version.n for r in got.collect()}
    want = {e: max((n for k2, t2, n in versions if k2 == k and t2 <= at), default=None) for k, at, e in events}
    assert found == want
    assert asof.join_as_of(left, right.where("false"), ["k"], "at", ["loaded", "n"]).where("version is not null").count() == 0
    assert asof.join_as_of(left.where("false"), right, ["k"], "at", ["loaded", "n"]).count() == 0
