"""Clusters are a k-means fixed point; imputation beats the per-item mean."""

from __future__ import annotations

import math

from table_paths import data
from strata.operators import models
from strata.plans import estimates


def test_clusters_are_a_fixed_point(spark):
    folder = data("sf0.01")
    items = [r.SubMeasureID for r in spark.read.parquet(f"{folder}/measure_codes.parquet").orderBy("DisplayOrder").collect()]
    profiles = {r.LocationDesc: r.profile for r in models.usage_profiles(spark.read.parquet(f"{folder}/estimate_rows.parquet"), items).collect()}
    got = {r.LocationDesc: (r.cluster, r.distance) for r in estimates.cluster_locations_by_profile(spark, folder).collect()}
    assert set(got) == set(profiles)
    members: dict = {}
    for loc, (c, _) in got.items():
        members.setdefault(c, []).append(profiles[loc])
    centres = {c: [sum(col) / len(col) for col in zip(*ps)] for c, ps in members.items()}
    assert len(centres) == 5

    def dist(p, q):
        return math.sqrt(sum((a - b) ** 2 for a, b in zip(p, q)))

    for loc, (c, d) in got.items():
        own = dist(profiles[loc], centres[c])
        assert abs(own - d) <= 1e-9
        assert all(own <= dist(profiles[loc], q) + 1e-9 for q in centres.values())


def test_imputation_beats_item_means(spark):
    for name in ("sf0.001", "sf0.01"):
        q = estimates.imputation_quality(spark, data(name)).first()
        assert q.n_held_out > 0 and q.mae_model <= 0.9 * q.mae_baseline
    got = estimates.impute_withheld_values(spark, data("sf0.01"))
    assert got.where("predicted < 0 or predicted > 100 or predicted is null").count() == 0
    est = spark.read.parquet(data("sf0.01") + "/estimate_rows.parquet")
    from strata.functions.text import parse_double

    nulls = est.where(parse_double("Data_Value").isNull()).select("batch_id", "line_no").distinct().count()
    assert got.count() == nulls
