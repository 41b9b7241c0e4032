"""Current estimates by batch upsert: idempotent and independent of batch order."""

from __future__ import annotations

import pytest
from compare import same_rows
from strata.operators import revisions
from strata.plans import estimates
from strata.schema import ESTIMATE_KEY
from strata.sources import snapshots
from table_paths import data


def _chunks(est, n: int = 4) -> list[list[int]]:
    """Load batches in load order, grouped into ``n`` consecutive chunks."""
    ids = sorted(r.batch_id for r in est.select("batch_id").distinct().collect())
    size = -(-len(ids) // n)
    return [ids[i:i + size] for i in range(0, len(ids), size)]


def _rows(df):
    return [tuple(r) for r in df.select(*sorted(df.columns)).collect()]


def test_history_versions_are_consecutive(spark):
    est = spark.read.parquet(data("odd") + "/estimate_rows.parquet")
    hist = revisions.revision_history(est)
    current = hist.where("is_current").groupBy(*ESTIMATE_KEY).count().where("count <> 1").count()
    assert current == 0
    assert hist.where("is_current and valid_to is not null").count() == 0
    n_keys = revisions.latest_versions(est).count()
    assert hist.where("version = 1").count() == n_keys


def test_as_of_only_sees_earlier_loads(spark):
    from datetime import datetime, timezone

    est = spark.read.parquet(data("sf0.001") + "/estimate_rows.parquet")
    cut = datetime(2018, 1, 1, tzinfo=timezone.utc)
    got = revisions.current_estimates_as_of(est, cut)
    assert got.where(got.loaded_at > cut).count() == 0
    want = revisions.latest_versions(est.where(est.loaded_at <= cut))
    ok, msg = same_rows(_rows(got), _rows(want))
    assert ok, msg


@pytest.mark.parametrize("newest_first", [False, True])
def test_stored_table_upserts_are_idempotent(spark, tmp_path, newest_first):
    est = spark.read.parquet(data("sf0.001") + "/estimate_rows.parquet")
    target = str(tmp_path / "current")
    chunks = _chunks(est)[:: -1 if newest_first else 1]
    for ids in chunks + chunks[:1]:  # one chunk comes again
        estimates.merge_batch_into_table(spark, est.where(est.batch_id.isin(ids)), target)
    got = revisions.read_current(spark, target)
    ok, msg = same_rows(_rows(got), _rows(revisions.latest_versions(est)))
    assert ok, msg


def test_one_late_load_does_not_widen_the_lookup(spark, tmp_path):
    lines = lambda *ids: spark.createDataFrame([(i, 1) for i in ids], "batch_id bigint, line_no bigint")
    snapshots.write_version(lines(*range(1000)), str(tmp_path), 1)
    seen = revisions.applied_lines(spark, str(tmp_path), lines(3, 990, 991), 2)
    assert sorted(r.batch_id for r in seen.collect()) == [3, 990, 991]
    assert revisions.applied_lines(spark, str(tmp_path), lines(), 2).count() == 0
