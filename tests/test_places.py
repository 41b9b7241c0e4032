"""Rows of stored tables picked by their keys: the right ones, and without shuffling whole rows."""

from __future__ import annotations

import pytest
from compare import same_rows
from strata.operators import cleaning, linkage, places, revisions
from strata.plans import estimates


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Two files with copies within and between them, and keys that are null."""
    path = str(tmp_path_factory.mktemp("places") / "t")
    rows = spark.range(0, 70_000, 1, 1).selectExpr("if(id % 7 = 0, null, id div 2) as k", "concat('text ', if(id % 7 = 0, null, id div 2)) as t")
    for part in (rows, rows.where("k > 30000 or k is null")):
        part.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _aggregated(df) -> str:
    """The lines of the plan that group or drop copies, which shuffle their columns."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Aggregate" in line)


def test_one_row_of_each_key(stored):
    got = places.drop_copies(stored, ["k"])
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in stored.distinct().collect()])
    assert ok, msg
    assert places.drop_copies(stored.where("false"), ["k"]).count() == 0
    unstored = stored.union(stored)
    assert places.drop_copies(unstored, ["k"]).count() == got.count()


def test_delivered_lines_are_deduplicated_by_their_keys_alone(spark, small):
    lines = spark.read.parquet(f"{small}/estimate_rows.parquet")
    got = cleaning.dedupe_delivered_lines(lines)
    assert "line_no" in _aggregated(got) and "Education" not in _aggregated(got)


def test_newest_versions_equal_the_latest(spark, odd):
    lines = spark.read.parquet(f"{odd}/estimate_rows.parquet")
    got = revisions.newest_versions(lines)
    want = revisions.latest_versions(lines).select(*got.columns)
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, msg
    assert "Education" not in _aggregated(got)


def test_candidate_pairs_are_stored_as_keys(spark, small):
    lines = spark.read.parquet(f"{small}/estimate_rows.parquet")
    pairs = linkage.candidate_pairs(lines, lines, ["batch_id", "line_no"])
    assert {f.dataType.typeName() for c in ("line", "stored") for f in pairs.schema[c].dataType} == {"long"}


def test_round_trip_export_is_compressed(spark, small, tmp_path):
    estimates.export_csv_round_trip(spark, small, str(tmp_path / "csv"))
    assert list((tmp_path / "csv").glob("year_folder=*/*.csv.gz")) and not list((tmp_path / "csv").glob("year_folder=*/*.csv"))
