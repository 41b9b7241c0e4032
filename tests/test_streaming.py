"""Streaming jobs stopped and restarted over a landing folder count every line once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from strata.sources import snapshots
from strata.streaming import loads

SCHEMA = "batch_id bigint, line_no bigint, loaded_at timestamp, LocationDesc string, Data_Value string, Sample_Size string, Gender string"


def _rows(day: int, batch: int, lines: list[tuple]):
    at = datetime(2020, 1, day, 12, tzinfo=timezone.utc)
    return [(batch, n, at, loc, v, w, g) for n, loc, v, w, g in lines]


# Made-up loads: batch 2 repeats line 1 of batch 1 and arrives before a late batch 0.
PHASE_1 = _rows(5, 1, [(1, "Ohio", "20", "100", "Male"), (2, "Utah", "10", "300", "Female")])
PHASE_2 = (
    _rows(5, 1, [(1, "Ohio", "20", "100", "Male")])
    + _rows(6, 2, [(1, "Ohio", "40", "100", " Male ")])
    + _rows(1, 0, [(7, "Utah", "x", "5", "Overall")])
)


def _run_two_phases(spark, tmp_path, job):
    landing, target, checkpoint = (str(tmp_path / d) for d in ("landing", "target", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in (PHASE_1, PHASE_2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        job(loads.read_landing(spark, landing, schema, 1), target, checkpoint)
    return target


def test_ingest_keeps_each_line_once(spark, tmp_path):
    target = _run_two_phases(spark, tmp_path, loads.ingest_deduplicated)
    got = sorted((r.batch_id, r.line_no) for r in spark.read.parquet(target).collect())
    assert got == [(0, 7), (1, 1), (1, 2), (2, 1)]


def test_running_usage_counts_distinct_lines(spark, tmp_path):
    target = _run_two_phases(spark, tmp_path, loads.running_usage_by_state)
    got = {r.LocationDesc: (r.usage, r.n_clean) for r in snapshots.read_latest(spark, f"{target}/usage").collect()}
    assert got == {"Ohio": (0.3, 2), "Utah": (0.1, 1)}


def test_daily_gender_counts_include_late_rows_once(spark, tmp_path):
    target = _run_two_phases(spark, tmp_path, loads.gender_counts_by_load_day)
    got = {(str(r.day), r.gender): (r.n_rows, r.n_all) for r in snapshots.read_latest(spark, target).collect()}
    assert got[("2020-01-05", "Male")] == (2, 3) and got[("2020-01-05", "Female")] == (1, 3)
    assert got[("2020-01-06", "Male")] == (1, 1) and got[("2020-01-01", "Overall")] == (1, 1)
    assert got[("2020-01-01", "Male")] == (0, 1)
