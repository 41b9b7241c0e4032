"""Results that must not depend on file splits, field lengths, interruptions or missing groups."""

from __future__ import annotations

import csv
import math

import pytest
from pyspark.sql import functions as F

from strata.functions.csv_fields import quoted_split
from strata.operators import models, revisions, stats
from strata.schema import ESTIMATE_KEY, SURVEY_COLUMNS
from strata.sources import snapshots


def test_sample_is_the_same_for_any_split(spark, medium):
    table = f"{medium}/estimate_rows.parquet"
    found = []
    for size in ("128m", "300k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = stats.stratified_sample_estimates(spark.read.parquet(table)).select("batch_id", "line_no").collect()
        found.append(sorted(map(tuple, rows)))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]
    total = spark.read.parquet(table).count()
    assert 0.005 * total < len(found[0]) < 0.015 * total


@pytest.mark.parametrize(
    "line",
    ["", "a", ",", 'a,"b,c",d', '"a""b",c', 'x"y,z"w', '"open, to the end', '"a"tail,b', '"",""', '"' + "x," * 70_000 + '",end'],
)
def test_quoted_fields_of_any_length(spark, line):
    csv.field_size_limit(1_000_000)
    got = spark.range(1).select(quoted_split(F.lit(line)).alias("f")).first().f
    assert got == (next(csv.reader([line]), None) or [""])


def _row(batch: int, value: str, **fields):
    return {**dict.fromkeys(SURVEY_COLUMNS, ""), "YEAR": "2019", "Data_Value": value, "batch_id": batch, "line_no": 1, **fields}


def _estimates(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SURVEY_COLUMNS) + ", batch_id bigint, line_no bigint")
    return df.withColumn("loaded_at", F.timestamp_seconds(F.col("batch_id") * 86400))


@pytest.mark.parametrize("written", [False, True])
def test_merge_after_a_stop_counts_each_line_once(spark, tmp_path, monkeypatch, written):
    """The merge stops before or after its lines are stored, then another load takes the version or the next one."""
    target = str(tmp_path / "table")
    revisions.merge_into_table(spark, _estimates(spark, [_row(1, "5")]), target)
    second = _estimates(spark, [_row(2, "6")])
    with monkeypatch.context() as patched:
        store = snapshots.write_version

        def stop(*args):
            if written:
                store(*args)
            raise OSError("stopped")

        patched.setattr(snapshots, "write_version", stop)
        with pytest.raises(OSError, match="stopped"):
            revisions.merge_into_table(spark, second, target)
    for batch in (_estimates(spark, [_row(3, "4")]), second, second):
        revisions.merge_into_table(spark, batch, target)
    if written:
        revisions.merge_into_table(spark, second, target, version=2)  # the stopped micro-batch is replayed
    rows = revisions.read_current(spark, target).collect()
    assert [(r.Data_Value, r.n_versions) for r in rows] == [("4", 3)]


def test_merge_leaves_stored_files_alone(spark, tmp_path):
    target = str(tmp_path / "table")
    revisions.merge_into_table(spark, _estimates(spark, [_row(1, "5"), _row(2, "7", YEAR="2020"), _row(3, "8", YEAR=None)]), target)
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    before = files()
    revisions.merge_into_table(spark, _estimates(spark, [_row(4, "6", YEAR="2020"), _row(1, "5")]), target)
    assert before.items() < files().items()
    rows = revisions.read_current(spark, target).collect()
    assert sorted((r.YEAR or "", r.Data_Value, r.n_versions) for r in rows) == [("", "8", 1), ("2019", "5", 1), ("2020", "6", 2)]


def test_item_without_training_rows_gets_the_overall_mean(spark):
    rows = [_row(i, "20", SubMeasureID="seen") for i in range(1, 30)] + [_row(99, "", SubMeasureID="new")]
    predicted = models.impute_withheld_values(_estimates(spark, rows)).collect()
    assert [(r.batch_id, r.predicted) for r in predicted] == [(99, 20.0)]


def test_no_complete_profile_gives_no_clusters(spark):
    empty = spark.createDataFrame([], "LocationDesc string, profile array<double>")
    assert models.cluster_locations(empty).columns == ["LocationDesc", "cluster", "distance"]
    assert models.cluster_locations(empty).count() == 0


def test_significant_changes_against_plain_python(spark, odd):
    df = spark.read.parquet(f"{odd}/estimate_rows.parquet")
    latest = {}
    for r in df.collect():
        key = tuple(r[c] for c in ESTIMATE_KEY)
        latest[key] = max(latest.get(key, (0,)), (1, r.loaded_at, r.batch_id, r.line_no, r.Data_Value, r.Data_Value_Std_Err))

    def number(text):
        try:
            return float((text or "").strip()) if "_" not in (text or "") else math.nan
        except ValueError:
            return math.nan

    counted = {}
    for key, row in latest.items():
        v, se, year = number(row[4]), number(row[5]), key[0] or ""
        if math.isfinite(v) and math.isfinite(se) and se > 0 and len(year) == 4 and year.isascii() and year.isdigit():
            counted[key] = (v, se)
    want = {}
    for key, (v, se) in counted.items():
        if before := counted.get((f"{int(key[0]) - 1:04}", *key[1:])):
            z = (v - before[0]) / math.sqrt(se**2 + before[1] ** 2)
            want[key] = (v, before[0], round(z, 9), "up" if z > 1.959964 else "down" if z < -1.959964 else "none")
    got = {tuple(r[c] for c in ESTIMATE_KEY): (r.value, r.prev_value, round(r.z, 9), r.direction) for r in revisions.significant_changes(df).collect()}
    assert got == want
    assert want
