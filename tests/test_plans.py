"""Physical plans: one scan for the report, pruned and pushed-down scans, no Python in
the core jobs, bounded top-k."""

from __future__ import annotations

import re

import pytest

from table_paths import data
from strata.operators import ranking, usage
from strata.plans import estimates, uploads
from strata.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data("sf0.01")


def test_analysis_scans_the_table_once(spark, folder):
    plan = _plan(estimates.analyze_survey(spark, folder))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    by_state = usage.weighted_usage_by_key(tables.estimate_rows(spark, folder), "LocationDesc")
    plan = _plan(by_state)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"LocationDesc", "Data_Value", "Sample_Size"}


def test_time_filter_reaches_the_scan(spark, folder):
    plan = _plan(estimates.current_estimates_as_of(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(loaded_at", plan)


@pytest.mark.parametrize("name", ["analyze_survey", "weighted_usage_by_state", "weighted_usage_cube", "merge_estimate_revisions",
                                  "column_profile", "batch_load_audit", "revision_changes", "validate_codes_quarantine"])
def test_core_jobs_stay_in_the_jvm(spark, folder, name):
    plan = _plan(getattr(estimates, name)(spark, folder))
    assert "Python" not in plan


def test_preview_is_a_bounded_top_k(spark, folder):
    plan = _plan(estimates.preview_distinct(spark, folder))
    assert plan.count("TakeOrderedAndProject") == 2


def test_upload_status_needs_no_shuffle_beyond_spreading(spark, folder):
    plan = _plan(uploads.input_status(spark, folder))
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_upload_status_counts_lines_without_cutting_them_out(spark, folder):
    plan = _plan(uploads.input_status(spark, folder))
    assert "split(" not in plan and "lambda" not in plan


def test_code_books_are_broadcast_after_a_size_check(spark, folder):
    plan = _plan(estimates.validate_codes_quarantine(spark, folder))
    assert plan.count("BroadcastHashJoin") >= 6


def test_full_ranking_is_numbered_in_parallel(spark, folder):
    df = spark.range(1000).selectExpr("cast(id as string) as key", "cast(id % 7 as double) as usage").repartition(5)
    ranked = ranking.with_rank(df, "usage", "key")
    rows = sorted((r["rank"], r.usage, r.key) for r in ranked.collect())
    assert [r[0] for r in rows] == list(range(1, 1001))
    want = sorted(((u, k) for _, u, k in rows), key=lambda t: (-t[0], t[1]))
    assert [(u, k) for _, u, k in rows] == want


def test_report_top_k_is_partial_before_the_shuffle(spark, folder):
    plan = _plan(estimates.analyze_survey(spark, folder))
    assert plan.count("WindowGroupLimit") == 2


def test_wide_scans_are_not_repartitioned(spark):
    from strata.functions.partitioning import spread

    wide = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, 1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
