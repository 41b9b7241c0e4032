"""Jobs over a survey data folder: each reads the stored tables it needs and returns
the result DataFrame. The DataFrame-in, DataFrame-out operators they compose live in
``strata.operators``; these functions only bind them to the folder's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning, codes, counts, export, models, quality, ranking, revisions, smoothing, stats, trends, usage
from strata.plans import analysis, report
from strata.schema import AGE, ESTIMATE_KEY, LINEAGE_COLUMNS, STATE, USAGE
from strata.sources import tables, workspace

ESTIMATE_VIEW = ["batch_id", "line_no", "loaded_at", "LocationDesc", "Data_Value", "Sample_Size", "Gender", "Age"]
CURRENT_VIEW = ESTIMATE_KEY + ["batch_id", "line_no", "loaded_at", "Data_Value"]
MEASURE_VIEW = ["batch_id", "line_no", "LocationDesc", "Data_Value", "Sample_Size", "Gender", "Age"]


def _estimates(spark: SparkSession, folder: str) -> DataFrame:
    return tables.estimate_rows(spark, folder)


def analyze_survey(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analysis.analyze_survey(_estimates(spark, folder), k=k)


def summary_report(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return report.report_lines(analyze_survey(spark, folder, k))


def summary_report_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    figures = analysis.analyze_survey_per_year(_estimates(spark, folder), k=k)
    return report.report_lines(figures, ["YEAR"])


def _ranked_usage(spark: SparkSession, folder: str, key: str) -> DataFrame:
    by_key = usage.weighted_usage_by_key(_estimates(spark, folder), key)
    ranked = ranking.with_rank(by_key, USAGE, key)
    return ranked.select(F.col("rank").cast("int"), key, USAGE)


def weighted_usage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked_usage(spark, folder, STATE)


def weighted_usage_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked_usage(spark, folder, AGE)


def sort_by_usage(spark: SparkSession, folder: str, key_column: str = STATE) -> DataFrame:
    ranked = _ranked_usage(spark, folder, key_column)
    return ranked.select("rank", F.col(key_column).alias("key"), F.col(USAGE).alias("usage"))


def top_ten_usage(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """First ``k`` locations and age bands by usage: both rankings from one scan."""
    figures = analysis.analyze_survey(_estimates(spark, folder), k=k)
    return figures.where(F.col("section").isin("state", "age")).select("section", "rank", F.col("label").alias("key"), "usage")


def format_usage_lines(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return report.format_usage_lines(top_ten_usage(spark, folder, k))


def count_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_gender(_estimates(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return counts.row_count(_estimates(spark, folder))


def year_gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.year_gender_counts(_estimates(spark, folder))


def count_by_gender_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_gender_normalized(_estimates(spark, folder), tables.stratum_codes(spark, folder))


def filter_gender(spark: SparkSession, folder: str, gender: str = "Male") -> DataFrame:
    return cleaning.filter_gender(_estimates(spark, folder), gender).select(*ESTIMATE_VIEW)


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_measures(_estimates(spark, folder)).select(*MEASURE_VIEW)


def drop_invalid_measures(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_invalid_measures(_estimates(spark, folder)).select(*MEASURE_VIEW)


def project_measures(spark: SparkSession, folder: str, key_column: str = STATE) -> DataFrame:
    return cleaning.project_measures(_estimates(spark, folder), key_column)


def dedupe_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_delivered_lines(_estimates(spark, folder))


def weighted_usage_cube(spark: SparkSession, folder: str) -> DataFrame:
    return usage.weighted_usage_cube(_estimates(spark, folder))


def gender_gap_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return usage.gender_gap_by_state(_estimates(spark, folder))


def weighted_usage_by_stratum(spark: SparkSession, folder: str) -> DataFrame:
    return usage.weighted_usage_by_stratum(_estimates(spark, folder))


def usage_by_region_group(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_by_region_group(_estimates(spark, folder), tables.location_codes(spark, folder))


def weighted_usage_by_measure_and_state(spark: SparkSession, folder: str) -> DataFrame:
    return usage.weighted_usage_by_measure_and_state(_estimates(spark, folder))


def weighted_usage_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weighted_usage_by_state_year(_estimates(spark, folder))


def usage_year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return trends.usage_year_over_year_change(_estimates(spark, folder))


def rolling_three_year_usage(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rolling_three_year_usage(_estimates(spark, folder))


def linear_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return trends.linear_trend_by_state(_estimates(spark, folder))


def rank_states_within_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rank_states_within_year(_estimates(spark, folder))


def top_ten_usage_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_ten_usage_per_year(_estimates(spark, folder))


def usage_pivot_state_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.usage_pivot_state_by_year(_estimates(spark, folder))


def inverse_variance_usage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return trends.inverse_variance_usage_by_state(_estimates(spark, folder))


def exact_median_value_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return stats.exact_median_value_by_state(_estimates(spark, folder))


def approx_median_value_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_median_value_by_state(_estimates(spark, folder))


def value_histogram_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return stats.value_histogram_by_age(_estimates(spark, folder))


def outlier_estimates_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return stats.outlier_estimates_zscore(_estimates(spark, folder))


def approx_distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_estimates(_estimates(spark, folder))


def approx_heavy_locations(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_heavy_locations(_estimates(spark, folder))


def stratified_sample_estimates(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    # Sampled straight from the scan: file splits and their row order are fixed for fixed
    # input, so the same seed keeps the same rows (a repartition would reorder them).
    sample = stats.stratified_sample_estimates(tables.read_table(spark, folder, "estimate_rows"), fraction, seed)
    return sample.select("batch_id", "line_no", "LocationDesc", "Data_Value", "Sample_Size")


def usage_rank_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return stats.usage_rank_bootstrap(_estimates(spark, folder))


def measure_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.measure_parse_audit(_estimates(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_estimates(spark, folder), tables.column_dictionary(spark, folder))


def out_of_range_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_range_values(_estimates(spark, folder))


def interval_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.interval_consistency_check(_estimates(spark, folder))


def footnote_summary_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return quality.footnote_summary_by_location(_estimates(spark, folder))


def batch_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_load_audit(_estimates(spark, folder))


def late_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_batch_report(_estimates(spark, folder))


def label_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    return codes.label_variant_audit(_estimates(spark, folder), tables.stratum_codes(spark, folder))


def location_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return codes.location_reconciliation(_estimates(spark, folder), tables.location_codes(spark, folder))


def _code_books(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.location_codes(spark, folder), tables.measure_codes(spark, folder), tables.stratum_codes(spark, folder)


def validate_codes_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return codes.validate_codes_quarantine(_estimates(spark, folder), *_code_books(spark, folder))


def code_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return codes.code_description_conflicts(_estimates(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return codes.coverage_gaps(_estimates(spark, folder), tables.location_codes(spark, folder), tables.measure_codes(spark, folder))


def parse_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return codes.parse_geolocation(_estimates(spark, folder), tables.location_codes(spark, folder))


def _versions(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """The estimate table narrowed to key, lineage and the named fields, so the shuffles
    of the revision jobs carry only the columns the result needs."""
    return _estimates(spark, folder).select(*ESTIMATE_KEY, *LINEAGE_COLUMNS, "Data_Value", *extra)


def merge_estimate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    current = revisions.latest_versions(_versions(spark, folder, "Sample_Size"))
    return current.select(*CURRENT_VIEW, "Sample_Size", "n_versions")


def current_estimates_as_of(spark: SparkSession, folder: str, as_of=revisions.DEFAULT_AS_OF) -> DataFrame:
    return revisions.current_estimates_as_of(_versions(spark, folder), as_of).select(*CURRENT_VIEW)


def estimate_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    history = revisions.revision_history(_versions(spark, folder))
    return history.select(*ESTIMATE_KEY, "version", "batch_id", "line_no", "Data_Value", "valid_from", "valid_to", "is_current")


def write_revision_history(spark: SparkSession, folder: str, out: str) -> None:
    """Store the full version history (all 34 columns plus validity) under ``out``."""
    revisions.revision_history(_estimates(spark, folder)).write.mode("overwrite").parquet(out)


def write_code_checks(spark: SparkSession, folder: str, out: str) -> None:
    """Store rows passing every code check unchanged under ``out/passed`` and the
    quarantined rows, with their reasons, under ``out/quarantine``."""
    checked = codes.validate_codes(_estimates(spark, folder), *_code_books(spark, folder))
    checked.passed.write.mode("overwrite").parquet(f"{out}/passed")
    checked.quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")


def merge_batch_into_table(spark: SparkSession, batch: DataFrame, target: str, version: int | None = None) -> int:
    """Upsert one batch of estimate rows into the table at ``target``, which ``revisions.read_current`` reads.

    Returns the version written. Applying the same batch again, or batches in any
    order, leaves the same current estimates.
    """
    return revisions.merge_into_table(spark, batch, target, version)


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.revision_changes(_estimates(spark, folder))


def significant_estimate_changes(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.significant_changes(_estimates(spark, folder))


def small_area_usage(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.small_area_usage(_estimates(spark, folder))


def usage_change_points(spark: SparkSession, folder: str, penalty: float = 10.0) -> DataFrame:
    return smoothing.usage_change_points(_estimates(spark, folder), penalty)


def publish_clean_estimates(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaning.split_clean(_estimates(spark, folder)).kept
    return clean.select(*LINEAGE_COLUMNS, "YEAR", "LocationAbbr", STATE, "Data_Value", "Sample_Size",
                        "Gender", "Race", AGE, "Education", "SubMeasureID")


def write_clean_estimates(spark: SparkSession, folder: str, out: str) -> None:
    """Store the clean table (all 34 columns, in a folder per YEAR) under ``out/clean``
    and the rows set aside, with their reason, under ``out/rejected``."""
    split = cleaning.split_clean(_estimates(spark, folder))
    export.by_year(split.kept).write.mode("overwrite").partitionBy("year_folder").parquet(f"{out}/clean")
    split.rejected.write.mode("overwrite").parquet(f"{out}/rejected")


def export_csv_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write deduplicated rows as gzipped CSV by YEAR and read the folder back."""
    out = out or workspace.new_dir(spark, "export_csv")
    export.export_csv(cleaning.dedupe_delivered_lines(_estimates(spark, folder)), out, "gzip")
    back = export.read_exported_csv(spark, out)
    return back.select("batch_id", "line_no", "YEAR", STATE, "MeasureDesc", "Data_Value", "Data_Value_Footnote", "GeoLocation")


def cluster_locations_by_profile(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    items = [r["SubMeasureID"] for r in tables.measure_codes(spark, folder).orderBy("DisplayOrder").select("SubMeasureID").collect()]
    profiles = models.usage_profiles(_estimates(spark, folder), items)
    return models.cluster_locations(profiles, k)


def impute_withheld_values(spark: SparkSession, folder: str) -> DataFrame:
    return models.impute_withheld_values(_estimates(spark, folder))


def imputation_quality(spark: SparkSession, folder: str) -> DataFrame:
    return models.imputation_quality(_estimates(spark, folder))


def distinct_state_measures(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_measures(_estimates(spark, folder), STATE)


def distinct_age_measures(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_measures(_estimates(spark, folder), AGE)


def preview_distinct(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return cleaning.preview_distinct(_estimates(spark, folder), n)
