"""Jobs over the table of uploaded CSV files (``csv_uploads``) and over folders of
stored survey CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import parse_double, text_key
from strata.operators import asof, codes, linkage, revisions
from strata.plans import analysis, report
from strata.schema import ESTIMATE_KEY, VERSION_ORDER
from strata.sources import dialects, files, payloads, tables, workspace


def column_descriptions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Column name to description, from the 31-row column dictionary."""
    rows = tables.column_dictionary(spark, folder).select("column_name", "description").collect()
    return {r["column_name"]: r["description"] for r in rows}


def expected_header(spark: SparkSession, folder: str) -> list[str]:
    """The survey column names in position order, from the 31-row column dictionary."""
    rows = tables.column_dictionary(spark, folder).select("position", "column_name").orderBy("position").collect()
    return [r["column_name"] for r in rows]


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return tables.csv_uploads(spark, folder)


def scan_csv_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.payload_lines(_uploads(spark, folder))


def drop_header(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.drop_header(scan_csv_payloads(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.split_fields(payloads.data_lines(scan_csv_payloads(spark, folder)))


def parse_upload_lines(spark: SparkSession, folder: str) -> payloads.Parsed:
    """Survey rows bound by position with column descriptions, plus short lines."""
    tokenized = split_fields(spark, folder)
    return payloads.bind_survey_columns(tokenized, column_descriptions(spark, folder))


def apply_survey_schema(spark: SparkSession, folder: str) -> DataFrame:
    return parse_upload_lines(spark, folder).rows


def input_status(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.input_status(_uploads(spark, folder))


def header_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.header_schema_check(_uploads(spark, folder), expected_header(spark, folder))


def row_width_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.row_width_histogram(_uploads(spark, folder))


def dialect_disagreement_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dialects.dialect_disagreement(_uploads(spark, folder))


def ingest_uploads(spark: SparkSession, folder: str) -> payloads.Parsed:
    """Raw estimate rows with upload lineage, and the quarantine of short lines."""
    return payloads.parse_payloads(_uploads(spark, folder), column_descriptions(spark, folder))


def ingest_uploads_to_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_uploads(spark, folder).rows.withColumn("line_no", F.col("line_no").cast("int"))


def write_ingested_uploads(spark: SparkSession, folder: str, out: str) -> None:
    """Store the parsed rows, the short-line quarantine and the per-upload status as
    Parquet tables ``rows``, ``rejects`` and ``status`` under ``out``."""
    parsed = ingest_uploads(spark, folder)
    parsed.rows.write.mode("overwrite").parquet(f"{out}/rows")
    parsed.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    input_status(spark, folder).write.mode("overwrite").parquet(f"{out}/status")


def checked_upload_lines(spark: SparkSession, folder: str, dialect: str = "quoted") -> codes.Checked:
    """Uploaded survey lines whose codes are all known, and the quarantine: ``upload_id``,
    ``line_no`` and ``reasons`` of the others (failing code columns, or ``short line``)."""
    ups = _uploads(spark, folder)
    parsed = payloads.parse_payloads(ups, dialect=dialect)
    books = (tables.location_codes(spark, folder), tables.measure_codes(spark, folder), tables.stratum_codes(spark, folder))
    checked = codes.validate_codes(parsed.rows, *books)
    short = parsed.rejects.select("upload_id", "line_no", F.array(F.lit("short line")).alias("reasons"))
    passed = checked.passed.join(ups.select("upload_id", "uploaded_at"), "upload_id")
    return codes.Checked(passed, checked.quarantined.select("upload_id", "line_no", "reasons").unionByName(short))


def link_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """The current estimate of the table ``loaded`` that each uploaded line most likely stands for, found without trusting
    its codes. Lines that no estimate fits well enough, or several equally well, are left out."""
    linked = linkage.link_to_estimates(lines, revisions.newest_versions(loaded), ["upload_id", "line_no"])
    return linked.select("upload_id", F.col("line_no").cast("bigint"), "estimate.batch_id", F.col("estimate.line_no").alias("batch_line_no"), "probability")


def linked_upload_lines(spark: SparkSession, folder: str, dialect: str = "quoted") -> DataFrame:
    """The estimates that uploaded lines with unknown codes stand for, to repair them before they are merged."""
    rows = payloads.parse_payloads(_uploads(spark, folder), dialect=dialect).rows
    books = (tables.location_codes(spark, folder), tables.measure_codes(spark, folder), tables.stratum_codes(spark, folder))
    return link_lines(codes.validate_codes(rows, *books).quarantined, tables.estimate_rows(spark, folder))


def write_merged_uploads(spark: SparkSession, folder: str, out: str) -> None:
    """Store the estimate table with the uploads merged in (all survey fields) under
    ``out/estimates`` and the rejected lines with their reasons under ``out/rejected``."""
    checked = checked_upload_lines(spark, folder)
    merged = revisions.merge_uploaded_lines(tables.estimate_rows(spark, folder), checked.passed)
    merged.write.mode("overwrite").parquet(f"{out}/estimates")
    checked.quarantined.write.mode("overwrite").parquet(f"{out}/rejected")


def merge_uploads_into_estimates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the uploaded files into the estimate table: new estimates are added, outdated
    ones replaced, the rest kept. The merged table and the rejected lines are stored."""
    out = out or workspace.new_dir(spark, "merged_uploads")
    write_merged_uploads(spark, folder, out)
    merged = spark.read.parquet(f"{out}/estimates")
    return merged.select(*ESTIMATE_KEY, "outcome", "changed_at", "source_id", "line_no", "Data_Value", "Sample_Size")


def uploads_against_estimates_as_of(spark: SparkSession, folder: str, dialect: str = "quoted") -> DataFrame:
    """Each uploaded estimate beside the published one that was valid when its file arrived.

    ``outcome`` is ``new`` if nothing was published for the key by then, else ``same`` or ``different``.
    """
    ups = _uploads(spark, folder)
    key = [text_key(c).alias(c) for c in ESTIMATE_KEY]
    lines = payloads.parse_payloads(ups, dialect=dialect).rows.join(ups.select("upload_id", "uploaded_at"), "upload_id")
    lines = lines.select("upload_id", F.col("line_no").cast("bigint"), "uploaded_at", *key, parse_double("Data_Value").alias("uploaded_value"))
    published = tables.estimate_rows(spark, folder).select(*VERSION_ORDER, *key, parse_double("Data_Value").alias("published_value"))
    beside = asof.join_as_of(lines, published, ESTIMATE_KEY, "uploaded_at", VERSION_ORDER)
    same = F.equal_null("uploaded_value", F.col("version.published_value"))  # NaN equals NaN
    outcome = F.when(F.col("version").isNull(), "new").when(same, "same").otherwise("different")
    return beside.select(
        "upload_id", "line_no", outcome.alias("outcome"), "version.batch_id", F.col("version.line_no").alias("batch_line_no"), "uploaded_value", "version.published_value"
    )


def upload_figures(spark: SparkSession, folder: str, k: int = 10, dialect: str = "plain") -> DataFrame:
    """Per-upload figures plus a ``lines`` row (all lines) per upload, from one pass over
    the payloads; uploads without any line get a zero total from a placeholder row."""
    ups = _uploads(spark, folder)
    rows = payloads.all_lines_as_rows(ups, dialect)
    return analysis.survey_figures(rows, ["upload_id"], k=k, groups=ups.select("upload_id"), kept="_kept")


def analyze_survey_uploads(spark: SparkSession, folder: str, k: int = 10, dialect: str = "plain") -> DataFrame:
    """The survey analysis per upload; uploads without kept lines get a zero total."""
    return upload_figures(spark, folder, k, dialect).where(F.col("section") != "lines")


def analyze_survey_quoted_dialect(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The survey analysis per upload with quote-aware CSV parsing, to compare with the
    plain dialect's figures where quoted commas shift fields."""
    return analyze_survey_uploads(spark, folder, k, "quoted")


def summary_report_per_upload(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The report per upload, or the fixed message for an empty or header-only upload."""
    return report.upload_report_lines(upload_figures(spark, folder, k))


def scan_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """``(upload_id, line)`` for every data line of the CSV files under ``path``,
    the files being named by upload id."""
    lines = files.read_lines(spark, path)
    return lines.select(files.file_upload_id().alias("upload_id"), "line")


def analyze_survey_files(spark: SparkSession, path: str, k: int = 10, dialect: str = "plain") -> DataFrame:
    """The survey analysis over every file under ``path`` together, as one data set."""
    return analysis.survey_figures(files.parse_files(spark, path, dialect=dialect).rows, k=k)
