"""Jobs that store tables write complete, re-readable outputs."""

from __future__ import annotations

from pathlib import Path

from table_paths import data
from strata.schema import ESTIMATE_COLUMNS
from strata.plans import estimates, uploads


def test_clean_table_by_year_and_quarantine(spark, tmp_path):
    folder, out = data("odd"), str(tmp_path / "clean")
    estimates.write_clean_estimates(spark, folder, out)
    clean = spark.read.parquet(f"{out}/clean")
    rejected = spark.read.parquet(f"{out}/rejected")
    total = spark.read.parquet(f"{folder}/estimate_rows.parquet").count()
    assert clean.count() + rejected.count() == total
    assert set(clean.columns) == {*ESTIMATE_COLUMNS, "year_folder"}
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"value", "size", "both"}
    assert any(p.name.startswith("year_folder=") for p in Path(out, "clean").iterdir())


def test_history_and_code_check_tables(spark, tmp_path):
    folder = data("sf0.001")
    estimates.write_revision_history(spark, folder, str(tmp_path / "history"))
    assert spark.read.parquet(str(tmp_path / "history")).count() == estimates.dedupe_delivered_lines(spark, folder).count()
    estimates.write_code_checks(spark, folder, str(tmp_path / "codes"))
    passed = spark.read.parquet(str(tmp_path / "codes/passed")).count()
    quarantined = spark.read.parquet(str(tmp_path / "codes/quarantine")).count()
    assert passed + quarantined == spark.read.parquet(f"{folder}/estimate_rows.parquet").count()


def test_ingested_upload_tables(spark, tmp_path):
    folder, out = data("sf0.001"), str(tmp_path / "ingest")
    uploads.write_ingested_uploads(spark, folder, out)
    status = spark.read.parquet(f"{out}/status")
    rows = spark.read.parquet(f"{out}/rows").count()
    rejects = spark.read.parquet(f"{out}/rejects").count()
    agg = status.agg({"n_rows": "sum", "n_short": "sum"}).first()
    assert rows == agg["sum(n_rows)"] - agg["sum(n_short)"] and rejects == agg["sum(n_short)"]
