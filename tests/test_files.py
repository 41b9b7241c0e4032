"""A folder of CSV files read as one data set, however the files are split."""

from __future__ import annotations

from pathlib import Path

import pytest

import brute
from compare import same_rows
from table_paths import data
from strata.plans import analysis, uploads
from strata.sources import files, payloads

# Made-up file contents covering the line-end, header and blank-line rules.
CONTENTS = {
    1: b"h1,h2\r\nx,1\r\n\r\ny,2\r\n",
    2: b"",
    3: b"header only",
    4: b"\n",
    5: b"H\ra\rb\r",
    6: b"H\n  \nq,\"a, b\"\xff\n\n",
    7: b"\nfirst line was empty\n",
}


def _write(folder: Path, contents: dict[int, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for k, v in contents.items():
        (folder / f"{k}.csv").write_bytes(v)
    return str(folder)


def _want(contents: dict[int, bytes]) -> list[tuple]:
    return [(k, line) for k, c in contents.items() for i, line in enumerate(brute.lines_of(c)) if i > 0 and line != ""]


@pytest.mark.parametrize("split_bytes", [None, 4, 16])
def test_read_lines_drops_one_header_per_file(spark, tmp_path, split_bytes):
    path = _write(tmp_path / "files", CONTENTS)
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = [tuple(r) for r in uploads.scan_csv_files(spark, path).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    ok, msg = same_rows(got, _want(CONTENTS))
    assert ok, msg


def test_stored_uploads_as_files_match_the_payload_path(spark, tmp_path):
    folder = data("sf0.001")
    rows = spark.read.parquet(f"{folder}/csv_uploads.parquet").select("upload_id", "content").collect()
    contents = {r.upload_id: bytes(r.content) for r in rows}
    path = _write(tmp_path / "uploads", contents)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got_lines = [tuple(r) for r in uploads.scan_csv_files(spark, path).collect()]
        got_figures = [tuple(r) for r in uploads.analyze_survey_files(spark, path).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ok, msg = same_rows(got_lines, _want(contents))
    assert ok, msg
    pooled = payloads.parse_payloads(spark.read.parquet(f"{folder}/csv_uploads.parquet")).rows
    want = [tuple(r) for r in analysis.survey_figures(pooled).collect()]
    ok, msg = same_rows(got_figures, want)
    assert ok, msg


def test_parse_files_rejects_short_lines(spark, tmp_path):
    line = ",".join(str(i) for i in range(31))
    path = _write(tmp_path / "short", {9: ("H\n" + line + "\n1,2,3\n").encode()})
    parsed = files.parse_files(spark, path)
    assert parsed.rows.count() == 1
    rejects = parsed.rejects.collect()
    assert [(r.n_fields, r.line) for r in rejects] == [(3, "1,2,3")]


def test_quoted_dialect_keeps_quoted_commas(spark, tmp_path):
    from survey_text import golden_csv

    text = golden_csv(measure='"a, b"')
    path = _write(tmp_path / "quoted", {1: text.encode()})
    plain = {r.section: r for r in uploads.analyze_survey_files(spark, path).collect() if r.section == "total"}
    quoted = {r.section: r for r in uploads.analyze_survey_files(spark, path, dialect="quoted").collect() if r.section == "total"}
    assert plain["total"].n_rows == 8 and quoted["total"].n_rows == 8
    uploads_df = spark.createDataFrame([(1, bytearray(text.encode()))], "upload_id bigint, content binary")
    q = payloads.parse_payloads(uploads_df, dialect="quoted").rows.collect()
    p = payloads.parse_payloads(uploads_df).rows.collect()
    assert q[0]["MeasureDesc"] == "a, b" and q[0]["Gender"] == "Male"
    assert p[0]["MeasureDesc"] == '"a' and p[0]["Gender"] != "Male"
