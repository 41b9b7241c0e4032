"""Upload parsing and per-upload analysis compared with a row-by-row statement."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

import brute
from compare import same_rows
from table_paths import data
from strata.plans import uploads as jobs
from strata.schema import SURVEY_COLUMNS
from strata.sources import payloads

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = data(request.param)
    rows = spark.read.parquet(f"{folder}/csv_uploads.parquet").select("upload_id", "content").collect()
    return folder, [(r.upload_id, bytes(r.content)) for r in rows]


def test_scan_csv_payloads(spark, case):
    folder, ups = case
    want = [(u, i, line) for u, c in ups for i, line in enumerate(brute.lines_of(c))]
    ok, msg = same_rows([tuple(r) for r in jobs.scan_csv_payloads(spark, folder).collect()], want)
    assert ok, msg


def test_drop_header(spark, case):
    folder, ups = case
    want = [(u, i, line) for u, c in ups for i, line in enumerate(brute.lines_of(c)) if i > 0]
    ok, msg = same_rows([tuple(r) for r in jobs.drop_header(spark, folder).collect()], want)
    assert ok, msg


def test_split_fields(spark, case):
    folder, ups = case
    want = []
    for u, c in ups:
        for i, line in enumerate(brute.lines_of(c)):
            if i > 0 and line != "":
                tokens = [t.strip(brute.WS) for t in line.split(",")]
                want.append((u, i, tokens, len(tokens)))
    ok, msg = same_rows([tuple(r) for r in jobs.split_fields(spark, folder).collect()], want)
    assert ok, msg


def test_input_status(spark, case):
    folder, ups = case
    want = [(u, *brute.status(c)) for u, c in ups]
    ok, msg = same_rows([tuple(r) for r in jobs.input_status(spark, folder).collect()], want)
    assert ok, msg


def test_input_status_at_the_edges_of_lines(spark):
    # Made-up files: every order of line breaks, and lines around the 31 fields of the survey.
    parts = [b"", b"\r", b"\n", b"\r\n", b"a", b"," * 29, b"," * 30, b"x,\xff" * 31]
    files = [(i, bytearray(b"".join(p))) for i, p in enumerate(product(parts, repeat=4))]
    got = payloads.input_status(spark.createDataFrame(files, "upload_id bigint, content binary"))
    ok, msg = same_rows([tuple(r) for r in got.collect()], [(i, *brute.status(bytes(c))) for i, c in files])
    assert ok, msg


def test_apply_survey_schema_and_descriptions(spark, case):
    folder, ups = case
    df = jobs.apply_survey_schema(spark, folder)
    assert df.columns == ["upload_id", "pos", *SURVEY_COLUMNS]
    assert df.schema["Data_Value"].metadata["description"]
    want = [(u, n - 1, *fields) for u, c in ups for n, fields in brute.kept_rows(c)]
    ok, msg = same_rows([tuple(r) for r in df.collect()], want)
    assert ok, msg
    short = jobs.parse_upload_lines(spark, folder).rejects.count()
    assert short == sum(brute.status(c)[2] for _, c in ups)


def test_ingest_uploads_to_estimates(spark, case):
    folder, ups = case
    want = [(u, n, *fields) for u, c in ups for n, fields in brute.kept_rows(c)]
    ok, msg = same_rows([tuple(r) for r in jobs.ingest_uploads_to_estimates(spark, folder).collect()], want)
    assert ok, msg
    rejects = jobs.ingest_uploads(spark, folder).rejects
    assert rejects.columns == ["upload_id", "line_no", "n_fields", "line"]
    assert rejects.where(F.col("n_fields") >= 31).count() == 0


def _upload_rows(content: bytes) -> list[dict]:
    return [dict(zip(SURVEY_COLUMNS, fields)) for _, fields in brute.kept_rows(content)]


def test_analyze_survey_uploads(spark, case):
    folder, ups = case
    want = []
    for u, c in ups:
        rows = _upload_rows(c)
        figs = brute.figures(rows) if rows else [("total", 1, None, 0, None)]
        want += [(u, *f) for f in figs]
    got = [tuple(r) for r in jobs.analyze_survey_uploads(spark, folder).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_summary_report_per_upload(spark, case):
    folder, ups = case
    want = []
    for u, c in ups:
        kind = brute.status(c)[0]
        if kind == "empty":
            lines = ["Uploaded CSV is empty."]
        elif kind == "header_only":
            lines = ["No data rows present in the CSV."]
        else:
            rows = _upload_rows(c)
            lines = brute.report(brute.figures(rows) if rows else [("total", 1, None, 0, None)])
        want += [(u, i + 1, line) for i, line in enumerate(lines)]
    got = [tuple(r) for r in jobs.summary_report_per_upload(spark, folder).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_header_schema_check(spark, case):
    folder, ups = case
    expected = jobs.expected_header(spark, folder)
    want = []
    for u, c in ups:
        lines = brute.lines_of(c)
        if not lines:
            continue
        names = [t.strip(brute.WS) for t in lines[0].removeprefix("\ufeff").split(",")]
        width = max(len(expected), len(names))

        def at(xs, i):
            return xs[i] if i < len(xs) else None

        mism = [i + 1 for i in range(width) if at(names, i) is None or at(expected, i) is None or at(names, i) != at(expected, i)]
        case_m = [i for i in range(width) if at(names, i) is None or at(expected, i) is None or at(names, i).lower() != at(expected, i).lower()]
        kind = "exact" if not mism else "case_only" if not case_m else "other"
        want.append((u, len(names), kind, mism))
    ok, msg = same_rows([tuple(r) for r in jobs.header_schema_check(spark, folder).collect()], want)
    assert ok, msg


def test_row_width_histogram(spark, case):
    folder, ups = case
    counts: dict = {}
    for u, c in ups:
        for i, line in enumerate(brute.lines_of(c)):
            if i > 0 and line != "":
                k = (u, line.count(",") + 1)
                counts[k] = counts.get(k, 0) + 1
    want = [(u, n, c) for (u, n), c in counts.items()]
    ok, msg = same_rows([tuple(r) for r in jobs.row_width_histogram(spark, folder).collect()], want)
    assert ok, msg


def test_dialect_disagreement_audit(spark, case):
    folder, ups = case
    names = [(3, "LocationDesc"), (11, "Data_Value"), (17, "Sample_Size"), (18, "Gender"), (20, "Age")]
    want = []
    for u, c in ups:
        for i, line in enumerate(brute.lines_of(c)):
            if i == 0 or line == "":
                continue
            plain = [t.strip(brute.WS) for t in line.split(",")]
            quoted = [t.strip(brute.WS) for t in brute.quoted_fields(line)]
            differs = [n for p, n in names
                       if (plain[p - 1] if p <= len(plain) else None) != (quoted[p - 1] if p <= len(quoted) else None)]
            if differs:
                want.append((u, i, len(plain), len(quoted), differs))
    ok, msg = same_rows([tuple(r) for r in jobs.dialect_disagreement_audit(spark, folder).collect()], want)
    assert ok, msg
