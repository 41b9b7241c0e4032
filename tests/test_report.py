"""The plain-text report: a golden eight-row input, edge cases and whole-table reports."""

from __future__ import annotations

from pathlib import Path

import pytest

import brute
from compare import same_rows
from table_paths import data
from strata.plans import analysis, estimates, report
from strata.schema import SURVEY_COLUMNS
from strata.sources import payloads

HEADER = ",".join(SURVEY_COLUMNS)
# Made-up survey lines: padded values, an unparsable size, a wrongly cased gender and a
# repeated line, so that every rule of the report shows.
GOLDEN_ROWS = [
    "2020,,Ohio,,,,,,,,20,,,,,,100,Male,,18 to 24 Years,,,,,,,,,,,",
    "2020,,Ohio,,,,,,,,10,,,,,,300,Female,,All Ages,,,,,,,,,,,",
    "2020,,Utah,,,,,,,, 8.5 ,,,,,,200,Overall,,All Ages,,,,,,,,,,,",
    "2020,,Utah,,,,,,,,,,,,,,500,Male,,18 to 24 Years,,,,,,,,,,,",
    "2020,,Guam,,,,,,,,30,,,,,,50, Female ,,18 to 24 Years,,,,,,,,,,,",
    "2020,,Guam,,,,,,,,40,,,,,,n/a,Overall,,65 Years and Older,,,,,,,,,,,",
    "2020,,Guam,,,,,,,,1e1,,,,,,150,male,,25 to 44 Years,,,,,,,,,,,",
    "2020,,Ohio,,,,,,,,20,,,,,,100,Male,,18 to 24 Years,,,,,,,,,,,",
]
GOLDEN_REPORT = [
    "Number of rows in data set: 8",
    "- Male gender count: 3",
    "- Female gender count: 2",
    "- Overall gender count: 2",
    "    ",
    "Top 10 States by Average Percentage of Usage",
    "- Guam: 15.0%",
    "- Ohio: 14.0%",
    "- Utah: 8.5%",
    "",
    "Overview of Percentage Usage by Age:",
    "- 18 to 24 Years: 22.0%",
    "- 25 to 44 Years: 10.0%",
    "- All Ages: 9.4%",
]


def _report_of(spark, content: str | bytes) -> list[str]:
    raw = content.encode("utf-8") if isinstance(content, str) else content
    uploads = spark.createDataFrame([(1, bytearray(raw))], "upload_id bigint, content binary")
    rows = payloads.parse_payloads(uploads).rows.drop("upload_id", "line_no")
    lines = report.report_lines(analysis.survey_figures(rows)).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    return [r.line for r in lines]


@pytest.mark.parametrize("eol,final", [("\n", True), ("\r\n", True), ("\r", True), ("\n", False), ("\r\n", False)])
def test_golden_report_any_line_end(spark, eol, final):
    text = eol.join([HEADER, *GOLDEN_ROWS]) + (eol if final else "")
    assert _report_of(spark, text) == GOLDEN_REPORT


def test_golden_report_with_bom_and_blank_lines(spark):
    text = "\ufeff" + HEADER + "\n\n" + "\n".join(GOLDEN_ROWS) + "\n\n"
    assert _report_of(spark, text) == GOLDEN_REPORT


def test_repeated_header_is_a_data_row(spark):
    rows = GOLDEN_ROWS[:4] + [HEADER] + GOLDEN_ROWS[4:]
    got = _report_of(spark, "\n".join([HEADER, *rows]))
    assert got[0] == "Number of rows in data set: 9"
    assert got[1:] == GOLDEN_REPORT[1:]


def test_short_lines_count_nowhere_and_long_lines_are_cut(spark):
    short = ",".join(GOLDEN_ROWS[0].split(",")[:30])
    long = GOLDEN_ROWS[0] + ",extra"
    got = _report_of(spark, "\n".join([HEADER, short, *GOLDEN_ROWS[1:], long]))
    assert got == GOLDEN_REPORT


def test_empty_rankings_and_zero_counts(spark):
    # Made-up lines whose values never parse.
    rows = ["2020,,Ohio,,,,,,,,*,,,,,,100,Male,,All Ages,,,,,,,,,,,"] * 2
    got = _report_of(spark, "\n".join([HEADER, *rows]))
    assert got == ["Number of rows in data set: 2", "- Male gender count: 2", "- Female gender count: 0",
                   "- Overall gender count: 0", "    ", "Top 10 States by Average Percentage of Usage", "- ",
                   "", "Overview of Percentage Usage by Age:", "- "]


def test_zero_weights_half_rounding_and_percent_keys(spark):
    rows = [
        "2020,,a%b,,,,,,,,6.25,,,,,,10,Male,,X,,,,,,,,,,,",
        "2020,,Zero,,,,,,,,50,,,,,,0,Male,,X,,,,,,,,,,,",
    ]
    got = _report_of(spark, "\n".join([HEADER, *rows]))
    assert got[6:8] == ["- a%b: 6.3%", "- Zero: n/a"]


def test_ties_break_by_key_and_keep_ten(spark):
    rows = [f"2020,,S,,,,,,,,10,,,,,,100,Male,,band {i:02d},,,,,,,,,,," for i in range(12, 0, -1)]
    got = _report_of(spark, "\n".join([HEADER, *rows]))
    ages = got[got.index("Overview of Percentage Usage by Age:") + 1:]
    assert ages == [f"- band {i:02d}: 10.0%" for i in range(1, 11)]


def test_empty_estimate_table_still_reports(spark):
    empty = spark.read.parquet(data("sf0.001") + "/estimate_rows.parquet").limit(0)
    lines = [r.line for r in report.report_lines(analysis.analyze_survey(empty)).orderBy("line_no").collect()]
    assert lines[:4] == ["Number of rows in data set: 0", "- Male gender count: 0", "- Female gender count: 0",
                         "- Overall gender count: 0"]
    assert lines[6] == "- " and lines[-1] == "- "


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_summary_report_matches_statement(spark, folder_name):
    folder = data(folder_name)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/estimate_rows.parquet").collect()]
    want = [(i + 1, line) for i, line in enumerate(brute.report(brute.figures(rows)))]
    ok, msg = same_rows([tuple(r) for r in estimates.summary_report(spark, folder).collect()], want)
    assert ok, msg
    by_year: dict = {}
    for r in rows:
        by_year.setdefault(brute.key(r["YEAR"]), []).append(r)
    want = [(y, i + 1, line) for y, rs in by_year.items() for i, line in enumerate(brute.report(brute.figures(rs)))]
    ok, msg = same_rows([tuple(r) for r in estimates.summary_report_per_year(spark, folder).collect()], want)
    assert ok, msg


def test_report_written_as_one_file_without_final_newline(spark, tmp_path):
    lines = estimates.summary_report(spark, data("sf0.001"))
    path = str(tmp_path / "report.txt")
    text = report.write_report(spark, lines, path)
    stored = Path(path).read_text(encoding="utf-8")
    assert stored == text and not stored.endswith("\n") and stored.startswith("Number of rows in data set: ")


def test_reports_per_upload_written_one_file_each(spark, tmp_path):
    from strata.plans import uploads

    lines = uploads.summary_report_per_upload(spark, data("sf0.001"))
    out = str(tmp_path / "reports")
    report.write_reports_by(lines, "upload_id", out)
    folders = [p for p in Path(out).iterdir() if p.name.startswith("upload_id=")]
    assert len(folders) == lines.select("upload_id").distinct().count()


def test_padded_labels_count_and_empty_key_forms_a_group(spark):
    # Made-up lines: a tab and a no-break space around the gender, and no location name.
    rows = [
        "2020,,Ohio,,,,,,,,20,,,,,,100,\\tMale\\u00a0,,All Ages,,,,,,,,,,,",
        "2020,,,,,,,,,,30,,,,,,100,Female,,All Ages,,,,,,,,,,,",
    ]
    text = "\n".join([HEADER, *rows]).encode().decode("unicode_escape")
    got = _report_of(spark, text)
    assert got[1] == "- Male gender count: 1" and got[2] == "- Female gender count: 1"
    assert "- : 30.0%" in got[6:8] and "- Ohio: 20.0%" in got[6:8]
