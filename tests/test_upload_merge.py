"""Uploaded survey lines merged into the estimate table, against a plain-Python statement."""

from __future__ import annotations

import brute
import pytest
from compare import same_rows
from strata.plans import uploads
from strata.schema import ESTIMATE_KEY, STRATA, SURVEY_COLUMNS
from table_paths import data


def _merged(spark, folder: str) -> tuple[list[tuple], int]:
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    places = {r["LocationAbbr"] for r in read("location_codes")}
    measures = {r["SubMeasureID"]: r["MeasureId"] for r in read("measure_codes")}
    strata = {(r["category"], r["StratificationID"]) for r in read("stratum_codes")}
    versions: dict[tuple, list[tuple]] = {}
    rejected = 0

    def add(row: dict, is_upload: bool, at, source: int, line: int) -> None:
        order = (at, is_upload, source, line)
        versions.setdefault(tuple(brute.key(row[c]) for c in ESTIMATE_KEY), []).append((order, brute.key(row["Data_Value"]), brute.key(row["Sample_Size"])))

    for r in read("estimate_rows"):
        add(r, False, r["loaded_at"], r["batch_id"], r["line_no"])
    for u in read("csv_uploads"):
        for i, line in enumerate(brute.lines_of(u["content"])):
            if i == 0 or line == "":
                continue
            fields = [f.strip(brute.WS) for f in brute.quoted_fields(line)]
            row = dict(zip(SURVEY_COLUMNS, fields))
            known = (
                len(fields) >= 31 and row["LocationAbbr"] in places and measures.get(row["SubMeasureID"]) == row["MeasureId"]
                and all((category, row[code]) in strata for category, code in STRATA)
            )
            if known:
                add(row, True, u["uploaded_at"], u["upload_id"], i + 1)
            else:
                rejected += 1
    out = []
    for key, found in versions.items():
        (at, is_upload, source, line), value, size = max(found)
        new = all(order[1] for order, _, _ in found)
        out.append((*key, "kept" if not is_upload else "added" if new else "replaced", at, source, line, value, size))
    return out, rejected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merge_matches_plain_python(spark, tmp_path, name):
    out = str(tmp_path / "merged")
    got = uploads.merge_uploads_into_estimates(spark, data(name), out)
    want, rejected = _merged(spark, data(name))
    ok, msg = same_rows([tuple(r) for r in got.collect()], want)
    assert ok, msg
    assert spark.read.parquet(f"{out}/rejected").count() == rejected
    assert set(SURVEY_COLUMNS) <= set(spark.read.parquet(f"{out}/estimates").columns)
