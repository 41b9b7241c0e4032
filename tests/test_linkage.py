"""Survey lines with damaged codes find the estimates they stand for. The damage is made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from strata.operators.linkage import COMPARED, link_to_estimates, match_probabilities
from strata.operators.revisions import latest_versions
from strata.schema import ESTIMATE_KEY, SURVEY_COLUMNS

CODES = ["LocationAbbr", "SubMeasureID", "MeasureId", "StratificationID1", "StratificationID2", "StratificationID3", "StratificationID4"]


def _damaged(row, rng):
    """Two to four codes lost or mistyped, labels in capitals, and often a revised percentage."""
    fields = {c: row[c] for c in SURVEY_COLUMNS}
    for code in rng.sample(CODES, rng.randint(2, 4)):
        fields[code] = rng.choice(["", None, "?", (fields[code] or "")[::-1] + "x"])
    fields["Gender"] = f" {(fields['Gender'] or '').upper()}"
    if rng.random() < 0.5:
        fields["Data_Value"] = f"{rng.randint(1, 60)}.5"
    return fields


def test_damaged_lines_are_linked(spark, medium):
    stored = latest_versions(spark.read.parquet(f"{medium}/estimate_rows.parquet")).where("YEAR rlike '^[0-9]{4}$' and LocationDesc <> '' and Gender <> ''").checkpoint()
    rng = random.Random(11)
    chosen = stored.orderBy(F.xxhash64("batch_id", "line_no")).limit(600).collect()
    truth = {i: tuple(r[c] for c in ("batch_id", "line_no")) for i, r in enumerate(chosen[:500])}
    # the last hundred lines are of estimates that aren't stored
    missing = [(r.batch_id, r.line_no) for r in chosen[500:]]
    kept = stored.join(spark.createDataFrame(missing, "batch_id bigint, line_no bigint"), ["batch_id", "line_no"], "left_anti")
    rows = [(i, *(f[c] for c in SURVEY_COLUMNS)) for i, f in enumerate(_damaged(r, rng) for r in chosen)]
    lines = spark.createDataFrame(rows, "n int, " + ", ".join(f"`{c}` string" for c in SURVEY_COLUMNS))
    found = {r.n: (r.estimate.batch_id, r.estimate.line_no) for r in link_to_estimates(lines, kept, ["n"]).collect()}
    right = sum(truth.get(n) == e for n, e in found.items())
    assert right >= 0.9 * len(found) and right >= 0.9 * len(truth), (right, len(found), len(truth))
    assert link_to_estimates(lines.where("false"), kept, ["n"]).count() == 0


def test_probabilities_tell_true_pairs_from_chance():
    import numpy as np

    rng = np.random.default_rng(2)
    true = rng.random(20_000) < 0.05
    agree = rng.random((20_000, len(COMPARED))) < np.where(true[:, None], 0.95, 0.2)
    patterns, which, counts = np.unique(agree @ (1 << np.arange(len(COMPARED))), return_inverse=True, return_counts=True)
    match = match_probabilities(patterns, counts.astype(float), 0.2)[which]
    assert ((match > 0.5) == true).mean() > 0.995
