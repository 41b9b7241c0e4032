"""Linking survey lines to the stored estimates they stand for, when their codes can't be trusted.

Lines and estimates meet in blocks of equal texts, such as year, location name and item. Each
pair is described by which of its points agree. How much an agreement tells is not given but
learned: expectation-maximisation over the counted agreement patterns splits them into true
pairs and chance ones. A line is linked to its likeliest estimate if that is likely enough
and no other one is as likely.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import fold_label
from strata.schema import ESTIMATE_KEY, LINE_KEY
from strata.sources import workspace

# A pair has to agree, in texts that aren't empty, on all fields of one block. Each holds few estimates: those of
# one year, place and item differ only in stratum and kind of value.
BLOCKS = [["YEAR", "LocationDesc", "MeasureDesc", "Response"], ["YEAR", "LocationAbbr", "SubMeasureID"], ["LocationDesc", "Sample_Size", "Data_Value"]]
MAY_BE_EMPTY = ["Response"]

# What counts as evidence: a pair agrees on a point if it does in one of its fields, such as a code or the label
# beside it. 2 to the power of the number of points bounds the patterns.
COMPARED = [["YEAR"], ["LocationAbbr", "LocationDesc"], ["SubMeasureID", "item"], ["Data_Value_Type"], ["StratificationID1", "Gender"], ["StratificationID2", "Age"],
            ["StratificationID3", "Race"], ["StratificationID4", "Education"], ["Data_Value"], ["Sample_Size"]]

_FIELDS = sorted({f for group in BLOCKS + COMPARED for f in group} - {"item"})


def _agree(point: list[str]) -> Column:
    return reduce(lambda x, y: x | y, [(F.col(f"a.{f}") == F.col(f"b.{f}")) & (F.col(f"a.{f}") != "") for f in point])


def candidate_pairs(lines: DataFrame, estimates: DataFrame, line_key: list[str]) -> DataFrame:
    """Pairs that share a block, each once: the keys of the line and of the estimate's line, and the agreement pattern."""
    text = lambda field: F.coalesce(fold_label(field), F.lit(""))
    fields = _FIELDS
    item = F.when(text("MeasureDesc") != "", F.concat_ws("|", text("MeasureDesc"), text("Response"))).otherwise("")
    folded = F.struct(*[text(f).alias(f) for f in fields], item.alias("item"))
    left = lines.select(F.struct(*line_key).alias("line"), folded.alias("a"))
    right = estimates.select(F.struct(*LINE_KEY).alias("stored"), folded.alias("b"))
    pattern = reduce(lambda x, y: x + y, [F.when(_agree(point), 1 << i).otherwise(0) for i, point in enumerate(COMPARED)])

    def share(block: list[str]) -> Column:
        same = [F.col(f"a.{f}") == F.col(f"b.{f}") for f in block]
        return reduce(lambda x, y: x & y, same + [F.col(f"a.{f}") != "" for f in block if f not in MAY_BE_EMPTY])

    found = []
    for i, block in enumerate(BLOCKS):
        pairs = left.join(right, share(block))
        for earlier in BLOCKS[:i]:
            pairs = pairs.where(~share(earlier))
        found.append(pairs.select("line", "stored", pattern.alias("pattern")))
    return reduce(DataFrame.unionByName, found)


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, expected: float, steps: int = 500) -> np.ndarray:
    """The probability of each agreement pattern to be a true pair, by expectation-maximisation.

    ``expected`` is the first guess of the share of true pairs. Points are taken as independent among true and among chance pairs."""
    agree = ((patterns[:, None] >> np.arange(len(COMPARED))) & 1).astype(float)
    share = counts / counts.sum()
    prior, true, chance = expected, np.full(len(COMPARED), 0.9), np.clip(share @ agree, 0.01, 0.99)
    match = np.zeros(len(patterns))
    for _ in range(steps):
        odds = np.log(prior / (1 - prior)) + agree @ np.log(true / chance) + (1 - agree) @ np.log((1 - true) / (1 - chance))
        before, match = match, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(match - before).max() < 1e-9:
            break
        weight = share * match
        prior = float(np.clip(weight.sum(), 1e-6, 1 - 1e-6))
        true = np.clip(weight @ agree / weight.sum(), 1e-4, 1 - 1e-4)
        chance = np.clip((share - weight) @ agree / max((share - weight).sum(), 1e-12), 1e-4, 1 - 1e-4)
    return match


def link_to_estimates(lines: DataFrame, estimates: DataFrame, line_key: list[str], min_probability: float = 0.9) -> DataFrame:
    """Line key, ``estimate`` (its load batch, line and key fields) and ``probability`` of each line that can be linked.

    Both sides are read once, and only the fields that are compared; pairs are stored as keys."""
    workspace.shared_dir(lines.sparkSession)
    lines = lines.select(*dict.fromkeys([*line_key, *_FIELDS])).checkpoint()
    estimates = estimates.select(*dict.fromkeys([*LINE_KEY, *ESTIMATE_KEY, *_FIELDS])).checkpoint()
    pairs = candidate_pairs(lines, estimates, line_key).checkpoint(eager=True)
    seen = pairs.groupBy("pattern").count().collect()
    n_lines = pairs.select("line").distinct().count()
    patterns, counts = np.array([r["pattern"] for r in seen], dtype=np.int64), np.array([r["count"] for r in seen], dtype=float)
    match = match_probabilities(patterns, counts, min(0.5, n_lines / counts.sum())) if seen else np.empty(0)
    learned = lines.sparkSession.createDataFrame(list(zip(patterns.tolist(), match.tolist(), strict=True)), "pattern int, probability double")
    likely = pairs.join(F.broadcast(learned), "pattern").where(F.col("probability") >= min_probability)
    order = Window.partitionBy("line").orderBy(F.desc("probability"))
    likely = likely.withColumn("place", F.row_number().over(order)).withColumn("next", F.lead("probability").over(order))
    best = likely.where((F.col("place") == 1) & (F.col("next").isNull() | (F.col("next") < F.col("probability"))))
    linked = estimates.select(F.struct(*LINE_KEY).alias("stored"), F.struct(*LINE_KEY, *ESTIMATE_KEY).alias("estimate"))
    return best.join(linked, "stored").select("line.*", "estimate", "probability")
