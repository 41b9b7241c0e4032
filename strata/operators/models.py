"""Models over the estimate table: k-means clusters of location usage profiles and
imputation of withheld values.

Both are built from distributed aggregates. Clustering uses Spark ML's k-means on one
profile vector per location (the profile table has one row per location). Imputation
is a back-off of group means learned with ordinary aggregations: the mean of published
values sharing the most specific feature combination that has training rows, falling
back to coarser combinations; every level is one partial-aggregated shuffle and a join.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_finite, parse_double, text_key
from strata.operators.usage import V, W, clean_measures, weighted_mean
from strata.sources import workspace
from strata.schema import LINE_KEY, STATE, VALUE


def usage_profiles(df: DataFrame, items: list[str]) -> DataFrame:
    """``(LocationDesc, profile)``: usage per item in ``items`` order, for locations
    whose every item has a finite usage."""
    clean = clean_measures(df, {STATE: text_key(STATE), "_item": text_key("SubMeasureID")}).where(F.col("_item").isin(items))
    per_item = clean.groupBy(STATE, "_item").agg(
        weighted_mean(F.sum(F.col(V) / 100 * F.col(W)), F.sum(W)).alias("usage")
    )
    wide = per_item.groupBy(STATE).pivot("_item", items).agg(F.first("usage"))
    cols = [F.col(f"`{i}`") for i in items]
    complete = wide.where(F.greatest(*[F.lit(0)] + [F.when(c.isNull() | ~is_finite(c), 1).otherwise(0) for c in cols]) == 0)
    return complete.select(STATE, F.array(*cols).alias("profile"))


def cluster_locations(profiles: DataFrame, k: int = 5, seed: int = 1, max_iter: int = 300) -> DataFrame:
    """``(LocationDesc, cluster, distance)`` from k-means run to a fixed point.

    With zero tolerance Lloyd's iterations stop only when no centre moves, so every
    location is nearest its own centre and each centre is the mean of its members. The
    centres reported are recomputed as those means, and ``distance`` is the Euclidean
    distance to the own centre.
    """
    workspace.shared_dir(profiles.sparkSession)
    # Lloyd's iterations each read the input: cut the lineage so they re-read one small
    # checkpointed table instead of re-running the scan and aggregation.
    profiles = profiles.checkpoint(eager=True)
    if profiles.isEmpty():
        return profiles.select(STATE, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    data = profiles.select(STATE, array_to_vector("profile").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(data)
    while model.summary.numIter >= max_iter:  # not at its fixed point yet
        max_iter *= 4
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(data)
    assigned = model.transform(data).select(STATE, F.col("prediction").cast("int").alias("cluster"), vector_to_array("features").alias("x"))
    n = len(profiles.first()["profile"])
    centroids = assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(n)]).alias("c")
    )
    joined = assigned.join(centroids, "cluster")
    sq = F.aggregate(F.zip_with("x", "c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, d: acc + d)
    return joined.select(STATE, "cluster", F.sqrt(sq).alias("distance"))


FEATURES = ["YEAR", "LocationAbbr", "SubMeasureID", "StratificationID1", "StratificationID2", "StratificationID3", "StratificationID4"]

# Back-off levels, most specific first; the last level is the item alone.
BACKOFF_LEVELS = [
    FEATURES,
    ["LocationAbbr", "SubMeasureID", "StratificationID1", "StratificationID2", "StratificationID3", "StratificationID4"],
    ["LocationAbbr", "SubMeasureID", "StratificationID1", "StratificationID2", "StratificationID3"],
    ["LocationAbbr", "SubMeasureID", "StratificationID1", "StratificationID2"],
    ["SubMeasureID", "StratificationID1", "StratificationID2", "StratificationID3", "StratificationID4"],
    ["LocationAbbr", "SubMeasureID"],
    ["SubMeasureID"],
]


def _units(df: DataFrame, held_out_tenths: int = 1) -> DataFrame:
    """Distinct delivered lines with stripped features, the parsed value and the split.

    The result feeds several aggregates and joins, so it is checkpointed to the
    session's shared checkpoint folder: the raw table is scanned and de-duplicated once,
    and a lost executor recomputes nothing upstream of the checkpoint.
    """
    workspace.shared_dir(df.sparkSession)
    units = df.select(*LINE_KEY, *[text_key(c).alias(c) for c in FEATURES], parse_double(VALUE).alias("v")).dropDuplicates(LINE_KEY)
    held = F.pmod(F.xxhash64(*LINE_KEY), F.lit(10)) < held_out_tenths
    return units.withColumn("_held_out", held).checkpoint(eager=True)


def _trainable(v: F.Column) -> F.Column:
    return v.isNotNull() & is_finite(v) & (v >= 0) & (v <= 100)


def _level_means(train: DataFrame) -> DataFrame:
    """Mean training value for every back-off level in one grouping-sets aggregate:
    one pass over the training rows and one shuffle, partial-aggregated per task. The means
    are joined once per level, so they are checkpointed."""
    means = train.groupingSets(BACKOFF_LEVELS, *FEATURES).agg(F.grouping_id().alias("_gid"), F.avg("v").alias("_m"))
    return means.checkpoint(eager=True)


def _overall_mean(train: DataFrame) -> float:
    """What an item without any training row is predicted as; the middle of the scale if there is none at all."""
    mean = train.agg(F.avg("v")).first()[0]
    return 50.0 if mean is None else mean


def _gid(level: list[str]) -> int:
    """Spark's grouping id of ``level``: a set bit for every feature not grouped."""
    return sum(1 << (len(FEATURES) - 1 - i) for i, f in enumerate(FEATURES) if f not in level)


def _backoff_predict(train: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``predicted``: the mean training value of the most specific
    back-off level that has training rows for the target's features."""
    means = _level_means(train)
    out = targets
    for i, level in enumerate(BACKOFF_LEVELS):
        level_means = means.where(F.col("_gid") == _gid(level)).select(*level, F.col("_m").alias(f"_m{i}"))
        out = out.join(level_means, level, "left")
    pred = F.coalesce(*[F.col(f"_m{i}") for i in range(len(BACKOFF_LEVELS))], F.lit(_overall_mean(train)))
    return out.withColumn("predicted", F.least(F.greatest(pred, F.lit(0.0)), F.lit(100.0))).drop(
        *[f"_m{i}" for i in range(len(BACKOFF_LEVELS))]
    )


def impute_withheld_values(df: DataFrame) -> DataFrame:
    """``(batch_id, line_no, predicted)`` for every delivered line whose value is null."""
    units = _units(df)
    train = units.where(_trainable(F.col("v")) & ~F.col("_held_out"))
    targets = units.where(F.col("v").isNull())
    return _backoff_predict(train, targets).select(*LINE_KEY, "predicted")


def imputation_quality(df: DataFrame) -> DataFrame:
    """Held-out mean absolute error of the imputer beside the per-item mean baseline."""
    units = _units(df)
    train = units.where(_trainable(F.col("v")) & ~F.col("_held_out"))
    held = units.where(_trainable(F.col("v")) & F.col("_held_out"))
    baseline = train.groupBy("SubMeasureID").agg(F.avg("v").alias("_base"))
    scored = _backoff_predict(train, held).join(baseline, "SubMeasureID", "left")
    return scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col("v"))).alias("mae_model"),
        F.avg(F.abs(F.coalesce("_base", F.lit(_overall_mean(train))) - F.col("v"))).alias("mae_baseline"),
        F.count(F.lit(1)).alias("n_held_out"),
    )
