"""Distribution statistics of published values: medians (exact and approximate),
histograms, z-score outliers, approximate distinct counts, heavy locations, sampling and
the bootstrap of location ranks.

Exact medians use Spark's ``percentile`` aggregate, whose buffer is a map from distinct
value to count: published percentages have one decimal, so the buffer is bounded by the
number of distinct values (about a thousand), not by the rows of a heavy location.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_finite, parse_double, text_key
from strata.operators.ranking import with_rank
from strata.operators.usage import V, W, clean_measures, weighted_mean
from strata.sources import workspace
from strata.schema import AGE, ESTIMATE_KEY, LINE_KEY, SIZE, STATE, VALUE


def _location_values(df: DataFrame) -> DataFrame:
    """``(LocationDesc, _v)``: values of clean rows that are not NaN, repeats counted."""
    return clean_measures(df, {STATE: text_key(STATE)}).where(~F.isnan(V)).select(STATE, V)


def exact_median_value_by_state(df: DataFrame) -> DataFrame:
    """Middle value per location, the mean of the two middle values for an even count."""
    return _location_values(df).groupBy(STATE).agg(
        F.median(V).alias("median"), F.count(F.lit(1)).alias("n_values")
    )


def approx_median_value_by_state(df: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """A data value per location whose rank lies within ``rank_error * n`` of the middle.

    ``percentile_approx`` keeps a fixed-size quantile summary per group and task, so its
    memory does not grow with a location's rows. Its accuracy is set ten times finer
    than the allowed rank error.
    """
    accuracy = int(math.ceil(10 / rank_error))
    return _location_values(df).groupBy(STATE).agg(
        F.percentile_approx(V, 0.5, accuracy).alias("approx_median"), F.count(F.lit(1)).alias("n_values")
    )


def value_histogram_by_age(df: DataFrame) -> DataFrame:
    """Clean values in [0, 100] per age band in ten-point bins (100 falls in bin 9)."""
    clean = clean_measures(df, {AGE: text_key(AGE)}).where((F.col(V) >= 0) & (F.col(V) <= 100))
    binned = clean.withColumn("bin", F.least(F.floor(F.col(V) / 10), F.lit(9)).cast("int"))
    return binned.groupBy(AGE, "bin").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(W).alias("sum_weight"))


def outlier_estimates_zscore(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Delivered lines whose value lies more than ``threshold`` population standard
    deviations from the mean of the same item and year.

    Group moments are aggregated (partial on the map side) and joined back; the moments
    table has one row per item and year, so the join never holds a group in one task.
    The de-duplicated units feed both the moments and the join, so they are
    checkpointed once to the shared checkpoint folder rather than scanned twice.
    """
    workspace.shared_dir(df.sparkSession)
    units = (
        df.select(*LINE_KEY, text_key("SubMeasureID").alias("SubMeasureID"), text_key("YEAR").alias("YEAR"),
                  parse_double(VALUE).alias("value"), parse_double(SIZE).alias("_w"))
        .where(F.col("value").isNotNull() & F.col("_w").isNotNull() & is_finite(F.col("value")))
        .dropDuplicates(LINE_KEY)
        .checkpoint(eager=True)
    )
    moments = units.groupBy("SubMeasureID", "YEAR").agg(
        F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s")
    )
    z = (F.col("value") - F.col("_m")) / F.col("_s")
    return (
        units.join(moments, ["SubMeasureID", "YEAR"])
        .where((F.col("_s") > 0) & (F.abs(z) > threshold))
        .select(*LINE_KEY, "SubMeasureID", "YEAR", "value", z.alias("z"))
    )


def approx_distinct_estimates(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct estimate keys per stored YEAR and over all rows.

    HyperLogLog++ sketches are merged across tasks; a relative standard deviation of 1%
    keeps the estimate well within 5% of the exact count.
    """
    key = F.struct(*ESTIMATE_KEY)
    agg = df.select("YEAR", key.alias("_key")).groupingSets([["YEAR"], []], "YEAR").agg(
        F.grouping("YEAR").alias("_total"), F.approx_count_distinct("_key", rsd).alias("approx_keys")
    )
    return agg.select("YEAR", (F.col("_total") == 1).alias("is_total"), "approx_keys")


def approx_heavy_locations(df: DataFrame, share: float = 0.05) -> DataFrame:
    """Locations holding at least ``share`` of all rows, with their row counts.

    Counts per location are aggregated partially on the map side (one row per location
    and task), so the counts are exact at the cost of a tiny shuffle. The per-location
    table is checkpointed once; the total is its sum, a single number.
    """
    workspace.shared_dir(df.sparkSession)
    per_loc = df.groupBy(text_key(STATE).alias(STATE)).agg(F.count(F.lit(1)).alias("approx_rows")).checkpoint(eager=True)
    total = per_loc.agg(F.coalesce(F.sum("approx_rows"), F.lit(0))).first()[0]
    return per_loc.where(F.col("approx_rows") >= F.lit(share * total))


def stratified_sample_estimates(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (repeats drawn
    separately); the same seed and input give the same rows.

    The draw is a hash of the row's place in its stored file, so it doesn't depend on how
    the files are split over tasks. ``df`` must come from stored files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1_000_000_007)) < F.lit(fraction * 1_000_000_007))


def _poisson_one(u: F.Column) -> F.Column:
    """A Poisson(1) draw from a uniform ``u`` by inverting the distribution function."""
    cdf, p, total = [], math.exp(-1.0), 0.0
    for k in range(12):
        total += p
        cdf.append(total)
        p /= k + 1
    return sum((F.when(u > F.lit(c), 1).otherwise(0) for c in cdf), F.lit(0))


def usage_rank_bootstrap(df: DataFrame, replicates: int = 100, seed: int = 11, blocks: int = 200) -> DataFrame:
    """How stable each location's usage rank is under resampling of estimate rows.

    Each location's lines are first summed into at most ``blocks`` blocks by a hash, and the
    blocks are resampled: the rows are read once and never repeated per replicate.

    A Poisson bootstrap: every block gets an independent Poisson(1) weight in each
    replicate, derived from a hash of its location, number, the replicate and the seed. Draws above 12 (about one in 10^10) count as 12. The
    weights stream into a partial aggregate per (replicate, location), so no replicate
    table is materialised and no group is gathered in one task. Locations are ranked in
    each replicate as the report ranks them.
    """
    rows = clean_measures(df.withColumn("_id", F.xxhash64(*LINE_KEY, "loaded_at")), {STATE: text_key(STATE), "_id": F.col("_id")})
    block = F.pmod("_id", F.lit(blocks)).alias("_block")
    summed = rows.groupBy(STATE, block).agg(F.sum(F.col(V) / 100 * F.col(W)).alias("_vw"), F.sum(W).alias("_w"))
    rep = summed.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    u = F.pmod(F.xxhash64(STATE, "_block", "replicate", F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    weighted = rep.withColumn("_k", _poisson_one(u)).where(F.col("_k") > 0)
    per_rep = weighted.groupBy("replicate", STATE).agg(
        weighted_mean(F.sum(F.col("_k") * F.col("_vw")), F.sum(F.col("_k") * F.col("_w"))).alias("usage")
    )
    ranked = with_rank(per_rep, "usage", STATE, ["replicate"])
    full = with_rank(
        clean_measures(df, {STATE: text_key(STATE)}).groupBy(STATE).agg(
            weighted_mean(F.sum(F.col(V) / 100 * F.col(W)), F.sum(W)).alias("usage")
        ),
        "usage", STATE,
    ).select(STATE, F.col("rank").alias("full_rank"), "usage")
    stats = ranked.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("n_replicates"),
        F.avg("rank").alias("mean_rank"),
        F.stddev_samp("rank").alias("rank_sd"),
        F.percentile("rank", 0.05).alias("rank_p05"),
        F.percentile("rank", 0.95).alias("rank_p95"),
        F.collect_list("rank").alias("_ranks"),
    )
    out = full.join(stats, STATE, "left")
    same = F.size(F.filter("_ranks", lambda r: r == F.col("full_rank")))
    return out.select(
        STATE, F.col("full_rank").cast("int"), "usage", "n_replicates", "mean_rank", "rank_sd", "rank_p05", "rank_p95",
        (same / F.col("n_replicates")).alias("share_same_rank"),
    )
