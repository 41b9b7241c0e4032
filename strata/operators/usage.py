"""Sample-size-weighted usage: the survey's central aggregate.

usage = sum(v / 100 * w) / sum(w) over a group's clean rows, a fraction; null when the
weights sum to zero. Every function takes the raw estimate table, parses the measures
once, filters to clean rows before the shuffle and lets Spark aggregate partially on the
map side, so a key holding a third of all rows still ships one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import parse_double, strip, text_key
from strata.operators.ranking import with_rank
from strata.schema import AGE, SIZE, STATE, USAGE, VALUE

V, W = "_v", "_w"


def weighted_mean(num: Column, den: Column) -> Column:
    """Ratio of two sums, null when the denominator is zero (never raises under ANSI)."""
    return F.try_divide(num, den)


def usage_aggregates(v: Column | None = None, w: Column | None = None, clean: Column | None = None) -> list[Column]:
    """``usage``, ``n_clean`` and ``sum_weight`` over clean rows of the group.

    With ``clean`` given, rows outside it contribute to none of the three.
    """
    v = F.col(V) if v is None else v
    w = F.col(W) if w is None else w
    if clean is None:
        num, den, n = F.sum(v / 100 * w), F.sum(w), F.count(F.lit(1))
    else:
        num, den, n = F.sum(F.when(clean, v / 100 * w)), F.sum(F.when(clean, w)), F.count_if(clean)
    return [weighted_mean(num, den).alias("usage"), n.alias("n_clean"), den.alias("sum_weight")]


def clean_measures(df: DataFrame, keys: dict[str, Column] | None = None) -> DataFrame:
    """Clean rows as ``(*keys, _v, _w)`` with the keys already computed."""
    keys = keys or {}
    v, w = parse_double(VALUE), parse_double(SIZE)
    out = df.select(*[c.alias(k) for k, c in keys.items()], v.alias(V), w.alias(W))
    return out.where(F.col(V).isNotNull() & F.col(W).isNotNull())


def weighted_usage(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Usage, clean-row count and weight sum per stripped text key (null as empty)."""
    keys = {k: text_key(k) for k in key_columns}
    return clean_measures(df, keys).groupBy(*key_columns).agg(*usage_aggregates())


def weighted_usage_by_key(df: DataFrame, key_column: str) -> DataFrame:
    """``(key_column, Weighted_Average_Tobacco_Use)`` for each key with a clean row."""
    return weighted_usage(df, [key_column]).select(key_column, F.col("usage").alias(USAGE))


def weighted_usage_by_state(df: DataFrame) -> DataFrame:
    return weighted_usage_by_key(df, STATE)


def weighted_usage_by_age(df: DataFrame) -> DataFrame:
    return weighted_usage_by_key(df, AGE)


def weighted_usage_by_stratum(df: DataFrame) -> DataFrame:
    """Usage for every label of each stratification dimension, ranked within it.

    The four label columns are unpivoted into ``(dimension, label)`` before a single
    aggregation, so the table is scanned once for all four dimensions.
    """
    dims = ["Gender", "Age", "Race", "Education"]
    pairs = ", ".join(f"'{d}', `{d}`" for d in dims)
    v, w = parse_double(VALUE), parse_double(SIZE)
    clean = df.select(v.alias(V), w.alias(W), *dims).where(F.col(V).isNotNull() & F.col(W).isNotNull())
    long = clean.selectExpr(V, W, f"stack({len(dims)}, {pairs}) as (dimension, label)")
    agg = long.withColumn("label", text_key("label")).groupBy("dimension", "label").agg(*usage_aggregates())
    return with_rank(agg, "usage", "label", ["dimension"]).select(
        "dimension", "label", "usage", "n_clean", F.col("rank").cast("int")
    )


def weighted_usage_cube(df: DataFrame) -> DataFrame:
    """Usage for every (location, age) pair, each location, each age band and overall.

    One ``cube`` aggregate over clean rows; a rolled-up key is null and flagged.
    """
    clean = clean_measures(df, {STATE: text_key(STATE), AGE: text_key(AGE)})
    agg = clean.cube(STATE, AGE).agg(
        F.grouping(STATE).alias("_gl"), F.grouping(AGE).alias("_ga"), *usage_aggregates()
    )
    return agg.select(
        STATE, AGE, (F.col("_gl") == 1).alias("all_locations"), (F.col("_ga") == 1).alias("all_ages"),
        "usage", "n_clean",
    )


def gender_gap_by_state(df: DataFrame) -> DataFrame:
    """Male and female usage per location and their difference."""
    keys = {STATE: text_key(STATE), "_g": strip("Gender")}
    clean = clean_measures(df, keys).where(F.col("_g").isin("Male", "Female"))

    def mean_for(g: str) -> Column:
        is_g = F.col("_g") == g
        return F.when(F.count_if(is_g) > 0, weighted_mean(
            F.sum(F.when(is_g, F.col(V) / 100 * F.col(W))), F.sum(F.when(is_g, F.col(W)))
        ))

    agg = clean.groupBy(STATE).agg(mean_for("Male").alias("usage_male"), mean_for("Female").alias("usage_female"))
    return agg.withColumn("gap", F.col("usage_male") - F.col("usage_female"))


def usage_by_region_group(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Usage per region group of the location code book; unknown codes form the null group."""
    clean = clean_measures(df, {"_abbr": strip("LocationAbbr")})
    book = locations.select(F.col("LocationAbbr").alias("_abbr"), "region_group")
    joined = clean.join(book, "_abbr", "left")
    return joined.groupBy("region_group").agg(*usage_aggregates()).select("region_group", "usage", "n_clean")


def weighted_usage_by_measure_and_state(df: DataFrame) -> DataFrame:
    """Usage per (SubMeasureID, location), ranked within each item."""
    agg = weighted_usage(df, ["SubMeasureID", STATE])
    return with_rank(agg, "usage", STATE, ["SubMeasureID"]).select(
        "SubMeasureID", STATE, "usage", "n_clean", F.col("rank").cast("int")
    )
