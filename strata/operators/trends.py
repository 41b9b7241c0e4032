"""Usage over survey years: per-year usage, year-over-year change, rolling windows,
linear trends, within-year rankings and the location-by-year pivot.

All year logic runs on the per-(location, year) aggregate, whose size is bounded by
locations x years; the raw rows only pass through one partial-aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import four_digit_year, is_finite, parse_double, text_key
from strata.operators.ranking import dense_rank_by_usage, with_rank
from strata.operators.usage import V, W, clean_measures, weighted_mean, weighted_usage
from strata.schema import STATE, VALUE

PIVOT_YEARS = list(range(2011, 2025))


def weighted_usage_by_state_year(df: DataFrame) -> DataFrame:
    """``(LocationDesc, YEAR, usage, n_clean, sum_weight)``, YEAR as stripped text."""
    return weighted_usage(df, [STATE, "YEAR"])


def yearly_sums(df: DataFrame) -> DataFrame:
    """``(LocationDesc, year, num, den)`` over clean rows whose YEAR is four digits."""
    keys = {STATE: text_key(STATE), "year": four_digit_year("YEAR")}
    clean = clean_measures(df, keys).where(F.col("year").isNotNull())
    return clean.groupBy(STATE, "year").agg(
        F.sum(F.col(V) / 100 * F.col(W)).alias("num"), F.sum(W).alias("den")
    )


def yearly_usage(df: DataFrame) -> DataFrame:
    """``(LocationDesc, year, usage)`` for four-digit years with a clean row."""
    return yearly_sums(df).select(STATE, F.col("year").cast("int"), weighted_mean(F.col("num"), F.col("den")).alias("usage"))


def usage_year_over_year_change(df: DataFrame) -> DataFrame:
    """Usage per location and year next to the same location's usage in year - 1."""
    prev = Window.partitionBy(STATE).orderBy("year").rangeBetween(-1, -1)
    yearly = yearly_usage(df)
    return (
        yearly.withColumn("prev_usage", F.max("usage").over(prev))
        .withColumn("change", F.col("usage") - F.col("prev_usage"))
        .select(STATE, "year", "usage", "prev_usage", "change")
    )


def rolling_three_year_usage(df: DataFrame) -> DataFrame:
    """Usage pooled over the years Y-2..Y for each location and year Y with a clean row.

    The pooled mean sums the numerators and weights of the window's years; it is not a
    mean of yearly means.
    """
    frame = Window.partitionBy(STATE).orderBy("year").rangeBetween(-2, 0)
    sums = yearly_sums(df)
    return sums.select(
        STATE,
        F.col("year").cast("int"),
        weighted_mean(F.sum("num").over(frame), F.sum("den").over(frame)).alias("usage_3y"),
        F.count(F.lit(1)).over(frame).cast("int").alias("n_years"),
    )


def linear_trend_by_state(df: DataFrame, project_year: int = 2025) -> DataFrame:
    """Least-squares line through each location's finite yearly usages (two or more)."""
    points = yearly_usage(df).where(F.col("usage").isNotNull() & is_finite(F.col("usage")))
    x, y = F.col("year").cast("double"), F.col("usage")
    fit = points.groupBy(STATE).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("n_years"),
    )
    return fit.where(F.col("n_years") >= 2).select(
        STATE,
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * F.lit(float(project_year))).alias(f"projection_{project_year}"),
        F.col("n_years").cast("int"),
    )


def rank_states_within_year(df: DataFrame) -> DataFrame:
    """Dense rank of locations by usage within each stripped YEAR."""
    per_year = weighted_usage_by_state_year(df)
    return dense_rank_by_usage(per_year, "usage", ["YEAR"]).select("YEAR", STATE, "usage", "dense_rank")


def top_ten_usage_per_year(df: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` locations by usage in each stripped YEAR."""
    per_year = weighted_usage_by_state_year(df)
    ranked = with_rank(per_year, "usage", STATE, ["YEAR"]).where(F.col("rank") <= k)
    return ranked.select("YEAR", F.col("rank").cast("int"), STATE, "usage")


def usage_pivot_state_by_year(df: DataFrame, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """One row per location, one usage column ``y<year>`` per survey year.

    The year list is given, so the pivot needs no extra job to find its columns.
    """
    names = [str(y) for y in years]
    per_year = weighted_usage_by_state_year(df.where(F.col("YEAR").isNotNull())).where(F.col("YEAR").isin(names))
    wide = per_year.groupBy(STATE).pivot("YEAR", names).agg(F.first("usage"))
    return wide.select(STATE, *[F.col(f"`{n}`").alias(f"y{n}") for n in names])


def inverse_variance_usage_by_state(df: DataFrame) -> DataFrame:
    """Precision-weighted mean per location, weight 1/se^2, with its pooled error.

    Rows count when the value is finite and the standard error finite and positive.
    """
    v, se = parse_double(VALUE), parse_double("Data_Value_Std_Err")
    rows = df.select(text_key(STATE).alias(STATE), v.alias("v"), se.alias("se")).where(
        F.col("v").isNotNull() & is_finite(F.col("v")) & F.col("se").isNotNull() & is_finite(F.col("se")) & (F.col("se") > 0)
    )
    weight = F.lit(1.0) / (F.col("se") * F.col("se"))
    agg = rows.groupBy(STATE).agg(
        F.sum(weight * F.col("v")).alias("_num"), F.sum(weight).alias("_den"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(
        STATE,
        (F.col("_num") / F.col("_den") / 100).alias("usage"),
        (F.sqrt(F.lit(1.0) / F.col("_den")) / 100).alias("pooled_se"),
        "n_rows",
    )
