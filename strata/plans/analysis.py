"""The survey analysis: counts and top-k weighted-usage rankings in one scan.

The raw table feeds two populations: counts use every row, means use clean rows. Instead
of one job per figure, measures are parsed without filtering and a single
grouping-sets aggregate produces the per-location sums, the per-age sums and the grand
total (row and gender counts) at once: one scan, one shuffle, with map-side partial
aggregation. The figures table is small (bounded by the number of groups) and is
ranked afterwards.

Output layout, the *figures* table::

    [group columns...,] section, rank, label, n_rows, usage

``total`` (rank 1, n_rows), ``gender`` (Male, Female, Overall at ranks 1-3, n_rows),
``state`` and ``age`` (ranks 1..k, label, usage). Unused cells are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import parse_double, strip, text_key
from strata.operators.usage import weighted_mean
from strata.schema import AGE, GENDER, REPORT_GENDERS, SIZE, STATE, VALUE

FIGURE_COLUMNS = ["section", "rank", "label", "n_rows", "usage"]
_GID_STATE, _GID_AGE, _GID_TOTAL = 1, 2, 3
_RANKED = ["state", "age"]


def _figure(section: str, rank, label, n_rows, usage) -> F.Column:
    return F.struct(
        F.lit(section).alias("section"),
        (rank if isinstance(rank, F.Column) else F.lit(rank)).cast("int").alias("rank"),
        label.cast("string").alias("label"),
        n_rows.cast("bigint").alias("n_rows"),
        usage.cast("double").alias("usage"),
    )


def survey_figures(
    df: DataFrame,
    group_by: Sequence[str] = (),
    k: int = 10,
    groups: DataFrame | None = None,
    kept: str | None = None,
) -> DataFrame:
    """Counts and top-``k`` rankings of ``df``, optionally per group.

    ``df`` holds the raw text fields LocationDesc, Age, Gender, Data_Value and
    Sample_Size (plus the ``group_by`` columns). ``groups`` lists every group that must
    get a total row even when it has no data row (its total is then 0, with no gender
    rows). Without ``group_by`` a single total row is always produced.

    With ``kept`` naming a boolean column, ``df`` may also hold lines that are not survey
    rows (a header, empty or short lines): they count only towards an extra ``lines``
    row per group (rank 1, ``n_rows`` = all lines), so a caller that needs line counts
    gets them from the same pass.

    Plan: one scan, one ``Expand`` into the three grouping sets, one partial-aggregated
    shuffle; each aggregated row is then turned into its output rows by one ``inline``
    generator, and a small window ranks the location and age groups. A one-row
    placeholder per required group (flagged ``_real = false``) is appended to the input
    instead of joining, so empty groups still get their total.
    """
    group_by = list(group_by)
    real = df.select(
        *group_by,
        text_key(STATE).alias("_state"),
        text_key(AGE).alias("_age"),
        strip(GENDER).alias("_gender"),
        parse_double(VALUE).alias("_v"),
        parse_double(SIZE).alias("_w"),
        (F.lit(True) if kept is None else F.col(kept)).alias("_real"),
        F.lit(True).alias("_line"),
    )
    if groups is not None:
        placeholder_of = groups.select(*group_by)
    elif not group_by:
        placeholder_of = df.sparkSession.range(1).select()
    else:
        placeholder_of = None
    base = real
    if placeholder_of is not None:
        base = real.unionByName(placeholder_of.select(
            *group_by,
            F.lit(None).cast("string").alias("_state"),
            F.lit(None).cast("string").alias("_age"),
            F.lit(None).cast("string").alias("_gender"),
            F.lit(None).cast("double").alias("_v"),
            F.lit(None).cast("double").alias("_w"),
            F.lit(False).alias("_real"),
            F.lit(False).alias("_line"),
        ))

    clean = F.col("_real") & F.col("_v").isNotNull() & F.col("_w").isNotNull()
    sets = [group_by + ["_state"], group_by + ["_age"], group_by]
    agg = base.groupingSets(sets, *group_by, "_state", "_age").agg(
        F.grouping_id().alias("_gid"),
        F.count_if("_real").alias("_n"),
        F.count_if("_line").alias("_lines"),
        *[F.count_if(F.col("_real") & (F.col("_gender") == g)).alias(f"_g{i}") for i, g in enumerate(REPORT_GENDERS)],
        F.count_if(clean).alias("_n_clean"),
        F.sum(F.when(clean, F.col("_v") / 100 * F.col("_w"))).alias("_num"),
        F.sum(F.when(clean, F.col("_w"))).alias("_den"),
    )

    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    total = _figure("total", 1, none_s, F.col("_n"), none_d)
    genders = [_figure("gender", i + 1, F.lit(g), F.col(f"_g{i}"), none_d) for i, g in enumerate(REPORT_GENDERS)]
    if kept is not None:
        lines = _figure("lines", 1, none_s, F.col("_lines"), none_d)
        with_genders, bare = F.array(total, *genders, lines), F.array(total, lines)
    else:
        with_genders, bare = F.array(total, *genders), F.array(total)
    totals = with_genders if groups is None else F.when(F.col("_n") > 0, with_genders).otherwise(bare)
    usage = weighted_mean(F.col("_num"), F.col("_den"))
    mean = F.when(F.col("_gid") == _GID_STATE, F.array(_figure("state", 0, F.col("_state"), F.lit(None), usage))).otherwise(
        F.array(_figure("age", 0, F.col("_age"), F.lit(None), usage))
    )
    keep = (F.col("_gid") == _GID_TOTAL) | (F.col("_n_clean") > 0)
    rows = agg.where(keep).select(
        *group_by, F.inline(F.when(F.col("_gid") == _GID_TOTAL, totals).otherwise(mean))
    )

    # One window ranks every figure row: location and age groups by usage, then label;
    # total and gender rows by their fixed order (their usage is null). With k at least
    # the number of gender rows a plain rank filter applies, which Spark plans as a
    # partial top-k (WindowGroupLimit) before the shuffle.
    order = Window.partitionBy(*group_by, "section").orderBy(
        F.col("usage").desc_nulls_last(), F.col("_fixed").asc_nulls_last(), F.col("label").asc()
    )
    fixed = F.when(F.col("section").isin(*_RANKED), F.lit(None)).otherwise(F.col("rank"))
    ranked = rows.withColumn("_fixed", fixed).withColumn("rank", F.row_number().over(order).cast("int"))
    if k >= len(REPORT_GENDERS):
        kept_rows = ranked.where(F.col("rank") <= k)
    else:
        kept_rows = ranked.where(~F.col("section").isin(*_RANKED) | (F.col("rank") <= k))
    return kept_rows.select(*group_by, *FIGURE_COLUMNS)


def analyze_survey(estimates: DataFrame, k: int = 10) -> DataFrame:
    """Total and gender counts plus top-``k`` usage by location and by age band."""
    return survey_figures(estimates, k=k)


def analyze_survey_per_year(estimates: DataFrame, k: int = 10) -> DataFrame:
    """The analysis computed separately for each stripped YEAR (null as empty)."""
    return survey_figures(estimates.withColumn("YEAR", text_key("YEAR")), ["YEAR"], k=k)
