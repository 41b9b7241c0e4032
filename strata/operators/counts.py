"""Row counts of the raw estimate table: totals and report genders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import fold_label, strip, text_key
from strata.schema import GENDER, REPORT_GENDERS


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n_rows``: every raw row, repeats and unparsable rows included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def _gender_counts_struct(gender: F.Column) -> list[F.Column]:
    return [F.count_if(gender == F.lit(g)).alias(g) for g in REPORT_GENDERS]


def _unpivot_genders(wide: DataFrame, ids: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{g}', `{g}`" for g in REPORT_GENDERS)
    return wide.selectExpr(*[f"`{c}`" for c in ids], f"stack({len(REPORT_GENDERS)}, {pairs}) as (gender, n_rows)")


def count_by_gender(df: DataFrame) -> DataFrame:
    """Rows whose stripped Gender is exactly Male, Female or Overall; 0 when absent.

    One global aggregate of three conditional counts, so the three genders always
    appear, even on an empty table.
    """
    wide = df.agg(*_gender_counts_struct(strip(GENDER)))
    return _unpivot_genders(wide, [])


def year_gender_counts(df: DataFrame) -> DataFrame:
    """Male, Female and Overall counts for every stripped YEAR present, zeros included."""
    wide = df.groupBy(text_key("YEAR").alias("YEAR")).agg(*_gender_counts_struct(strip(GENDER)))
    return _unpivot_genders(wide, ["YEAR"])


def count_by_gender_normalized(df: DataFrame, strata_codes: DataFrame) -> DataFrame:
    """Gender counts after folding case and white space; the rest counted as ``unmatched``.

    The code book's Gender labels are few and fixed, so Spark broadcasts them; the raw rows
    are counted by folded label in one partial-aggregated shuffle.
    """
    labels = strata_codes.where(F.col("category") == "Gender").select(
        F.col("label").alias("gender"), fold_label("label").alias("_fold")
    )
    folded = df.groupBy(fold_label(GENDER).alias("_fold")).agg(F.count(F.lit(1)).alias("_n"))
    matched = folded.join(labels, "_fold", "left")
    per_label = matched.groupBy(F.coalesce("gender", F.lit("unmatched")).alias("gender")).agg(
        F.sum("_n").alias("_n")
    )
    every = labels.select("gender").union(matched.sparkSession.createDataFrame([("unmatched",)], "gender string"))
    return every.join(per_label, "gender", "left").select(
        "gender", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_rows")
    )
