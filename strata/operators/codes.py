"""Checks of the landing table against the code books: stratum labels, location
names, codes, coverage of the expected grid and map points.

The code books are small, fixed dimension tables. Spark broadcasts them in joins
as long as they are small, by its own check of their size; the large side is always
aggregated to distinct values first, so Python (used only for Unicode normalisation)
sees one row per distinct name, never the raw rows.
"""

from __future__ import annotations

import unicodedata
from collections import namedtuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.text import WHITE_SPACE, fold_label, strip, text_key
from strata.schema import LINE_KEY, STATE, STRATA

Checked = namedtuple("Checked", ["passed", "quarantined"])


def label_variant_audit(df: DataFrame, strata_codes: DataFrame) -> DataFrame:
    """Stored stratum labels that are not canonical, with the label they fold to."""
    dims = [d for d, _ in STRATA]
    pairs = ", ".join(f"'{d}', `{d}`" for d in dims)
    stored = (
        df.selectExpr(f"stack({len(dims)}, {pairs}) as (dimension, stored)")
        .where(F.col("stored").isNotNull())
        .groupBy("dimension", "stored")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    labels = strata_codes.select(F.col("category").alias("dimension"), F.col("label"))
    variants = stored.join(labels, (stored["dimension"] == labels["dimension"]) & (stored["stored"] == labels["label"]), "left_anti")
    folded = labels.select("dimension", F.col("label").alias("canonical"), fold_label("label").alias("_fold"))
    return (
        variants.withColumn("_fold", fold_label("stored"))
        .join(folded, ["dimension", "_fold"], "left")
        .select("dimension", "stored", "canonical", "n_rows")
    )


def _nfc_fold(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip(WHITE_SPACE).casefold()


@F.pandas_udf(StringType())
def unicode_fold(names: pd.Series) -> pd.Series:
    """NFC-normalised, stripped, case-folded text (Spark has no Unicode normaliser)."""
    return names.map(_nfc_fold)


def location_reconciliation(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Every distinct stored location name mapped to the code book despite case,
    spacing and Unicode-form variants."""
    per_pair = (
        df.where(F.col(STATE).isNotNull())
        .groupBy(F.col(STATE).alias("stored"), strip("LocationAbbr").alias("_abbr"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    book = locations.select(F.col("LocationAbbr").alias("matched_abbr"), F.col("LocationDesc").alias("canonical"))
    book = book.withColumn("_fold", unicode_fold("canonical"))
    joined = per_pair.withColumn("_fold", unicode_fold("stored")).join(book, "_fold", "left").drop("_fold")
    mismatch = F.col("matched_abbr").isNotNull() & ~F.equal_null(F.col("_abbr"), F.col("matched_abbr"))
    return joined.groupBy("stored", "matched_abbr", "canonical").agg(
        F.sum("_n").alias("n_rows"), F.sum(F.when(mismatch, F.col("_n")).otherwise(0)).alias("n_abbr_mismatch")
    ).select(
        "stored", "matched_abbr", "canonical",
        F.coalesce(F.col("stored") == F.col("canonical"), F.lit(False)).alias("exact"),
        "n_rows", F.col("n_abbr_mismatch").cast("bigint"),
    )


def _codes_failing(df: DataFrame, locations: DataFrame, measures: DataFrame, strata_codes: DataFrame) -> DataFrame:
    """The rows with a ``reasons`` array naming every column whose code is unknown."""
    loc = locations.select(F.col("LocationAbbr").alias("_loc_ok"))
    meas = measures.select(F.col("SubMeasureID").alias("_sub_ok"), F.col("MeasureId").alias("_book_mid"))
    strata_book = strata_codes.select("StratificationID", "category")
    out = (
        df.withColumn("_abbr", strip("LocationAbbr"))
        .withColumn("_sub", strip("SubMeasureID"))
        .withColumn("_mid", strip("MeasureId"))
        .join(loc, F.col("_abbr") == F.col("_loc_ok"), "left")
        .join(meas, F.col("_sub") == F.col("_sub_ok"), "left")
    )
    checks: list[tuple[str, Column]] = [
        ("LocationAbbr", F.col("_loc_ok").isNull()),
        ("SubMeasureID", F.col("_sub_ok").isNull()),
        ("MeasureId", ~F.coalesce(F.col("_mid") == F.col("_book_mid"), F.lit(False))),
    ]
    helper = ["_abbr", "_sub", "_mid", "_loc_ok", "_sub_ok", "_book_mid"]
    for i, (category, code_col) in enumerate(STRATA):
        ok, key = f"_s{i}_ok", f"_s{i}"
        book = strata_book.where(F.col("category") == category).select(F.col("StratificationID").alias(ok))
        out = out.withColumn(key, strip(code_col)).join(book, F.col(key) == F.col(ok), "left")
        checks.append((code_col, F.col(ok).isNull()))
        helper += [key, ok]
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return out.withColumn("reasons", F.filter(names, lambda x: x.isNotNull())).drop(*helper)


def validate_codes(df: DataFrame, locations: DataFrame, measures: DataFrame, strata_codes: DataFrame) -> Checked:
    """Rows split into those whose codes all check and the quarantine with reasons."""
    checked = _codes_failing(df, locations, measures, strata_codes)
    failing = F.size("reasons") > 0
    return Checked(checked.where(~failing).drop("reasons"), checked.where(failing))


def validate_codes_quarantine(df: DataFrame, locations: DataFrame, measures: DataFrame, strata_codes: DataFrame) -> DataFrame:
    """``(batch_id, line_no, reasons)`` for each delivered line failing a code check."""
    slim = df.select(*LINE_KEY, "LocationAbbr", "SubMeasureID", "MeasureId", *[c for _, c in STRATA])
    quarantined = validate_codes(slim, locations, measures, strata_codes).quarantined
    return quarantined.select(*LINE_KEY, "reasons").dropDuplicates(LINE_KEY)


# Code column and the text column that describes it.
CODE_TEXT_PAIRS = [
    ("LocationAbbr", "LocationDesc"),
    ("TopicId", "TopicDesc"),
    ("MeasureId", "MeasureDesc"),
    ("StratificationID1", "Gender"),
    ("StratificationID2", "Age"),
    ("StratificationID3", "Race"),
    ("StratificationID4", "Education"),
]


def code_description_conflicts(df: DataFrame) -> DataFrame:
    """Codes that appear with two or more distinct description texts."""
    items = ", ".join(f"'{c}', `{c}`, `{t}`" for c, t in CODE_TEXT_PAIRS)
    long = df.selectExpr(f"stack({len(CODE_TEXT_PAIRS)}, {items}) as (code_column, code, text)")
    per_text = long.groupBy("code_column", text_key("code").alias("code"), text_key("text").alias("text")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_code = per_text.groupBy("code_column", "code").agg(
        F.array_sort(F.collect_list("text")).alias("texts"), F.sum("_n").alias("n_rows")
    )
    return per_code.where(F.size("texts") >= 2)


def coverage_gaps(df: DataFrame, locations: DataFrame, measures: DataFrame, years: range = range(2011, 2025)) -> DataFrame:
    """Expected (YEAR, LocationAbbr, SubMeasureID) combinations with no row at all.

    The expected grid is built from the code books by exploding the (fixed, small) item
    list onto each location; the covered keys are aggregated from the data and removed
    with an anti join.
    """
    items = [r["SubMeasureID"] for r in measures.select("SubMeasureID").collect()]
    year_list = F.array(*[F.lit(str(y)) for y in years])
    item_list = F.array(*[F.lit(i) for i in items])
    grid = locations.select("LocationAbbr", F.explode(year_list).alias("YEAR")).select(
        "YEAR", "LocationAbbr", F.explode(item_list).alias("SubMeasureID")
    )
    covered = df.select(
        strip("YEAR").alias("YEAR"), strip("LocationAbbr").alias("LocationAbbr"), strip("SubMeasureID").alias("SubMeasureID")
    ).distinct()
    return grid.join(covered, ["YEAR", "LocationAbbr", "SubMeasureID"], "left_anti")


_GEO = r"^\(\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*\)$"


def parse_geolocation(df: DataFrame, locations: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Map points ``(lat, lon)`` per location code, checked against the code book."""
    geo = strip("GeoLocation")
    points = df.select(
        strip("LocationAbbr").alias("LocationAbbr"),
        F.regexp_extract(geo, _GEO, 1).alias("_lat"),
        F.regexp_extract(geo, _GEO, 2).alias("_lon"),
    ).where(geo.rlike(_GEO))
    counted = points.groupBy(
        "LocationAbbr", F.col("_lat").cast("double").alias("latitude"), F.col("_lon").cast("double").alias("longitude")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    book = locations.select(F.col("LocationAbbr").alias("_abbr"), F.col("latitude").alias("_blat"), F.col("longitude").alias("_blon"))
    near = (F.abs(F.col("latitude") - F.col("_blat")) <= tolerance) & (F.abs(F.col("longitude") - F.col("_blon")) <= tolerance)
    return counted.join(book, F.col("LocationAbbr") == F.col("_abbr"), "left").select(
        "LocationAbbr", "latitude", "longitude", "n_rows", F.coalesce(near, F.lit(False)).alias("in_codebook")
    )
