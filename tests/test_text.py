"""Text rules: stripping, number parsing, label folding and percentage printing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.functions.text import fold_label, four_digit_year, parse_double, percent_text, strip, text_key, usage_line

PARSES = [
    (" 8.5 ", 8.5), ("\t1e1 ", 10.0), ("1.5", 1.5), ("1e2", 100.0), ("+5", 5.0), (".5", 0.5), ("5.", 5.0),
    ("-3", -3.0), ("2.5E1", 25.0), ("523.0", 523.0), ("+7", 7.0), ("-1.0", -1.0),
    ("12,5", None), ("1,234", None), ("12.3%", None), ("n/a", None), ("NA", None), ("*", None), ("~", None),
    ("--", None), ("N/A", None), ("", None), (None, None), ('"5"', None), ("1d", None), ("1f", None),
    ("0x1p3", None), ("1_000", None), ("1e", None), (".", None), ("e1", None),
]


@pytest.mark.parametrize("text,expected", PARSES)
def test_parse_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_double("s").alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize("text,kind", [("NaN", "nan"), ("nan", "nan"), ("-nan", "nan"), ("Infinity", "inf"),
                                       ("-infinity", "-inf"), ("INFINITY", "inf"), ("inf", "inf")])
def test_parse_special_values(spark, text, kind):
    got = spark.createDataFrame([(text,)], "s string").select(parse_double("s").alias("v")).first()["v"]
    if kind == "nan":
        assert math.isnan(got)
    else:
        assert got == float(kind)


def test_strip_and_key(spark):
    # Made-up labels padded with tab, no-break space and an em space.
    rows = [("\tMale ",), ("  Female ",), (None,), ("",)]
    got = spark.createDataFrame(rows, "s string").select(strip("s").alias("a"), text_key("s").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("Male", "Male"), ("Female", "Female"), (None, ""), ("", "")]


def test_fold_label(spark):
    rows = [(" ALL   Ages\t",), ("male",), (None,)]
    got = [r.f for r in spark.createDataFrame(rows, "s string").select(fold_label("s").alias("f")).collect()]
    assert got == ["all ages", "male", None]


def test_four_digit_year(spark):
    rows = [(" 2019 ",), ("2016-2017",), ("",), (None,), ("19",)]
    got = [r.y for r in spark.createDataFrame(rows, "s string").select(four_digit_year("s").alias("y")).collect()]
    assert got == [2019, None, None, None, None]


@pytest.mark.parametrize("usage,text", [
    (0.0625, "6.3"), (0.1225, "12.3"), (0.14, "14.0"), (0.094, "9.4"), (1.0, "100.0"), (0.0, "0.0"),
    (float("nan"), "NaN"), (float("inf"), "Infinity"), (12345.678, "1234567.8"),
])
def test_percent_text(spark, usage, text):
    got = spark.createDataFrame([(usage,)], "u double").select(percent_text(F.col("u")).alias("p")).first()["p"]
    assert got == text


def test_usage_line(spark):
    rows = [("a%b", 0.5), ("Guam", None), ("%s %d", 0.15)]
    got = [r.l for r in spark.createDataFrame(rows, "k string, u double").select(usage_line(F.col("k"), F.col("u")).alias("l")).collect()]
    assert got == ["- a%b: 50.0%", "- Guam: n/a", "- %s %d: 15.0%"]
