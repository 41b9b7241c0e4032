"""The two CSV dialects a survey line can be read in, and where they disagree.

*plain* splits at every comma, as the survey job always did; *quoted* is standard CSV,
where a field enclosed in double quotes may hold commas and a doubled quote stands for
one quote. Fields whose text contains commas shift every later field in the plain
dialect, which can move a line's value, size, gender or age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.csv_fields import quoted_split
from strata.functions.text import strip
from strata.schema import SURVEY_COLUMNS
from strata.sources.payloads import data_lines, payload_lines

# Fields the survey report reads, by 1-based position.
REPORT_FIELDS = [(3, "LocationDesc"), (11, "Data_Value"), (17, "Sample_Size"), (18, "Gender"), (20, "Age")]
assert all(SURVEY_COLUMNS[i - 1] == name for i, name in REPORT_FIELDS)


def dialect_disagreement(uploads: DataFrame) -> DataFrame:
    """``(upload_id, pos, plain_fields, quoted_fields, differs)`` for every data line whose
    report fields differ between the dialects; ``differs`` lists them in field order."""
    lines = data_lines(payload_lines(uploads))
    both = lines.select(
        "upload_id",
        "pos",
        F.transform(F.split("line", ",", -1), strip).alias("_plain"),
        F.transform(quoted_split("line"), strip).alias("_quoted"),
    )
    names = F.array(*[
        F.when(
            ~F.equal_null(F.try_element_at("_plain", F.lit(i)), F.try_element_at("_quoted", F.lit(i))), F.lit(name)
        )
        for i, name in REPORT_FIELDS
    ])
    differs = F.filter(names, lambda x: x.isNotNull())
    return both.select(
        "upload_id",
        "pos",
        F.size("_plain").cast("int").alias("plain_fields"),
        F.size("_quoted").cast("int").alias("quoted_fields"),
        differs.alias("differs"),
    ).where(F.size("differs") > 0)
