"""Row-level cleaning of the estimate table: measure parsing, gender filter, dedupe.

Every function here is a narrow transformation (no shuffle) except
``dedupe_delivered_lines``, which shuffles the keys of the delivered lines.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import parse_double, strip, text_key
from strata.operators.places import drop_copies
from strata.schema import GENDER, LINE_KEY, SIZE, VALUE

Split = namedtuple("Split", ["kept", "rejected"])


def coerce_measures(df: DataFrame) -> DataFrame:
    """Replace ``Data_Value`` and ``Sample_Size`` text by doubles, in place.

    Text that does not read as a number becomes null; every row is kept and the job never
    fails on bad text.
    """
    return df.withColumns({VALUE: parse_double(VALUE), SIZE: parse_double(SIZE)})


def is_clean() -> F.Column:
    """Both measures parsed (apply after ``coerce_measures``)."""
    return F.col(VALUE).isNotNull() & F.col(SIZE).isNotNull()


def drop_invalid_measures(df: DataFrame) -> DataFrame:
    """The clean table: rows whose value and sample size both parse, as doubles.

    Only nulls are dropped; NaN, infinities, negative sizes and values over 100 stay.
    """
    return coerce_measures(df).where(is_clean())


def split_clean(df: DataFrame) -> Split:
    """Coerced rows split into the clean table and the rows set aside, with a reason.

    Rejected rows keep their stored text and gain ``reason``: ``value``, ``size`` or
    ``both``, naming the measures that failed to parse.
    """
    v, w = parse_double(VALUE), parse_double(SIZE)
    reason = F.when(v.isNull() & w.isNull(), "both").when(v.isNull(), "value").when(w.isNull(), "size")
    rejected = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return Split(drop_invalid_measures(df), rejected)


def filter_gender(df: DataFrame, gender: str = "Male") -> DataFrame:
    """Rows whose stripped Gender equals ``gender`` exactly (case-sensitive).

    Columns, Gender included, are returned as stored; a null Gender never matches.
    """
    return df.where(strip(GENDER) == F.lit(gender))


def project_measures(df: DataFrame, key_column: str = "LocationDesc") -> DataFrame:
    """Clean rows narrowed to ``(key, Data_Value, Sample_Size)``; repeats are kept."""
    clean = drop_invalid_measures(df.select(key_column, VALUE, SIZE))
    return clean.select(text_key(key_column).alias("key"), VALUE, SIZE)


def dedupe_delivered_lines(df: DataFrame) -> DataFrame:
    """One row per delivered line ``(batch_id, line_no)``.

    Copies of a line are equal in every column, so any one stands for them; revisions of
    an estimate come in other batches and all stay. Of a stored table only the line keys are
    shuffled, not the lines.
    """
    return drop_copies(df, LINE_KEY)


def distinct_measures(df: DataFrame, key_column: str) -> DataFrame:
    """Distinct ``(key, Data_Value, Sample_Size)`` triples of the clean rows.

    Spark normalises floating-point grouping keys, so NaN equals NaN and 0.0 equals
    -0.0 here. The distinct runs as a hash aggregate with a map-side partial step.
    """
    return project_measures(df, key_column).withColumnRenamed("key", key_column).distinct()


def preview_distinct(df: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable preview: the first ``n`` distinct triples per key column, ordered by
    key, value and size (NaN above every number), numbered from 1.

    Each section is a top-``n`` (``TakeOrderedAndProject``): tasks keep their own first
    ``n`` rows, so only ``n`` rows per task meet in one place.
    """
    parts = []
    for section, key in (("state", "LocationDesc"), ("age", "Age")):
        triples = distinct_measures(df, key).withColumnRenamed(key, "key")
        head = triples.orderBy("key", VALUE, SIZE).limit(n)
        numbered = head.withColumn(
            "row_no", F.row_number().over(Window.orderBy("key", VALUE, SIZE)).cast("int")
        )
        parts.append(numbered.select(F.lit(section).alias("section"), "row_no", "key", VALUE, SIZE))
    return parts[0].unionByName(parts[1])
