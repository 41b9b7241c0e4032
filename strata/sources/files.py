"""A folder of survey CSV files read as one data set, any number and size of files.

Spark's text source does the heavy lifting: it splits large files across tasks and
ends lines at LF, CRLF or CR. Invalid UTF-8 is repaired to U+FFFD in the JVM. The one
step Spark has no operator for is *drop the first line of each file*: a file's first
line is the first row of the split that starts at offset 0, so a single ordered pass
over each task's rows finds it. That pass runs as ``mapInPandas`` over Arrow batches,
with no shuffle and no second scan; it only decides which rows to drop.

Each remaining line is then split in the plain dialect by ``strata.sources.payloads``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.text import strip
from strata.schema import N_FIELDS, SURVEY_COLUMNS
from strata.sources.payloads import Parsed, bind_survey_columns, split_fields

_LINE_SCHEMA = "file_name string, line string"


def _drop_first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop the first row of every file whose split starts at offset 0.

    Rows of one split arrive in file order, so the first row seen for such a file in this
    task is its first line.
    """
    seen: set[str] = set()
    for pdf in batches:
        starts = pdf[pdf["_start"] == 0]
        firsts = starts.drop_duplicates("_path")
        firsts = firsts[~firsts["_path"].isin(seen)]
        seen.update(firsts["_path"])
        keep = pdf.drop(index=firsts.index)
        yield keep[["file_name", "line"]]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` for every data line of every file under ``path``.

    The first line of each file is dropped, whatever it holds; empty lines are skipped;
    repeated lines give repeated rows. Zero-byte and header-only files give no row. The
    result does not depend on how the files are split across tasks.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path)
    lines = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.make_valid_utf8("value").alias("line"),
    )
    kept = lines.mapInPandas(_drop_first_lines, _LINE_SCHEMA)
    return kept.where(F.col("line") != "")


def file_upload_id(file_name: str = "file_name") -> F.Column:
    """Numeric id of a file named ``<id>`` or ``<id>.<ext>``."""
    return F.regexp_extract(F.col(file_name), r"^([0-9]+)", 1).cast("bigint")


def read_quoted(spark: SparkSession, path: str) -> DataFrame:
    """Survey rows of every file under ``path`` in the ``quoted`` dialect.

    Spark's CSV reader with the 31-column positional schema and standard quoting (a
    doubled quote inside a quoted field stands for one). It pads short lines with empty
    fields and drops extra ones; values are stripped and never null.
    """
    schema = StructType([StructField(c, StringType()) for c in SURVEY_COLUMNS])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        *[F.coalesce(strip(c), F.lit("")).alias(c) for c in SURVEY_COLUMNS],
    )


def parse_files(spark: SparkSession, path: str, descriptions: Mapping[str, str] | None = None, dialect: str = "plain") -> Parsed:
    """Survey rows of every file under ``path`` plus the rejected short lines.

    Rows carry ``file_name``; rejects carry ``file_name``, ``n_fields`` and the raw line.
    The ``quoted`` dialect reads through Spark's CSV reader, which pads short lines, so
    it rejects nothing.
    """
    if dialect == "quoted":
        no_rejects = spark.createDataFrame([], "file_name string, n_fields int, line string")
        return Parsed(read_quoted(spark, path), no_rejects)
    lines = read_lines(spark, path)
    tokenized = split_fields(lines.withColumn("raw", F.col("line")))
    rows = bind_survey_columns(tokenized, descriptions, keep=("file_name",)).rows
    rejects = tokenized.where(F.col("n_fields") < N_FIELDS).select("file_name", "n_fields", F.col("raw").alias("line"))
    return Parsed(rows, rejects)
