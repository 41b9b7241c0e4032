"""CSV export of estimate rows in the survey layout, partitioned by YEAR, and the
matching reader that gives every text back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.schema import ESTIMATE_COLUMNS, LINEAGE_COLUMNS, SURVEY_COLUMNS

# Quoting shared by writer and reader: fields holding a comma, a quote or a line break
# are enclosed in double quotes, with inner quotes doubled.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


NO_TEXT = "(empty)"  # folder of rows whose YEAR is the empty text; those without a YEAR have Spark's folder for nulls


def by_year(df: DataFrame) -> DataFrame:
    """``df`` with a column ``year_folder`` to partition stored files by, dealt out for writing them.

    Spark chooses the number of tasks by size: a large year is split over several files of
    about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each, small years share a task.
    """
    folder = F.when(F.col("YEAR") == "", NO_TEXT).otherwise(F.col("YEAR"))
    return df.withColumn("year_folder", folder).hint("rebalance", "year_folder")


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write the 31 survey fields then the lineage, as CSV folders ``year_folder=<value>``.

    YEAR itself stays in the files, so an empty one is read back as written. An empty and
    a missing YEAR have folders of their own.

    Surrounding white space is kept (Spark trims it on write by default); null fields are
    written empty; each file starts with a header line. ``compression`` is Spark's name of a
    codec, such as ``gzip``; the reader tells it by the file names.
    """
    (
        by_year(df.select(*SURVEY_COLUMNS, *LINEAGE_COLUMNS))
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, compression=compression)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .partitionBy("year_folder")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back: texts as written, empty and null fields as ``""``."""
    fields = [StructField(c, StringType()) for c in [*SURVEY_COLUMNS, "batch_id", "line_no", "loaded_at"]]
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(StructType(fields))
        .csv(path)
    )
    texts = {c: F.coalesce(F.col(c), F.lit("")) for c in SURVEY_COLUMNS}
    return df.withColumns(texts).select(
        F.col("batch_id").cast("bigint"),
        F.col("line_no").cast("bigint"),
        F.to_timestamp("loaded_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("loaded_at"),
        *SURVEY_COLUMNS,
    ).select(*ESTIMATE_COLUMNS)
