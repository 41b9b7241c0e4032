"""The plain-text survey report, as a table of numbered lines.

Lines are assembled per report from the figures table of ``strata.plans.analysis``,
which holds at most 2k + 4 rows per report, so gathering one report's lines into an
array is bounded by ``k``, never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import usage_line
from strata.schema import REPORT_GENDERS

STATE_HEADING = "Top 10 States by Average Percentage of Usage"
AGE_HEADING = "Overview of Percentage Usage by Age:"
EMPTY_UPLOAD = "Uploaded CSV is empty."
NO_DATA_ROWS = "No data rows present in the CSV."


def format_usage_lines(ranked: DataFrame, key: str = "key", usage: str = "usage") -> DataFrame:
    """Replace ``key`` and ``usage`` by the report line ``- <key>: <p>%``."""
    return ranked.withColumn("line", usage_line(F.col(key), F.col(usage))).drop(key, usage)


def _ranked_lines(section: str) -> Column:
    items = F.collect_list(
        F.when(F.col("section") == section, F.struct("rank", usage_line(F.col("label"), F.col("usage")).alias("line")))
    )
    lines = F.transform(F.array_sort(items), lambda x: x["line"])
    # An empty ranking prints a lone dash and space.
    return F.when(F.size(lines) == 0, F.array(F.lit("- "))).otherwise(lines)


def report_lines(figures: DataFrame, group_by: Sequence[str] = (), upload_messages: bool = False) -> DataFrame:
    """``([group...,] line_no, line)`` for each report in the figures table.

    With ``upload_messages`` the figures carry a ``lines`` row per group (all lines of an
    upload): a group with no line reports only ``Uploaded CSV is empty.`` and one with a
    single line only ``No data rows present in the CSV.``. Everything is decided in the
    same per-report aggregation, so the figures are read once.
    """
    group_by = list(group_by)

    def count_of(section: str, label: str | None = None) -> Column:
        cond = F.col("section") == section
        if label is not None:
            cond = cond & (F.col("label") == label)
        return F.coalesce(F.max(F.when(cond, F.col("n_rows"))), F.lit(0)).cast("string")

    report = F.concat(
        F.array(
            F.concat(F.lit("Number of rows in data set: "), count_of("total")),
            *[F.concat(F.lit(f"- {g} gender count: "), count_of("gender", g)) for g in REPORT_GENDERS],
            F.lit("    "),
            F.lit(STATE_HEADING),
        ),
        _ranked_lines("state"),
        F.array(F.lit(""), F.lit(AGE_HEADING)),
        _ranked_lines("age"),
    )
    if upload_messages:
        n_lines = F.max(F.when(F.col("section") == "lines", F.col("n_rows")))
        report = (
            F.when(n_lines == 0, F.array(F.lit(EMPTY_UPLOAD)))
            .when(n_lines == 1, F.array(F.lit(NO_DATA_ROWS)))
            .otherwise(report)
        )
    per_report = figures.groupBy(*group_by).agg(report.alias("_lines"))
    return per_report.select(*group_by, F.posexplode("_lines").alias("_pos", "line")).select(
        *group_by, (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def upload_report_lines(figures: DataFrame) -> DataFrame:
    """Per-upload report lines, with the fixed messages for empty and header-only uploads.

    ``figures`` must carry the per-upload ``lines`` rows of ``survey_figures(kept=...)``.
    """
    return report_lines(figures, ["upload_id"], upload_messages=True)


def report_text(lines: DataFrame) -> str:
    """One report's lines joined by line breaks, with no final line break.

    Collects the lines to the driver: a report has at most 2k + 8 lines.
    """
    rows = lines.select("line_no", "line").orderBy("line_no").collect()
    return "\n".join(r["line"] for r in rows)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as one UTF-8 file at ``path`` through Hadoop's file system layer,
    so any path Spark can write (local, HDFS, object stores) works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_report(spark: SparkSession, lines: DataFrame, path: str) -> str:
    """Render one report and store it as a single text file without final newline."""
    text = report_text(lines)
    write_text_file(spark, path, text)
    return text


def write_reports_by(lines: DataFrame, group: str, path: str) -> None:
    """Store one text file per report, in folders ``<group>=<value>`` under ``path``.

    Each report's lines are gathered in line order in one row (bounded by ``k``) and the
    rows are hash-partitioned by the group, so every report is written by one task.
    """
    texts = lines.groupBy(group).agg(
        F.concat_ws("\n", F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]))
        .alias("value")
    )
    texts.repartition(group).write.mode("overwrite").partitionBy(group).text(path)
