"""Readers for the stored tables of a survey data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.partitioning import spread


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def estimate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landing table of delivered estimate lines: lineage plus the 31 text fields,
    spread over the cores when the stored table has few row groups."""
    return spread(read_table(spark, folder, "estimate_rows"))


def csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV files, one row per upload with its raw bytes in ``content``,
    spread over the cores when the stored table has few row groups."""
    return spread(read_table(spark, folder, "csv_uploads"))


def column_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "column_dictionary")


def location_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "location_codes")


def measure_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measure_codes")


def stratum_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stratum_codes")
