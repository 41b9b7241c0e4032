"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's default parallelism, if its scan leaves over half of it idle.

    Parsing text fields is CPU work done in the task that reads the rows. A table stored
    as a few large Parquet row groups would leave most cores idle, so a narrow scan is
    round-robin repartitioned; Catalyst still prunes columns and pushes filters below
    the repartition, so only the columns a job needs are moved. A scan that already keeps
    half the cores busy (the usual case for large tables, whose splits seldom match the
    cores exactly) is returned unchanged, with no shuffle. Streaming frames are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
