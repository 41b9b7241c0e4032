"""Ordering of aggregated groups: usage descending, NaN first, null last, key ascending.

Spark orders NaN above every number, so a plain descending sort puts it first, as the
report requires. Ties are broken by the key in code-point order, which makes the order
total and every rank repeatable.

Rankings run over aggregated groups (one row per location, age band, ...), never over
raw rows. A ranking with no partition column is numbered in parallel: the groups are
range-sorted across tasks and checkpointed, and each row's rank is its position in its
sorted partition plus the number of rows in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources import workspace


def usage_order(usage: str, key: str) -> list[Column]:
    return [F.col(usage).desc_nulls_last(), F.col(key).asc()]


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number over the whole of ``df`` in ``order`` (a total order).

    ``orderBy`` range-partitions and sorts the rows across tasks; the sorted rows, with
    their task number and position, are checkpointed to the session's shared checkpoint
    folder, which fixes the order for both reads below. Per-task row counts form a table
    with one row per task, so their running offsets are computed and broadcast within a
    bound set by the partition count, not by the data.
    """
    workspace.shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return numbered.withColumn(name, rank).drop("_part", "_pos", "_offset", "_first")


def with_rank(df: DataFrame, usage: str, key: str, partition_by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add a 1-based row number by usage order within each partition (or overall)."""
    if not partition_by:
        return global_row_number(df, usage_order(usage, key), name)
    w = Window.partitionBy(*partition_by).orderBy(*usage_order(usage, key))
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, usage: str, key: str, k: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` groups by usage order, with their rank.

    Without partitions this plans as ``TakeOrderedAndProject``: each task keeps its own
    top ``k`` and only those meet in one place. Within partitions the window's rank
    filter is pushed below the shuffle as a group limit.
    """
    if not partition_by:
        head = df.orderBy(*usage_order(usage, key)).limit(k)
        # At most k rows remain, so one small window numbers them.
        return head.withColumn("rank", F.row_number().over(Window.orderBy(*usage_order(usage, key))))
    return with_rank(df, usage, key, partition_by).where(F.col("rank") <= k)


def dense_rank_by_usage(df: DataFrame, usage: str, partition_by: Sequence[str], name: str = "dense_rank") -> DataFrame:
    """Dense rank by usage descending (NaN greatest); null usage gets a null rank."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(usage).desc_nulls_last())
    return df.withColumn(name, F.when(F.col(usage).isNotNull(), F.dense_rank().over(w)).cast("int"))
