"""Joining each event to the version of its key that was valid at the event's own time.

Events and versions are sorted together by key and time across tasks, so a key with very many
rows spreads over as many tasks as it needs. Within a task a running "last version so far"
answers its events. Only the first key of a task can have begun in an earlier one, so what
has to be carried over is a table with at most one row per task, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources import workspace


def join_as_of(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], event_time: str, version_order: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """``events`` with a struct column ``version``: the greatest of the key's ``versions`` by
    ``version_order`` whose first order column, its time, is not after the event's; null if
    there is none. Null keys equal each other. ``tasks`` sets the number of sorted parts,
    which is otherwise left to Spark.
    """
    workspace.shared_dir(events.sparkSession)
    kind = versions.select(F.struct("*").alias("version")).schema["version"].dataType
    rank = versions.select(F.struct(*version_order).alias("rank")).schema["rank"].dataType
    event = events.select(F.struct("*").alias("event")).schema["event"].dataType
    key = F.struct(*[F.col(k) for k in keys]).alias("key")
    # At one time versions come first, so an event sees what was loaded at that very moment.
    both = versions.select(
        key, F.col(version_order[0]).alias("time"), F.lit(False).alias("asks"), F.struct(*version_order).alias("rank"), F.lit(None).cast(event).alias("event"), F.struct("*").alias("version")
    ).unionByName(events.select(key, F.col(event_time).alias("time"), F.lit(True).alias("asks"), F.lit(None).cast(rank).alias("rank"), F.struct("*").alias("event"), F.lit(None).cast(kind).alias("version")))
    order = ["key", "time", "asks", "rank"]
    spread = both.repartitionByRange(tasks, *order) if tasks else both.repartitionByRange(*order)
    ordered = (
        spread.sortWithinPartitions(*order)
        .select("key", "event", "version", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
        .checkpoint(eager=True)
    )
    so_far = Window.partitionBy("part", "key").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = ordered.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where(F.col("event").isNotNull())
    carried = F.broadcast(_carried_over(ordered))
    return answered.join(carried, ["part", "key"], "left").select("event.*", F.coalesce("version", "carried").alias("version"))


def _carried_over(ordered: DataFrame) -> DataFrame:
    """The last version before each task of the key that the task begins with."""
    heads = ordered.groupBy("part").agg(F.min_by("key", "at").alias("key"))
    ends = ordered.where(F.col("version").isNotNull()).join(F.broadcast(heads.select("key").distinct()), "key", "left_semi")
    ends = ends.groupBy("part", "key").agg(F.max_by("version", "at").alias("end"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    running = heads.join(ends, ["part", "key"], "full").withColumn("carried", F.last("end", ignorenulls=True).over(before))
    return running.where(F.col("carried").isNotNull()).select("part", "key", "carried")
