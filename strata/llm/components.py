"""Connected components of a graph given as a table of links, by repeated joins; nothing is gathered on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.workspace import new_dir


def stored(df: DataFrame, name: str, session: SparkSession | None = None) -> DataFrame:
    """The table written to the shared folder and read again, in the session given or its own; this cuts its lineage."""
    folder = new_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return (session or df.sparkSession).read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest node) of every node in `links` (columns a and b, no nulls).

    Each round ties every node's greater neighbours, then its smaller ones, to the smallest neighbour. Stars need two rounds,
    chains a number that grows with the logarithm of their length. A node with very many neighbours is only ever met by
    partial aggregates and joins that Spark can split."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("other")).select("a", F.least("a", "other").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct()
        edges = stored(small, "links")
    nodes = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
