"""Parquet folders numbered by micro-batch.

Each write makes one folder ``root/v=<n>``, with new lines or with a small result as a whole. It counts
once Spark's ``_SUCCESS`` marker exists, so after a job that dies mid-write the folder before it is still
the latest. Writing version ``n`` again overwrites it, which makes a retried
micro-batch (same epoch, same version) idempotent. Listing uses Hadoop's file system
layer, so the root may be on any file system Spark can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete snapshot versions under ``root``, ascending."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Newest complete version, optionally only among versions below ``below``."""
    vs = [v for v in versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}")


def read_latest(spark: SparkSession, root: str, schema: str | None = None, below: int | None = None) -> DataFrame | None:
    """The newest complete snapshot, or ``None`` (or an empty frame of ``schema``)."""
    v = latest_version(spark, root, below)
    if v is not None:
        return read_version(spark, root, v)
    return spark.createDataFrame([], schema) if schema is not None else None


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as snapshot ``version`` (overwriting an incomplete or earlier try)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={version}")
