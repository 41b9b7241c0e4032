"""Where jobs that write tables put them when the caller names no location.

The shared folder comes from the session's ``spark.checkpoint.dir`` (the cluster's
reliable storage); each call gets a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster the setting must name shared storage, and a missing setting is an
    error. Only a local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/strata/{job}/{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder that is removed at the end of the block, with what was written to it."""
    path = new_dir(spark, job)
    try:
        yield path
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
