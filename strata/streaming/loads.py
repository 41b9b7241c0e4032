"""Structured Streaming jobs over the stream of estimate loads and uploads.

Every job reads new files of a landing folder as micro-batches, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point: a restart resumes from
the last committed micro-batch, and sinks are written so that replaying a micro-batch
changes nothing (the file sink's commit log, or snapshot versions numbered by epoch).

Rows may arrive late, long after newer loads; no job drops rows for lateness, so none
uses a watermark. Delivered lines are told from repeats by comparing a micro-batch with the
stored lines of its own load batches, so no state grows with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.text import parse_double, strip, text_key
from strata.operators import places
from strata.operators.revisions import applied_lines, merge_into_table, new_lines
from strata.operators.usage import weighted_mean
from strata.schema import GENDER, LINE_KEY, REPORT_GENDERS, SIZE, STATE, VALUE
from strata.sources import payloads, snapshots


def read_landing(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, optionally a few files per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows,
    then stop; progress is saved in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _run_batches(stream: DataFrame, apply: Callable[[DataFrame, int], object], checkpoint: str) -> StreamingQuery:
    """Call ``apply`` with each micro-batch and its version (from 1). A replayed micro-batch
    comes with its old version."""
    return _run(stream.writeStream.foreachBatch(lambda batch, epoch_id: apply(batch, epoch_id + 1)), checkpoint)


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept by the executors for the time of the block, which reads it repeatedly."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ingest_deduplicated(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append each delivered line once to the Parquet table at ``target``.

    Each micro-batch adds one partition ``v`` with the lines that no earlier one holds, so a
    repeat is dropped whenever it arrives; a replayed micro-batch writes its partition anew.
    Of lines that come from Parquet files, only the keys are kept and shuffled to find the new ones.
    """
    placed = places.with_places(stream)

    def append(batch: DataFrame, version: int) -> None:
        with _kept(batch) as lines:
            snapshots.write_version(new_lines(lines, applied_lines(lines.sparkSession, target, lines, version)), target, version)

    def append_placed(batch: DataFrame, version: int) -> None:
        with _kept(batch.select(*LINE_KEY, places.FILE, places.ROW)) as keys:
            applied = applied_lines(keys.sparkSession, target, keys, version)
            first = places.one_of_each(LINE_KEY)
            new = places.chosen_places(keys, lambda rows: first(rows) if applied is None else first(rows).join(applied, LINE_KEY, "left_anti"))
            snapshots.write_version(places.keep_places(batch, new), target, version)

    return _run_batches(stream, append, checkpoint) if placed is None else _run_batches(placed, append_placed, checkpoint)


def _snapshot_writer(root: str, build: Callable[[DataFrame, int], DataFrame]):
    """foreachBatch function writing ``build(batch, version)`` as snapshot epoch + 1."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        snapshots.write_version(build(batch, version), root, version)
    return write


def merge_current_estimates(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Upsert each micro-batch into the current-estimates table at ``target``, which
    ``revisions.read_current`` reads. A late, older version never replaces a newer one."""
    return _run_batches(stream, lambda batch, version: merge_into_table(batch.sparkSession, batch, target, version), checkpoint)


def running_usage_by_state(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Per-location weighted usage over distinct delivered lines, kept current.

    Each micro-batch adds the sums of its new clean lines to the stored sums per location:
    ``target/usage`` holds a snapshot of the small result per micro-batch, ``target/lines`` the
    keys of the lines counted.
    """
    lines = stream.select(*LINE_KEY, text_key(STATE).alias(STATE), parse_double(VALUE).alias("_v"), parse_double(SIZE).alias("_w"))
    clean = lines.where(F.col("_v").isNotNull() & F.col("_w").isNotNull())

    def add(batch: DataFrame, version: int) -> None:
        with _kept(batch) as lines:
            add_lines(lines, version)

    def add_lines(batch: DataFrame, version: int) -> None:
        spark = batch.sparkSession
        fresh = new_lines(batch, applied_lines(spark, f"{target}/lines", batch, version))
        snapshots.write_version(fresh.select(*LINE_KEY), f"{target}/lines", version)
        sums = fresh.select(STATE, (F.col("_v") / 100 * F.col("_w")).alias("users"), F.col("_w").alias("respondents"), F.lit(1).cast("bigint").alias("n_clean"))
        before = snapshots.read_latest(spark, f"{target}/usage", below=version)
        if before is not None:
            sums = sums.unionByName(before.select(*sums.columns))
        total = sums.groupBy(STATE).agg(*[F.sum(c).alias(c) for c in ("users", "respondents", "n_clean")])
        usage = weighted_mean(F.col("users"), F.col("respondents")).alias("usage")
        snapshots.write_version(total.select(STATE, usage, "n_clean", "users", "respondents"), f"{target}/usage", version)

    return _run_batches(clean, add, checkpoint)


def load_day(ts: F.Column) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def gender_counts_by_load_day(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Rows per load day and report gender, every row counted, late rows included."""
    gender = strip(GENDER)
    agg = stream.groupBy(load_day(F.col("loaded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_all"), *[F.count_if(gender == g).alias(g) for g in REPORT_GENDERS]
    )

    def build(batch: DataFrame, version: int) -> DataFrame:
        pairs = ", ".join(f"'{g}', `{g}`" for g in REPORT_GENDERS)
        return batch.selectExpr("day", f"stack({len(REPORT_GENDERS)}, {pairs}) as (gender, n_rows)", "n_all")

    writer = agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(target, build))
    return _run(writer, checkpoint)


def upload_status_stream(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append one status row per arriving upload (no state: each upload is one row)."""
    status = payloads.input_status(stream)
    return _run(status.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
