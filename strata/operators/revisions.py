"""Estimate revisions: the current version of each estimate, its history, value
changes, point-in-time reconstruction and incremental upserts.

An estimate is identified by ``ESTIMATE_KEY``; versions are ordered by load time, then
batch and line. Copies of a delivered line are collapsed first. The latest version is a
``max_by`` aggregate, which aggregates partially on the map side: even a key shared by
a large share of rows (e.g. one made of nulls) never gathers its rows in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import is_finite, parse_double, text_key
from strata.operators import places
from strata.schema import ESTIMATE_KEY, LINE_KEY, SURVEY_COLUMNS, VERSION_ORDER
from strata.sources import snapshots

DEFAULT_AS_OF = datetime(2020, 1, 1, tzinfo=timezone.utc)

# At most so many ranges of load batches are looked up among the stored lines.
LOAD_RANGES = 64


def _version_order() -> Column:
    return F.struct(*VERSION_ORDER)


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per estimate key: its newest version with all columns, plus
    ``n_versions``, the number of distinct delivered lines carrying the key."""
    cols = [c for c in df.columns if c not in ESTIMATE_KEY]
    lines = df.dropDuplicates(LINE_KEY)
    agg = lines.groupBy(*ESTIMATE_KEY).agg(
        F.max_by(F.struct(*cols), _version_order()).alias("_latest"), F.count(F.lit(1)).alias("n_versions")
    )
    return agg.select(*ESTIMATE_KEY, "_latest.*", "n_versions")


def _newest_rows(df: DataFrame, key: list[Column]) -> DataFrame | None:
    """The row with the newest version of each ``key``; only keys and versions are shuffled. ``None`` if ``df`` isn't a stored table."""
    placed = places.with_places(df)
    if placed is None:
        return None
    newest = places.chosen_places(placed, lambda rows: rows.groupBy(*key).agg(F.max_by(places.PLACE, _version_order()).alias(places.PLACE)))
    return places.keep_places(placed, newest)


def newest_versions(df: DataFrame) -> DataFrame:
    """One row per estimate key: its newest version with all columns, as ``latest_versions`` has it, without counting the versions."""
    newest = _newest_rows(df, [F.col(c) for c in ESTIMATE_KEY])
    return latest_versions(df).drop("n_versions") if newest is None else newest


def current_estimates_as_of(df: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The current-estimates table as it stood at ``as_of``: only rows loaded by then.

    The time filter is pushed into the Parquet scan.
    """
    return latest_versions(df.where(F.col("loaded_at") <= F.lit(as_of)))


def _history_window() -> Window:
    return Window.partitionBy(*ESTIMATE_KEY).orderBy(*VERSION_ORDER)


def revision_history(df: DataFrame) -> DataFrame:
    """Every distinct version of each estimate with ``version``, ``valid_from``,
    ``valid_to`` (next version's load time) and ``is_current``."""
    w = _history_window()
    lines = df.dropDuplicates(LINE_KEY)
    nxt = F.lead("loaded_at").over(w)
    return lines.select(
        "*",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("batch_id").over(w).isNull().alias("is_current"),
    )


def revision_changes(df: DataFrame) -> DataFrame:
    """Consecutive versions of an estimate whose stored value text differs."""
    w = _history_window()
    lines = df.dropDuplicates(LINE_KEY).select(*ESTIMATE_KEY, *LINE_KEY, "loaded_at", "Data_Value")
    paired = lines.select(
        *ESTIMATE_KEY,
        F.col("batch_id").alias("new_batch_id"),
        F.col("line_no").alias("new_line_no"),
        F.lag("batch_id").over(w).alias("old_batch_id"),
        F.lag("Data_Value").over(w).alias("old_value"),
        F.col("Data_Value").alias("new_value"),
        F.col("loaded_at").alias("changed_at"),
        F.row_number().over(w).alias("_version"),
    )
    changed = paired.where((F.col("_version") > 1) & ~F.equal_null(F.col("old_value"), F.col("new_value")))
    return changed.withColumn("delta", parse_double("new_value") - parse_double("old_value")).drop("_version")


def measured_estimates(df: DataFrame) -> DataFrame:
    """``value`` and standard error ``se`` of the current version of each estimate, where the
    value is finite and the error finite and positive; no older version takes the place of others."""
    current = latest_versions(df.select(*ESTIMATE_KEY, *LINE_KEY, "loaded_at", "Data_Value", "Data_Value_Std_Err"))
    measured = current.select(*ESTIMATE_KEY, parse_double("Data_Value").alias("value"), parse_double("Data_Value_Std_Err").alias("se"))
    return measured.where(is_finite(F.col("value")) & is_finite(F.col("se")) & (F.col("se") > 0))


def yearly_estimates(df: DataFrame) -> DataFrame:
    """The measured estimates whose YEAR is a single year of four digits."""
    return measured_estimates(df).where(F.col("YEAR").rlike(r"\A[0-9]{4}\z"))


def significant_changes(df: DataFrame, z_bound: float = 1.959964) -> DataFrame:
    """Changes of each current estimate from its counterpart of the year before, with the
    difference in units of both standard errors: real changes lie beyond ``z_bound``.

    After the latest version is taken, a group of the window holds one row per year.
    """
    year = F.col("YEAR").cast("int")
    w = Window.partitionBy(*[c for c in ESTIMATE_KEY if c != "YEAR"]).orderBy(year)
    before = [F.lag(c).over(w).alias(name) for c, name in ((year, "_year"), (F.col("value"), "prev_value"), (F.col("se"), "_prev_se"))]
    paired = yearly_estimates(df).select("*", *before).where(F.col("_year") == year - 1)
    z = (F.col("value") - F.col("prev_value")) / F.sqrt(F.col("se") * F.col("se") + F.col("_prev_se") * F.col("_prev_se"))
    direction = F.when(F.col("z") > z_bound, "up").when(F.col("z") < -z_bound, "down").otherwise("none")
    return paired.withColumn("z", z).select(*ESTIMATE_KEY, "value", "prev_value", "z", direction.alias("direction"))


def merge_uploaded_lines(loaded: DataFrame, uploaded: DataFrame) -> DataFrame:
    """The estimate table with uploaded survey lines merged in: one row per estimate key.

    ``loaded`` has the landing table's columns; ``uploaded`` has ``upload_id``, ``line_no``,
    ``uploaded_at`` and the survey fields. Fields are compared and returned stripped, null
    as the empty string. The newest version of a key wins; at one time an uploaded line goes
    before a loaded row, then the greatest source and line. ``outcome`` tells whether the
    version was ``kept`` from the table, ``replaced`` one there, or was ``added``. Merging an
    upload again gives the same table.

    Outdated rows of a stored table are left out first, by their keys alone.
    """
    fields = {c: text_key(c) for c in SURVEY_COLUMNS}
    newest_loaded = _newest_rows(loaded, [fields[c].alias(c) for c in ESTIMATE_KEY])
    loaded = loaded if newest_loaded is None else newest_loaded

    def versions(df: DataFrame, changed_at: str, source: str, is_upload: bool) -> DataFrame:
        lineage = {"changed_at": F.col(changed_at), "is_upload": F.lit(is_upload), "source_id": F.col(source), "line_no": F.col("line_no").cast("bigint")}
        return df.select(*[value.alias(name) for name, value in (lineage | fields).items()])

    both = versions(loaded, "loaded_at", "batch_id", False).unionByName(versions(uploaded, "uploaded_at", "upload_id", True))
    rest = [c for c in SURVEY_COLUMNS if c not in ESTIMATE_KEY]
    order = ["changed_at", "is_upload", "source_id", "line_no"]
    newest = both.groupBy(*ESTIMATE_KEY).agg(
        F.max_by(F.struct(*order, *rest), F.struct(*order)).alias("_newest"), F.bool_and("is_upload").alias("_new_key")
    )
    outcome = F.when(~F.col("_newest.is_upload"), "kept").when(F.col("_new_key"), "added").otherwise("replaced")
    return newest.select(
        *ESTIMATE_KEY, outcome.alias("outcome"), *[f"_newest.{c}" for c in ("changed_at", "source_id", "line_no")], *[f"_newest.{c}" for c in rest]
    )


def new_lines(batch: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Each delivered line of ``batch`` once, without those whose keys ``applied`` holds."""
    lines = batch.dropDuplicates(LINE_KEY)
    return lines if applied is None else lines.join(applied, LINE_KEY, "left_anti")


def _near_loads(batch: DataFrame) -> Column:
    """Whether a stored line lies close to the loads of ``batch``, by at most ``LOAD_RANGES`` ranges of ``batch_id``."""
    low, high = batch.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // LOAD_RANGES + 1
    ranges = batch.groupBy(F.floor((F.col("batch_id") - low) / width)).agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high"))
    return reduce(lambda x, y: x | y, [F.col("batch_id").between(r["low"], r["high"]) for r in ranges.collect()])


def applied_lines(spark: SparkSession, root: str, batch: DataFrame, version: int) -> DataFrame | None:
    """Keys of the lines that versions below ``version`` of the table at ``root`` hold.

    Only stored lines close to the batch's own loads are read: loads come roughly in order, so the statistics of
    the Parquet files rule out most of the table, and a single late load adds only a range of its own.
    """
    if snapshots.latest_version(spark, root, below=version) is None:
        return None
    stored = spark.read.schema("batch_id bigint, line_no bigint, v int").parquet(root)
    return stored.where((F.col("v") < version) & _near_loads(batch)).select(*LINE_KEY)


def read_current(spark: SparkSession, target: str, counted: bool = True) -> DataFrame | None:
    """The current version of every estimate in the table that ``merge_into_table`` keeps at ``target``; ``None`` before its first line.
    Counting the versions of each (``n_versions``) can be left out, which spares a shuffle of all lines."""
    if snapshots.latest_version(spark, target) is None:
        return None
    lines = spark.read.parquet(target).drop("v")
    return latest_versions(lines) if counted else newest_versions(lines)


def merge_into_table(spark: SparkSession, batch: DataFrame, target: str, version: int | None = None) -> int:
    """Bring ``batch`` into the table of estimate lines at ``target``; returns the version written.

    Lines are only ever added, as plain Parquet in a folder per merge; which version of an estimate is
    the current one is found on reading, by load time, batch and line, and so are copies. So batches may come in any
    order and more than once. A replayed micro-batch passes its own ``version``, whose folder is then written anew.
    """
    if version is None:
        version = (snapshots.latest_version(spark, target) or 0) + 1
    snapshots.write_version(batch, target, version)
    return version
