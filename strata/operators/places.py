"""Picking rows of a stored table by their keys without moving whole rows.

Every row of a Parquet table has a place: its file and its number there. Only keys and places
are shuffled to choose among rows, such as one of several copies. The chosen places come back as
bitmaps of one bit a row (12 MB for 100 million rows), in which each task looks up its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE, ROW, PLACE = "_file", "_row", "_place"

# More rows than any file holds.
_FILE_SPAN = 1 << 40


def with_places(df: DataFrame) -> DataFrame | None:
    """``df`` with the columns ``FILE`` and ``ROW``; ``None`` if it isn't read from Parquet files.

    Each row of ``df`` has to be one of the table's own: filters and new columns are fine, ``explode`` isn't."""
    try:
        return df.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        return None


def chosen_places(placed: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bitmaps of the rows that ``choose`` picks: it gets the rows with their ``PLACE``, a number, and returns a frame with those to keep."""
    names = [r[0] for r in placed.select(FILE).distinct().collect()]
    files = F.broadcast(placed.sparkSession.createDataFrame(list(enumerate(names)), f"_number bigint, {FILE} string"))
    numbered = placed.join(files, FILE).withColumn(PLACE, F.col("_number") * _FILE_SPAN + F.col(ROW)).drop(FILE, ROW, "_number")
    place = F.col(PLACE)
    row = place % _FILE_SPAN
    bits = choose(numbered).groupBy(F.floor(place / _FILE_SPAN).alias("_number"), F.bitmap_bucket_number(row).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("_bits")
    )
    return bits.join(files, "_number").select(FILE, "_bucket", "_bits")


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def flag_places(placed: DataFrame, chosen: DataFrame, flag: str) -> DataFrame:
    """``placed`` with the boolean column ``flag``, true for the chosen rows, in place of their places."""
    looked_up = placed.withColumn("_bucket", F.bitmap_bucket_number(ROW)).join(F.broadcast(chosen), [FILE, "_bucket"], "left")
    return looked_up.withColumn(flag, _is_set(F.col("_bits"), F.bitmap_bit_position(ROW))).drop(FILE, ROW, "_bucket", "_bits")


def keep_places(placed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen rows, without their places."""
    return flag_places(placed, chosen, "_chosen").where("_chosen").drop("_chosen")


def one_of_each(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Chooses the first row of each ``key``, nulls being equal."""
    return lambda rows: rows.groupBy(*key).agg(F.min(PLACE).alias(PLACE))


def drop_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """One row of each ``key``, for rows that are copies of each other if they share it."""
    placed = with_places(df)
    return df.dropDuplicates(key) if placed is None else keep_places(placed, chosen_places(placed, one_of_each(key)))
