"""CSV export by YEAR reads back losslessly."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from table_paths import data
from strata.operators import cleaning, export
from strata.plans import estimates
from strata.schema import ESTIMATE_COLUMNS, SURVEY_COLUMNS


def test_round_trip(spark, tmp_path):
    est = spark.read.parquet(data("odd") + "/estimate_rows.parquet")
    src = cleaning.dedupe_delivered_lines(est)
    out = str(tmp_path / "csv")
    export.export_csv(src, out)
    back = export.read_exported_csv(spark, out)
    assert back.columns == ESTIMATE_COLUMNS
    want = {(r.batch_id, r.line_no): tuple("" if r[c] is None else r[c] for c in SURVEY_COLUMNS) + (r.loaded_at,)
            for r in src.collect()}
    got = {(r.batch_id, r.line_no): tuple(r[c] for c in SURVEY_COLUMNS) + (r.loaded_at,) for r in back.collect()}
    assert back.count() == src.count()
    assert got == want
    assert {r.YEAR for r in back.where("YEAR = ''").collect()} == {""}  # an empty year stays empty
    header = next(Path(out).glob("year_folder=*/*.csv")).read_text().splitlines()[0]
    assert header == ",".join([*SURVEY_COLUMNS, "batch_id", "line_no", "loaded_at"])


def test_large_years_are_split_and_odd_ones_kept_apart(spark, tmp_path):
    years = F.when(F.col("id") < 10, None).when(F.col("id") < 30, "").when(F.col("id") < 60, "2011").otherwise("2012")
    texts = {c: F.sha2(F.concat(F.lit(c), F.col("id").cast("string")), 256) for c in SURVEY_COLUMNS}
    rows = spark.range(0, 20_000, 1, 8).withColumns(texts | {"YEAR": years}).select(
        F.lit(1).cast("bigint").alias("batch_id"), F.col("id").alias("line_no"), F.current_timestamp().alias("loaded_at"), *SURVEY_COLUMNS
    )
    out = tmp_path / "csv"
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        export.export_csv(rows, str(out))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    folders = {p.name.split("=")[1]: list(p.glob("*.csv")) for p in out.glob("year_folder=*")}
    assert set(folders) == {"__HIVE_DEFAULT_PARTITION__", "(empty)", "2011", "2012"}
    assert len(folders["2012"]) > 2 and all(len(folders[y]) == 1 for y in ("(empty)", "2011"))
    lines = lambda year: sum(len(p.read_text().splitlines()) - 1 for p in folders[year])
    assert [lines(y) for y in ("__HIVE_DEFAULT_PARTITION__", "(empty)", "2011", "2012")] == [10, 20, 30, 19_940]
    assert export.read_exported_csv(spark, str(out)).count() == 20_000


def test_clean_table_keeps_an_empty_year(spark, odd, tmp_path):
    estimates.write_clean_estimates(spark, odd, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "clean"))
    kept = cleaning.split_clean(spark.read.parquet(f"{odd}/estimate_rows.parquet")).kept
    years = lambda df: Counter(r.YEAR for r in df.select("YEAR").collect())
    assert years(stored) == years(kept)
