"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from compare import same_rows
from table_paths import data
from strata.plans import estimates
from strata.plans.reference import reference_sql

TABLES = ["estimate_rows", "location_codes", "measure_codes", "stratum_codes", "column_dictionary"]
SQL = reference_sql()


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def cons():
    return {}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, cons, name, folder_name):
    folder = data(folder_name)
    con = cons.setdefault(folder, _duck(folder))
    job = getattr(estimates, name)
    df = job(spark, folder)
    res = con.execute(SQL[name])
    assert [c[0] for c in res.description] == df.columns
    ok, msg = same_rows([tuple(r) for r in df.collect()], res.fetchall())
    assert ok, msg
