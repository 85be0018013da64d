"""Each query with reference SQL gives the same rows as that SQL run by DuckDB."""

import os

import duckdb
import pytest

from tests.helpers import diff, duck_rows, rows_of
from vaultforge.plans import history, loading, maintenance, staging_jobs, stored_vault, views
from vaultforge.plans.oracle import ORACLE_SQL

MODULES = (staging_jobs, loading, views, history, maintenance, stored_vault)
TABLES = (
    "beer_feed", "load_batches", "hub_beer", "hub_brewery", "link_brewery_beer",
    "sat_beer", "sat_brewery", "satl_brewery_beer",
)


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


# Streaming queries need landing files first; they are compared elsewhere.
LIBRARY_QUERIES = sorted(n for n in ORACLE_SQL if query(n) is not None)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = rows_of(query(name)(spark, folder))
    want = duck_rows(duck(folder), ORACLE_SQL[name])
    assert got == want, diff(got, want)
