"""Spark jobs compared row for row with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from areawatch.operators.reference_sql import QUERIES
from areawatch.plans import jobs

from conftest import as_multiset, data_dir

TABLES = ("incident_records", "bulk_export_rows", "indicator_sheets", "boundary_documents", "view_requests")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir("sf0.01") if request.param == "sf0.01" else data_dir("sf0.01").replace("sf0.01", "odd")
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(QUERIES[name]).fetchall()
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cols = [d[0] for d in con.execute(QUERIES[name]).description]
    assert df.columns == cols
    assert as_multiset(got) == as_multiset(expected)
