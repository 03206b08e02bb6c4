"""Every query with reference SQL returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from dashcart.plans import jobs
from dashcart.sources.schemas import RAW_TABLES
from dashcart.sql import reference_sql

from .compare import rows_of_pandas, rows_of_spark, same_rows

CASES = sorted(reference_sql().items())


# sf0.01 is a regular sample; "odd" is a small copy with NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for sub in FOLDERS:
        con = duckdb.connect()
        folder = os.path.join(data_dir, sub)
        for t in RAW_TABLES + ["pages"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
        cons[sub] = con
    return cons


@pytest.mark.parametrize("sub", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, duck, name, sql, sub):
    got = getattr(jobs, name)(spark, os.path.join(data_dir, sub))
    want = duck[sub].execute(sql).fetchdf()
    assert list(want.columns) == got.columns, (list(want.columns), got.columns)
    ok, why = same_rows(rows_of_spark(got), rows_of_pandas(want))
    assert ok, why
