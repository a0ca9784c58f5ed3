"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from lyricstar.plans import jobs, reference_sql


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return folder, con


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected = con.sql(reference_sql.QUERIES[name])
    cols = expected.columns
    want = sorted((tuple(_norm(x) for x in r) for r in expected.fetchall()), key=repr)
    got_df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in got_df.collect()), key=repr)
    assert got == want
