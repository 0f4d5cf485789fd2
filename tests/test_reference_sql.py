"""Every statement and registry query equals its DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from ledgerspark import jobs
from ledgerspark.oracles import oracle_queries

from .compare import diff, duck_views, rows_of_duck, rows_of_spark

TABLES = ["filing_lines", "company_registry", "landing_archives", "load_log"]
QUERIES = sorted(oracle_queries())


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")) if not os.path.isdir(f"{data_dir}/odd") else data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    return {folder: duck_views(folder, TABLES) for folder in _folders(data_dir)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, duck, name):
    sql = oracle_queries()[name]
    for folder, con in duck.items():
        cols, expected = rows_of_duck(con, sql)
        df = getattr(jobs, name)(spark, folder)
        assert df.columns == cols, f"{name} columns at {folder}"
        problem = diff(rows_of_spark(df), expected)
        assert not problem, f"{name} at {folder}: {problem}"
