"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from logloom.plans import jobs
from logloom.plans.reference_sql import REFERENCE_SQL

from .conftest import data_dir

JOBS = {"field_usage": jobs.field_usage, "auto_promote": jobs.auto_promote}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW query_log AS SELECT * FROM '{folder}/query_log.parquet'")
    expected = sorted(tuple(r) for r in con.execute(REFERENCE_SQL[name]).fetchall())
    got = sorted(tuple(r) for r in JOBS[name](spark, folder).collect())
    assert got == expected
