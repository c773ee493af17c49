"""Each job with a plain SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from headway import jobs
from headway.sql_statements import available, sql_statement
from tests.compare import assert_same, duckdb_frame


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), duckdb_frame(sql_statement(name), sf001))


@pytest.mark.parametrize("name", ["delay_observations", "flatten_stop_time_updates", "latest_vehicle_positions"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job = getattr(jobs, name)
    assert_same(job(spark, odd), duckdb_frame(sql_statement(name), odd))
