"""Every job that has expected-result SQL returns what the SQL states, on the small and the odd tables."""

import os

import duckdb
import pytest

from strata import jobs, jobs_sql
from tests.frames import same_rows

TABLES = ("gho_rows", "wdi_rows", "overdose_documents", "overdose_documents_later", "health_indicators_prior")

# Jobs whose names differ from their result's name.
JOB_NAMES = {"refresh_all": "refresh_all_job", "table_row_counts": "table_row_counts_job", "overdoses_to_silver": "overdoses_to_silver_job"}


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(jobs_sql.EXPECTED_SQL))
def test_job_matches_expected_sql(spark, folder, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    got = job(spark, folder).collect()
    expected = _duck(folder).sql(jobs_sql.EXPECTED_SQL[name]).fetchall()
    ok, msg = same_rows(got, expected)
    assert ok, msg


def test_ordered_reports_are_ordered(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    years = [r.Year for r in jobs.report_trend(spark, folder).collect()]
    assert years == sorted(years) and max(years) <= 2016
