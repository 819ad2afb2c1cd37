"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import pytest

from listwarden.plans import (consolidation_jobs, evaluation_jobs, ingestion_jobs, monitoring_jobs,
                              screening_jobs)
from listwarden.plans.oracle import all_sql

from .conftest import data_dir

JOBS = {
    "parse_dates": ingestion_jobs.parse_dates_job, "year_to_date": ingestion_jobs.year_to_date_job,
    "birth_date": ingestion_jobs.birth_date_job,
}
MODULES = (consolidation_jobs, evaluation_jobs, ingestion_jobs, monitoring_jobs, screening_jobs)


def job(name):
    if name in JOBS:
        return JOBS[name]
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module")
def duck():
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_query_matches_reference_sql(spark, duck, name):
    sql = all_sql()[name]
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in duck.sql(sql).fetchall())
    got = collections.Counter(tuple(_norm(x) for x in r) for r in job(name)(spark, data_dir("sf0.001")).collect())
    assert got == expected


def test_only_the_report_of_large_blocks_has_a_record_limit():
    assert [name for name, sql in all_sql().items() if "b.r <=" in sql] == ["capped_block_report"]
