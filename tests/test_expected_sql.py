"""Every job that has expected-result SQL returns exactly what the SQL states,
on the smallest tables and on the tables with nulls and repeated rows."""

from __future__ import annotations

import pytest

from tillflow.plans import jobs
from tillflow.plans.sql import expected_sql
from tillflow.streaming import jobs as streams
from tillflow.streaming.sql import expected_sql as expected_stream_sql
from tests.compare import assert_same, duck

CASES = sorted(expected_sql().items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, tables)
    assert_same(got, duck(tables, sql))


STREAM_CASES = sorted(expected_stream_sql().items())


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_expected_sql(spark, data_root, name, sql):
    tables = f"{data_root}/sf0.001"
    got = getattr(streams, name)(spark, tables)
    assert_same(got, duck(tables, sql))
