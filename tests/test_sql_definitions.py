"""Test each job that has an SQL definition against the result of running that SQL in DuckDB."""

import pytest

from tagflow.definitions import get_sql_definitions
from tagflow.jobs import JOBS
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("job", get_sql_definitions())
def test_job_matches_sql_definition(spark, data, job):
    expected = run_reference_sql(data, job)
    assert expected
    result = JOBS[job](spark, data)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
