"""Every job with a reference SQL query must return exactly the same columns and rows as that query."""

import pytest

from milepost.jobs import JOBS
from milepost.plain_sql import has_statement
from tests.results import get_sql_result, started_jobs


@pytest.fixture(scope="module")
def results(request, spark, messy):
    yield from started_jobs(request, spark, lambda name: messy)


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(results, messy, name):
    actual_columns, actual_rows = results[name].result()
    expected_columns, expected_rows = get_sql_result(messy, name)
    assert actual_columns == expected_columns
    assert expected_rows, "the data must give the job something to return"
    assert actual_rows == expected_rows
