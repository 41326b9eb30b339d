"""Helpers for normalizing Spark and reference SQL results for comparison."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import JOBS
from milepost.plain_sql import build_statement
from milepost.rules import DEFAULT_RUN_TERM
from milepost.sources.schemas import SCHEMAS


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, selecting only ``columns`` if any are given."""
    return Counter(
        map(_normalize_value, (df.select(*columns) if columns else df).collect())
    )


def to_row_counts(*expected: tuple) -> Counter:
    """Count occurrences of each expected row for comparison with ``rows``."""
    return Counter(expected)


def started_jobs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    get_source: Callable[[str], str],
) -> Iterator[dict[str, Future]]:
    """Submit the job given by the ``name`` parameter of each selected test in the module.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def run_job(name: str, source: str) -> tuple[list[str], Counter]:
        df = JOBS[name](spark, source)
        return df.columns, rows(df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name, get_source(name)) for name in job_names}
    pool.shutdown(cancel_futures=True)


def get_sql_result(
    source: str, name: str, run_term: str = DEFAULT_RUN_TERM
) -> tuple[list[str], Counter]:
    """Run reference SQL on the tables in ``source`` and return column names and row counts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        result = connection.sql(build_statement(name, run_term))
        return result.columns, Counter(map(_normalize_value, result.fetchall()))


def get_sql_rows(
    source: str, name: str, run_term: str = DEFAULT_RUN_TERM
) -> list[tuple]:
    """Return the rows of a reference SQL query, including duplicates."""
    return list(get_sql_result(source, name, run_term)[1].elements())
