"""Test that report columns and rows match the reference SQL on sample data with edge cases."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milepost.llm import plain_sql, queries
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.results import rows

SQL_BY_QUERY = {
    queries.near_duplicate_components: plain_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.benchmark_contamination: plain_sql.BENCHMARK_CONTAMINATION,
    queries.quality_verdicts: plain_sql.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module")
def source(sample, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    benchmark_row = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()[0]
    edge_cases_by_table = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS
        ],
        "benchmark": [
            benchmark_row,
            benchmark_row | {"text": "Comes, TWICE"},
            {"text": "one"},
            {"text": None},
        ],
    }
    for name, edge_cases in edge_cases_by_table.items():
        table = pq.read_table(f"{sample}/{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases, table.schema)]
        )
        pq.write_table(table, source_dir / f"{name}.parquet")
    return str(source_dir)


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, source, report):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        sql_result = connection.sql(SQL_BY_QUERY[report])
        expected_columns = sql_result.columns
        expected_rows = Counter(sql_result.fetchall())
    actual_df = report(spark, source)
    assert actual_df.columns == expected_columns
    assert rows(actual_df) == expected_rows
