"""Tests for JDBC reads and loads. The SQL is sent to fakes, so no database server is needed."""

import pytest
from pyspark.sql.functions import col, lit

from milepost.errors import DuplicateKeyError, InvalidRequestError, StorageError
from milepost.sources.database import TableLoad, PartitionSpec, load_table, load_tables
from milepost.sources.records import open_source
from tests.college import NOON, College
from tests.jdbc import URL, FakeJdbcDatabase, FakeJdbcSource
from tests.results import rows

THREE_PARTITION_OPTIONS = {"numPartitions": "3"}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    college = College()
    college.passes("ann", "TRADE")
    for log_id, student, log_date in [
        *[(7, "ann ", None)] * 2,
        (-9, "o'é😀", 0),
        (999, "", 5),
    ]:
        college.add("class_log", log_id, "1", student, log_date, None, NOON)
    return college.write(tmp_path_factory.mktemp("college"))


@pytest.fixture
def ledger(spark, monkeypatch):
    database = FakeJdbcDatabase(spark, monkeypatch)
    database.sql(
        "CREATE TABLE points AS FROM (VALUES (-1, 'old'), (-2, 'o''k')) AS t(id, kind)"
    )
    database.sql("CREATE TABLE totals AS SELECT -1 AS id")
    return database


def ids(database, table):
    return [row_id for (row_id,) in database.sql(f"SELECT id FROM {table} ORDER BY id")]


@pytest.mark.parametrize(
    "split", ["log_id:4:0:10", "log_date:3:9:1", "log_date:3", "stdnt_id:9"]
)
def test_partitioned_read_returns_each_row_exactly_once(
    spark, source, monkeypatch, split
):
    jdbc_source = FakeJdbcSource(spark, monkeypatch).serve(source)
    table_names = {"class_log": "registrar_log"}
    partition_specs = {"class_log": PartitionSpec.parse(split)}
    reader = open_source(spark, URL, table_names, partition_specs)
    assert rows(reader.raw("class_log")) == rows(
        open_source(spark, source).raw("class_log")
    )
    assert jdbc_source.parts_read["registrar_log"] > 1


def test_rejects_unknown_tables_and_malformed_partition_specs(spark):
    with pytest.raises(InvalidRequestError, match="class_lag"):
        open_source(spark, URL, {"class_lag": "log"})
    with pytest.raises(InvalidRequestError):
        PartitionSpec.parse("log_id:0")


def test_task_retries_load_each_row_exactly_once(spark, ledger):
    ledger.attempts = [0.5, 1, 1, 0.9]
    duplicates_df = spark.range(60).select((col("id") % 30).alias("id"))
    load_table(
        duplicates_df, URL, "points", append=True, options=THREE_PARTITION_OPTIONS
    )
    assert ids(ledger, "points") == sorted([-2, -1, *range(30), *range(30)])
    assert ledger.tables() == ["points", "totals"]


def test_load_fails_when_all_task_attempts_are_partial(spark, ledger):
    ledger.attempts = [0.5, 0.5]
    with pytest.raises(StorageError, match="no attempt staged all rows"):
        load_table(spark.range(60), URL, "points", options=THREE_PARTITION_OPTIONS)
    assert (ids(ledger, "points"), ledger.tables()) == ([-2, -1], ["points", "totals"])


def test_multi_table_load_is_atomic(spark, ledger):
    def run_load(totals_df):
        points_load = TableLoad(
            spark.range(2).withColumn("kind", lit("o'k")), {"kind": ["o'k"]}
        )
        loads = {
            "points": points_load,
            "totals": TableLoad(totals_df, unique_by=["id"]),
        }
        load_tables(spark, URL, loads, THREE_PARTITION_OPTIONS)

    def take_snapshot():
        return ids(ledger, "points"), ids(ledger, "totals")

    initial_snapshot = take_snapshot()
    pre_commit_snapshots = []
    with pytest.raises(DuplicateKeyError, match="totals"):
        run_load(spark.range(1).union(spark.range(1)))
    ledger.failing = "INSERT INTO totals"
    with pytest.raises(OSError, match="made-up failure"):
        run_load(spark.range(1))
    assert (take_snapshot(), ledger.tables()) == (
        initial_snapshot,
        ["points", "totals"],
    )

    ledger.failing, ledger.before_commit = None, lambda: pre_commit_snapshots.append(
        take_snapshot()
    )
    run_load(spark.range(0))
    assert (pre_commit_snapshots[0], take_snapshot()) == (
        initial_snapshot,
        ([-1, 0, 1], []),
    )
