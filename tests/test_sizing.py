"""Tests that task counts scale with table size despite low partition settings, without changing results."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, isnull, lit, xxhash64

from milepost import sizing
from milepost.jobs import JOBS
from milepost.operators.gains import has_gain
from milepost.operators.totals import profile_columns
from milepost.plans import state_build
from milepost.plans.calculation import AwardCalculation
from milepost.sources.outputs import Outputs
from milepost.sources.ranges import Checksum, KeyRanges
from milepost.sources.records import open_source
from milepost.sources.tables import KeyedTable
from tests.college import NOON, College
from tests.plans import find_scan_paths, find_shuffles
from tests.results import to_row_counts, rows, get_sql_rows

PARTITIONS = "spark.sql.shuffle.partitions"
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def narrow(spark, monkeypatch):
    """Yield a session with one shuffle partition and a target of 1,000 rows per task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000)
    session = spark.newSession()
    session.conf.set(PARTITIONS, "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield session
    assert session.conf.get(PARTITIONS) == "1"


def test_sized_tasks_restores_session_config_when_last_context_exits(narrow):
    narrow.conf.set(SCAN_BYTES, "64K")
    original_conf = narrow.conf.getAll
    with pytest.raises(OSError, match="made-up stop"), sizing.sized_tasks(
        narrow, 4_001
    ):
        with sizing.sized_tasks(narrow, 0):
            assert narrow.conf.get(SCAN_BYTES) == "65536"
        assert (
            narrow.range(9).groupBy(col("id") % 2).count().rdd.getNumPartitions() == 5
        )
        raise OSError("made-up stop")
    assert narrow.conf.getAll == original_conf


def test_checksum_equals_exact_sum_of_row_hashes(spark):
    df = spark.range(5_000)
    hashes = [value for (value,) in df.select(xxhash64("id", isnull("id"))).collect()]
    assert KeyRanges().checksums(df) == [Checksum(5_000, sum(hashes))]


def test_new_snapshot_bucket_count_scales_with_row_count(narrow, messy, tmp_path):
    awards_df = JOBS["snapshot_term_awards"](narrow, messy, tmp_path)
    assert rows(awards_df) == to_row_counts(
        *get_sql_rows(messy, "snapshot_term_awards")
    )
    snapshot = open_source(narrow, tmp_path / "snapshot")
    assert snapshot.count("class_log") / snapshot.manifest("class_log").buckets <= 1_000


def test_profile_columns_computes_control_totals_with_minimal_shuffle_columns(
    spark, tmp_path
):
    values_sql = "('é ', 'é ', 7), ('é', NULL, 7), ('é', NULL, NULL), ('', NULL, 8)"
    spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t(Place, value, count)"
    ).write.parquet(f"{tmp_path}/listed")
    input_df = spark.read.parquet(f"{tmp_path}/listed")
    totals_df = profile_columns(input_df)
    assert rows(totals_df) == to_row_counts(
        ("place", 4, 0, 3, 4), ("value", 4, 3, 1, 2), ("count", 4, 1, 2, None)
    )
    assert [
        find_shuffles(nodes)[0].output().size()
        for nodes in find_scan_paths(totals_df, "listed")
    ] == [3] * 3
    assert rows(profile_columns(input_df.limit(0))) == to_row_counts(
        ("place", 0, 0, 0, 0), ("value", 0, 0, 0, 0), ("count", 0, 0, 0, None)
    )


def test_change_capture_limits_rows_per_task(narrow, tmp_path):
    college = College()
    for i in range(4_000):
        college.log(f"S{i % 2}", "1", "A", 20160901)
    JOBS["source_snapshot"](narrow, college.write(tmp_path / "full"), tmp_path)
    summary_df = JOBS["source_change_capture"](
        narrow, College().write(tmp_path / "emptied"), tmp_path
    )
    assert rows(summary_df) == to_row_counts(
        ("class_log", "S0", 0, 2_000, 0), ("class_log", "S1", 0, 2_000, 0)
    )
    snapshot_dir = Outputs(narrow, tmp_path).table_set("snapshot").current_folders()[0]
    changes_df = narrow.read.parquet(f"{snapshot_dir}/changes/class_log.parquet")
    assert (
        max(
            num_rows
            for _, num_rows in changes_df.groupBy(input_file_name()).count().collect()
        )
        < 1_200
    )


def test_snapshot_splits_large_input_file_across_tasks(narrow, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8_000)
    college = College()
    for i in range(4_000):
        college.log(f"S{i}", "1", "A", 20160901)
    log_path = f"{college.write(tmp_path / 'in')}/class_log.parquet"
    pq.write_table(pq.read_table(log_path), log_path, row_group_size=500)
    totals_df = JOBS["source_snapshot"](narrow, tmp_path / "in", tmp_path)
    assert ("class_log", "log_id", 4_000, 0, 4_000, None) in rows(totals_df)
    snapshot_df = open_source(narrow, tmp_path / "snapshot").stored("class_log")
    assert (
        max(
            num_rows
            for _, num_rows in snapshot_df.groupBy(input_file_name()).count().collect()
        )
        <= 1_000
    )


def test_registration_sessions_limit_state_and_output_partition_sizes(narrow, tmp_path):
    college = College()
    for i in range(6_000):
        college.log(f"S{i}", "1", "A", 20160901)
    source = college.write(tmp_path / "in", followed="class_log")
    sessions_df = JOBS["stream_registration_sessions"](
        narrow, source, tmp_path, batches=1
    )
    partition_sizes = sessions_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 1_200
    state_dir = tmp_path / "stream_registration_sessions/checkpoint/state/0"
    assert len(list(state_dir.glob("[0-9]*"))) == 3


def test_keyed_lookup_scans_table_once_regardless_of_merge_count(narrow, tmp_path):
    table = KeyedTable(narrow, tmp_path / "entries", ["id"], partition=col("id") % 2)
    for merge_index in range(3):
        table.merge(narrow.range(merge_index, 4).withColumn("merge", lit(merge_index)))
    matched_df = table.read(matching=narrow.range(1, 9))
    assert rows(matched_df) == to_row_counts((1, 1), (2, 2), (3, 2))
    assert len(find_scan_paths(matched_df, "entries")) == 1


def test_quick_drop_matching_limits_rows_per_task(narrow, tmp_path):
    college, expected_pairs = College(), []
    for i in range(2_000):
        add_event = college.log(f"S{i}", "1", "A", None)
        drop_event = college.log(f"S{i}", "1", "D", None, NOON + timedelta(hours=1))
        expected_pairs.append((add_event[0], drop_event[0]))
    source = college.write(tmp_path / "in", followed="class_log")
    alerts_df = JOBS["stream_quick_drops"](narrow, source, tmp_path, batches=1)
    assert rows(alerts_df, "add_log_id", "drop_log_id") == to_row_counts(
        *expected_pairs
    )
    assert len(alerts_df.inputFiles()) == 4


def test_term_build_stages_use_multiple_tasks(narrow, messy, tmp_path):
    points_df = JOBS["term_build_run"](
        narrow, messy, tmp_path, second_half=lambda *args: None
    )
    assert rows(points_df) == to_row_counts(*get_sql_rows(messy, "term_build_run"))
    for table in (state_build.SEATS, "designations"):
        assert len(Outputs(narrow, tmp_path).table(table).read().inputFiles()) > 2


def test_gaining_ranges_from_endpoints_match_count_based_results(spark, messy):
    records = open_source(spark, messy)
    calculation = AwardCalculation(records, records.calendar.run_terms())
    expected_df = calculation.measure().filter(col("passed") & has_gain())
    assert (
        rows(calculation.gaining_ranges)
        == rows(expected_df, *calculation.gaining_ranges.columns)
        != to_row_counts()
    )


def test_course_pass_rates_use_multiple_tasks(narrow, messy):
    rates_df = JOBS["course_pass_rates"](narrow, messy)
    assert rows(rates_df) == to_row_counts(*get_sql_rows(messy, "course_pass_rates"))
    assert rates_df.rdd.getNumPartitions() > 2


def test_state_build_second_half_uses_multiple_tasks(narrow, messy, tmp_path):
    result_df = JOBS["state_build_second_half"](narrow, messy, tmp_path)
    assert rows(result_df) == to_row_counts(
        *get_sql_rows(messy, "state_build_second_half")
    )
    assert (
        len(Outputs(narrow, tmp_path).table(state_build.STUDENTS).read().inputFiles())
        > 2
    )
