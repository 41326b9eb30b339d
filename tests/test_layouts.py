"""Tests that bucketing, partitioning and key filters reduce scans and shuffles without changing results."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit, nullif

from milepost.operators.key_filters import BloomKeyFilter
from milepost.plans.award_steps import term_registration_dates
from milepost.plans.awards import direct_awards
from milepost.plans.calculation import AwardCalculation, read_enrollments
from milepost.plans.snapshots import source_snapshot
from milepost.plans.state_build import state_build_first_half
from milepost.sources.records import open_source
from tests.college import College
from tests.mess import SKEWED_STUDENT_ID
from tests.plans import get_metric, find_scan_paths, find_shuffles
from tests.results import to_row_counts, rows, get_sql_rows

NUM_BUCKETS = 8


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to mimic planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def source(messy, tmp_path_factory):
    """Copy the messy dataset, giving one enrollment of the skewed student a third of the class log."""
    college = College.read(messy)
    enrollment = next(
        row for row in college.rows["class_enrollments"] if row[0] == SKEWED_STUDENT_ID
    )
    for i in range(len(college.rows["class_log"]) // 2):
        college.log(SKEWED_STUDENT_ID, enrollment[3], "A", 20160801 + i % 28)
    return college.write(tmp_path_factory.mktemp("hot"))


@pytest.fixture(scope="module")
def snapshot(spark, source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("it's arranged")
    source_snapshot(spark, source, output_dir, NUM_BUCKETS)
    return output_dir / "snapshot"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    all_keys_df = spark.range(100_000).select(nullif("id", lit(0)).alias("key"))
    target_keys_df = all_keys_df.filter("key IS NULL OR key % 10 = 0")
    for max_words, max_rows in ((2**20, 10_200), (1_250, 15_000), (300, 100_000)):
        key_filter = BloomKeyFilter(target_keys_df.union(target_keys_df), max_words)
        assert target_keys_df.exceptAll(key_filter.narrow(all_keys_df)).isEmpty()
        assert key_filter.narrow(all_keys_df).count() <= max_rows
        assert key_filter.keep(all_keys_df).count() == 9_999
    assert (
        BloomKeyFilter(target_keys_df)
        .keep(all_keys_df.select(col("key").cast("int")))
        .count()
        == 9_999
    )
    assert BloomKeyFilter(target_keys_df.limit(0)).narrow(all_keys_df).isEmpty()


def test_class_log_shuffle_size_is_bounded_by_term_enrollment(large, tmp_path):
    shuffle_row_counts = []
    for num_alumni in (100, 5_000):
        college = College()
        college.english_course("ENG1", "B")
        for i in range(50 + num_alumni):
            college.enroll(f"S{i}", "ENG1", term="20171" if i < 50 else "20151")
        source = college.write(tmp_path / str(num_alumni))
        calculation = AwardCalculation.of_enrolled(large, source, "20171")
        enrollments_df = read_enrollments(
            calculation.records, students=calculation.covered_students
        )
        for result_df in (enrollments_df, term_registration_dates(large, source)):
            assert len(result_df.collect()) == 50
            (nodes,) = find_scan_paths(result_df, "class_log")
            shuffle_row_counts.append(
                get_metric(find_shuffles(nodes)[0], "shuffleRecordsWritten")
            )
    assert max(shuffle_row_counts) <= 65


def test_bucketed_awards_and_class_records_match_unbucketed_results(
    large, source, snapshot
):
    awards_df = AwardCalculation.of_term(large, snapshot, "20171").awards
    assert rows(awards_df) == to_row_counts(*get_sql_rows(source, "term_awards_export"))
    classes_df = state_build_first_half(large, snapshot)
    class_rows = rows(classes_df, "stdnt_id", "crs_id", "ref_num", "ics_num")
    assert class_rows == to_row_counts(*get_sql_rows(source, "class_records"))
    assert not [table for table in large.catalog.listTables() if not table.isTemporary]


def test_bucketed_log_and_subtests_shuffle_only_skewed_keys(large, snapshot):
    calculation = AwardCalculation.of_term(large, snapshot, "20171")
    stages = [
        ("class_log", read_enrollments(calculation.records)),
        ("subtests", calculation.entry_tests),
        ("subtests", calculation.measure()),
    ]
    for table, stage_df in stages:
        assert stage_df.collect()
        (bucketed_nodes,) = find_scan_paths(
            stage_df, f"{table}.parquet/students=bucketed"
        )
        (skewed_nodes,) = find_scan_paths(stage_df, f"{table}.parquet/students=crowded")
        assert not find_shuffles(bucketed_nodes) and find_shuffles(skewed_nodes)


@pytest.mark.parametrize("table", ["class_log", "subtests"])
def test_snapshot_file_row_counts_stay_bounded_under_skew(spark, snapshot, table):
    assert open_source(spark, snapshot).manifest(table).crowded == [SKEWED_STUDENT_ID]
    (table_dir,) = Path(snapshot).glob(f"data/*/{table}.parquet")
    file_counts_df = (
        spark.read.parquet(str(table_dir)).groupBy(input_file_name()).count()
    )
    rows_per_file = [row["count"] for row in file_counts_df.collect()]
    assert max(rows_per_file) < 1.5 * sum(rows_per_file) / NUM_BUCKETS


def test_single_term_query_prunes_partitions(spark, source, snapshot, tmp_path):
    custom_source = tmp_path / "own"
    partition_columns = {
        "class_enrollments.parquet": "eff_trm",
        "reported_points.parquet": "de1028",
    }
    shutil.copytree(
        source, custom_source, ignore=shutil.ignore_patterns(*partition_columns)
    )
    for name, column in partition_columns.items():
        spark.read.parquet(f"{source}/{name}").write.partitionBy(column).parquet(
            f"{custom_source}/{name}"
        )

    for partitioned_source in (snapshot, custom_source):
        awards_df = direct_awards(spark, partitioned_source, "20163")
        assert (
            rows(awards_df)
            == to_row_counts(*get_sql_rows(source, "direct_awards", "20163"))
            != to_row_counts()
        )
        ((enrollments_scan, *_),) = find_scan_paths(awards_df, "class_enrollments")
        ((points_scan, *_),) = find_scan_paths(awards_df, "reported_points")
        assert "20163" in enrollments_scan.partitionFilters().toString()
        all_partitions = [
            path.name
            for path in Path(partitioned_source).rglob("class_enrollments.parquet/*=*")
        ]
        expected_partitions = [
            name
            for name in all_partitions
            if "=20163" in name or name.endswith("=other")
        ]
        assert (
            get_metric(enrollments_scan, "numPartitions")
            == len(expected_partitions)
            < len(all_partitions) / 4
        )
        num_points_partitions = len(
            list(Path(partitioned_source).rglob("reported_points.parquet/*=*"))
        )
        assert get_metric(points_scan, "numPartitions") < num_points_partitions
