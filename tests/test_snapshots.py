"""Tests for snapshot validation and change data capture against the source tables."""

from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.cli import main
from milepost.errors import LoadRejectedError, SchemaMismatchError, StorageError
from milepost.plans.awards import direct_awards
from milepost.plans.snapshots import (
    SNAPSHOT_TABLES,
    TOTALS,
    source_change_capture,
    source_snapshot,
)
from milepost.sources.database import PartitionSpec
from milepost.sources.manifests import Manifest
from milepost.sources.outputs import Outputs
from milepost.sources.ranges import Checksum, KeyRanges
from milepost.sources.records import FolderReader, open_source
from milepost.sources.schemas import SCHEMAS
from tests.college import NOON, College
from tests.jdbc import URL, FakeJdbcSource
from tests.results import to_row_counts, rows


def build_small_college():
    college = College()
    college.direct_course("TRADE", "L9", "A")
    college.passes("ann", "TRADE")
    for log_id, student, day in [
        *[(7, "ann ", None)] * 2,
        (-9, "o'é😀", 0),
        (999, "", 5),
    ]:
        college.add("class_log", log_id, "1", student, day, None, NOON)
    return college


def edit(college, table, row_index, **updates):
    record = dict(zip(SCHEMAS[table].names, college.rows[table][row_index]))
    college.rows[table][row_index] = tuple((record | updates).values())


def diff_by_student(before, after):
    """Return the expected added, removed and unchanged row counts per table and changed student."""
    diffs = []
    for table, key_column in SNAPSHOT_TABLES.items():
        old, new = Counter(before.rows[table]), Counter(after.rows[table])
        key_index = key_column and SCHEMAS[table].names.index(key_column)
        added, removed, unchanged = (
            Counter(
                key_column and row[key_index].rstrip(" ")
                for row in row_counts.elements()
            )
            for row_counts in (new - old, old - new, old & new)
        )
        diffs += [
            (table, key, added[key], removed[key], unchanged[key])
            for key in added | removed
        ]
    return to_row_counts(*diffs)


def compute_control_totals(college):
    for table in SNAPSHOT_TABLES:
        for index, field in enumerate(SCHEMAS[table]):
            row_count = len(college.rows[table])
            values = [
                row[index] for row in college.rows[table] if row[index] is not None
            ]
            total_length = (
                sum(map(len, values)) if field.dataType.typeName() == "string" else None
            )
            yield table, field.name, row_count, row_count - len(values), len(
                set(values)
            ), total_length


def test_checksums_detect_swaps_nulls_and_duplicates_but_ignore_row_order(spark):
    ranges = KeyRanges("key", ["b", "d", "f"])

    def create_df(*values):
        return spark.createDataFrame(
            pa.table(dict(zip(("key", "x", "y"), zip(*values))))
        )

    base = [
        (None, "1", "2"),
        ("b", "1", None),
        ("d", "1", "2"),
        ("e", "3", "4"),
        ("z", "", ""),
    ]
    before = ranges.checksums(create_df(*base))
    assert [checksum.rows for checksum in before] == [1, 1, 2, 1]
    assert ranges.checksums(create_df(*reversed(base))) == before
    assert KeyRanges().checksums(create_df(*base)) == [Checksum.total(before)]

    changed = [
        base[0],
        ("b", None, "1"),
        ("d", "3", "2"),
        ("e", "1", "4"),
        *[base[-1]] * 3,
    ]
    after = ranges.checksums(create_df(*changed))
    assert [old == new for old, new in zip(before, after)] == [
        True,
        False,
        False,
        False,
    ]
    for range_ids, keys in {
        (0, 2): {None, "d", "e"},
        (1, 2, 3): {*"bdez"},
        (): set(),
    }.items():
        assert {
            row.key
            for row in create_df(*base).filter(ranges.within(range_ids)).collect()
        } == keys


def test_partition_bounds_are_reused_until_a_partition_more_than_doubles():
    stored_spec = PartitionSpec("log_id", 2, [5], largest_part=10)

    def reusable_spec(row_count, requested=PartitionSpec("log_id", 2)):
        checksums = [Checksum(10), Checksum(row_count)]
        return Manifest(
            None, database_split=stored_spec, checksums=checksums
        ).reusable_split(requested)

    assert (reusable_spec(20), reusable_spec(21)) == (stored_spec, None)
    assert not reusable_spec(10, PartitionSpec("log_id", 3)) and not reusable_spec(
        10, PartitionSpec("log_id", 2, [7])
    )


def test_jdbc_snapshot_matches_source_and_change_capture_reuses_bounds(
    spark, tmp_path, monkeypatch
):
    college = build_small_college()
    jdbc_source = FakeJdbcSource(spark, monkeypatch)
    outputs = Outputs(spark, tmp_path / "out")
    options = ["--source", URL, "--output", outputs.location]
    options += [
        "--names",
        "class_log=registrar_log",
        "--splits",
        "class_log=log_id:4:0:8",
    ]

    jdbc_source.serve(college.write(tmp_path / "monday"))
    assert main(["source_snapshot", *options]) == 0
    assert (jdbc_source.parts_read["registrar_log"], jdbc_source.sorts) == (4, 4)
    totals = rows(outputs.table("results/source_snapshot").read())
    assert (
        totals
        == to_row_counts(*compute_control_totals(college))
        >= to_row_counts(("class_log", "stdnt_id", 5, 0, 4, 15))
    )
    assert rows(
        direct_awards(spark, outputs.path("snapshot")), "stdnt_id"
    ) == to_row_counts(("ann",))

    edit(college, "class_enrollments", 0, grade="F")
    jdbc_source.serve(college.write(tmp_path / "tuesday"))
    assert main(["source_change_capture", *options]) == 0
    assert jdbc_source.sorts == 0
    changes_df = outputs.table("results/source_change_capture").read()
    assert rows(changes_df) == to_row_counts(("class_enrollments", "ann", 1, 1, 0))
    assert direct_awards(spark, outputs.path("snapshot")).isEmpty()


def test_rejected_snapshot_preserves_previous_version(spark, tmp_path):
    class CountMismatchReader(FolderReader):
        def count(self, table):
            return super().count(table) + (table == "class_log")

    class ChangedGradeReader(FolderReader):
        def stored(self, table):
            return super().stored(table).replace("P", "F")

    source = build_small_college().write(tmp_path / "in")
    with pytest.raises(StorageError, match="no snapshot"):
        source_change_capture(spark, source, tmp_path)
    snapshot = Outputs(spark, tmp_path).table_set("snapshot")
    previous = snapshot.publish(lambda folder: None)
    with pytest.raises(LoadRejectedError, match="5 rows of class_log"):
        source_snapshot(spark, CountMismatchReader(spark, source), tmp_path)
    with pytest.raises(LoadRejectedError, match="class_enrollments changed while"):
        source_snapshot(spark, ChangedGradeReader(spark, source), tmp_path)
    with pytest.raises(SchemaMismatchError, match="subtests is missing"):
        source_snapshot(
            spark, FolderReader(spark, source, {"subtests": "absent"}), tmp_path
        )
    codes = pq.read_table(f"{source}/code_values.parquet")
    pq.write_table(codes.drop_columns("isn"), f"{source}/code_values.parquet")
    with pytest.raises(SchemaMismatchError, match="isn is missing"):
        source_snapshot(spark, source, tmp_path)
    assert snapshot.current_folders() == [previous]


def test_row_level_changes_are_detected_and_applied_atomically(
    spark, messy, tmp_path, stop_before
):
    before = College.read(messy)
    after = College.read(messy)
    edit(
        after, "class_enrollments", 0, grade=f"{after.rows['class_enrollments'][0][6]} "
    )
    edit(after, "class_enrollments", -1, stdnt_id="someone new ", att_date=None)
    edit(after, "subtests", 5, tst_scr=Decimal("0.001"))
    edit(after, "subtests", 9, tst_dt=None)
    edit(after, "code_values", 0, field_value="changed")
    after.rows["class_log"][:2] = after.rows["class_log"][-1:] * 2
    source = after.write(tmp_path / "in")

    snapshot = Outputs(spark, tmp_path).table_set("snapshot")
    assert rows(source_snapshot(spark, messy, tmp_path, buckets=4)) == to_row_counts(
        *compute_control_totals(before)
    )
    initial_paths = snapshot.paths()
    stop_before("snapshot", 2)
    with pytest.raises(OSError, match="made-up stop"):
        source_change_capture(spark, source, tmp_path)
    assert snapshot.paths() == initial_paths

    summary_df = source_change_capture(spark, source, snapshot=snapshot.path)
    assert rows(summary_df) == diff_by_student(before, after)
    updated_paths = snapshot.paths()
    reader = open_source(spark, snapshot.path)
    assert rows(spark.read.parquet(updated_paths[TOTALS])) == to_row_counts(
        *compute_control_totals(after)
    )
    for table in SNAPSHOT_TABLES:
        assert (updated_paths[table] == initial_paths[table]) == (
            after.rows[table] == before.rows[table]
        )
    for table in ("class_enrollments", "class_log", "subtests"):
        assert rows(reader.stored(table)) == rows(
            spark.read.parquet(f"{source}/{table}.parquet")
        )
    changes_df = spark.read.parquet(
        f"{snapshot.current_folders()[0]}/changes/class_log.parquet"
    )
    assert rows(
        changes_df.groupBy("row_change").agg(F.sum("row_copies"))
    ) == to_row_counts(("added", 2), ("removed", 2))

    assert source_change_capture(spark, source, tmp_path).isEmpty()
    assert snapshot.paths() == updated_paths

    codes = pq.read_table(f"{source}/code_values.parquet")
    codes_with_note = codes.append_column("Note", [["new", *[None] * (len(codes) - 1)]])
    pq.write_table(codes_with_note, f"{source}/code_values.parquet")
    summary_df = source_change_capture(spark, source, tmp_path)
    assert rows(summary_df) == to_row_counts(
        ("code_values", None, 1, 1, len(codes) - 1)
    )
