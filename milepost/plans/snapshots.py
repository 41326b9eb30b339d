"""Snapshot the award calculation's source tables and refresh the snapshot incrementally.

Each copied table is split into key ranges and stored with a checksum per range. The checksums
validate the copy and let later runs detect which ranges of which tables have changed.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial, reduce
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim

from milepost.errors import InvalidRequestError, LoadRejectedError, StorageError
from milepost.operators.differences import affected_students, diff_rows
from milepost.operators.totals import profile_columns
from milepost.parallel import run_concurrently
from milepost.plans.awards import term_awards_export
from milepost.plans.calculation import STUDENT_TABLES
from milepost.rules import DEFAULT_POLICY, DEFAULT_RUN_TERM, AwardPolicy
from milepost.sizing import estimate_shuffle_partitions, sized_tasks
from milepost.sources.layouts import write_with_layout
from milepost.sources.manifests import Manifest
from milepost.sources.outputs import Location, Outputs
from milepost.sources.ranges import Checksum, KeyRanges
from milepost.sources.records import (
    JdbcReader,
    SourceReader,
    SnapshotReader,
    Source,
    open_source,
)
from milepost.sources.scratch import releases_scratch, materialize_to_parquet
from milepost.sources.tables import TableSet

# Snapshot table name -> student ID column, or None if the table has none.
SNAPSHOT_TABLES = {
    "class_enrollments": "stdnt_id",
    "class_log": "stdnt_id",
    "subtests": "student_id",
    "reported_classes": "de1021",
    "reported_points": "de1021",
    "term_xwalk": None,
    "course_versions": None,
    "point_catalog": None,
    "course_subjects": None,
    "code_values": None,
}
TOTALS = "control_totals"
CHANGES = "changes"
AFFECTED = "changes/students"

_AFFECTED_STUDENTS_SCHEMA = (
    "table_name string, stdnt_id string, added bigint, removed bigint, kept bigint"
)


@releases_scratch
def source_snapshot(
    spark: SparkSession, source: Source, output: Location = None, buckets: int = 0
) -> DataFrame:
    """Copy the ten source tables unchanged into ``snapshot`` and return its control totals.

    The totals hold each column's row, null, distinct and character counts, including padding.
    Tables and totals are published atomically, and only if every table has its declared columns
    and its row count and checksum match a second read of the source; otherwise the previous
    snapshot is retained. JDBC reads reuse the previous snapshot's partition boundaries.

    Any award job accepts ``<output>/snapshot`` as its source. Setting ``buckets`` optimizes the
    layout for those jobs: enrollments and reported data are partitioned by term, and the class log
    and tests are written in that many buckets.
    """
    if buckets < 0:
        raise InvalidRequestError("the number of buckets cannot be negative")
    snapshot = Outputs(spark, output).table_set("snapshot")
    reader = open_source(spark, source, cuts_from=snapshot.path)
    reader.check(*SNAPSHOT_TABLES)

    def write_snapshot(folder: str) -> None:
        def copy_and_profile(table: str) -> DataFrame:
            copy = _copy_table(table, reader, folder, buckets)
            _verify_copy(
                table, copy, reader, *KeyRanges().checksums(reader.whole(table))
            )
            return _totals(table, copy)

        totals_dfs = _run_per_table(spark, copy_and_profile, SNAPSHOT_TABLES).values()
        reduce(DataFrame.union, totals_dfs).write.parquet(
            TableSet.path_in(folder, TOTALS)
        )

    with reader.sized_for(*STUDENT_TABLES):
        return spark.read.parquet(
            TableSet.path_in(snapshot.publish(write_snapshot), TOTALS)
        )


@releases_scratch
def source_change_capture(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    snapshot: Location = None,
) -> DataFrame:
    """Sync a snapshot with the source and return the students whose rows changed.

    The snapshot defaults to ``<output>/snapshot``. Any changed value is detected, even if no row
    count or timestamp reflects it. The result has ``added``, ``removed`` and ``kept`` row counts
    per table and affected student. An updated row counts as both removed and added, and a table
    with no student column yields one row with a null student ID.

    An unchanged table costs one source scan and is not copied. For a changed table, only key
    ranges with mismatched checksums are diffed. The new tables and totals are published in one
    commit, whose directory also holds each table's added and removed rows in
    ``changes/<table>.parquet``. A run that fails or finds no changes leaves the snapshot untouched.
    """
    table_set = TableSet(
        spark, str(snapshot or Outputs(spark, output).path("snapshot"))
    )
    if not (paths := table_set.paths()):
        raise StorageError(f"there is no snapshot at {table_set.path}; take one first")
    previous = SnapshotReader(spark, paths)
    reader = open_source(spark, source, cuts_from=table_set.path)

    def compute_checksums(table: str) -> list[Checksum]:
        return previous.manifest(table).ranges.checksums(reader.whole(table))

    checksums = _run_per_table(spark, compute_checksums, SNAPSHOT_TABLES)
    changed = {
        table: new
        for table, new in checksums.items()
        if new != previous.manifest(table).checksums
    }
    result_reader = spark.read.schema(_AFFECTED_STUDENTS_SCHEMA)
    if not changed:
        return result_reader.parquet()

    def write_snapshot(folder: str) -> None:
        def sync_table(table: str) -> tuple[DataFrame, DataFrame] | None:
            if table in changed:
                return _update_table(table, previous, reader, changed[table], folder)
            _write_changes(table, previous, previous, [], folder)
            return None

        updates = _run_per_table(spark, sync_table, SNAPSHOT_TABLES)
        totals_dfs, student_dfs = zip(*(updates[table] for table in changed))
        unchanged_df = spark.read.parquet(paths[TOTALS]).filter(
            ~col("table_name").isin(*changed)
        )
        summaries = {TOTALS: [unchanged_df, *totals_dfs], AFFECTED: student_dfs}

        def write_summary(name: str) -> None:
            reduce(DataFrame.union, summaries[name]).write.parquet(
                TableSet.path_in(folder, name)
            )

        _run_per_table(spark, write_summary, summaries)

    combined_checksums = (
        [*new, *previous.manifest(table).checksums] for table, new in changed.items()
    )
    with sized_tasks(
        spark, max(Checksum.total(combined).rows for combined in combined_checksums)
    ):
        return result_reader.parquet(
            TableSet.path_in(table_set.publish(write_snapshot), AFFECTED)
        )


def snapshot_term_awards(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
    buckets: int = 0,
) -> DataFrame:
    """Create or refresh a bucketed snapshot, then run ``term_awards_export`` against it.

    Use this to rerun a term while the source is live: each run reads one verified version of every
    table and shuffles neither the class log nor the tests. A new snapshot has ``buckets`` buckets,
    defaulting to the number of shuffle partitions its tables need.
    """
    outputs = Outputs(spark, output)
    snapshot = outputs.table_set("snapshot")
    if snapshot.exists():
        source_change_capture(spark, source, outputs.location)
    else:
        reader = open_source(spark, source)
        with reader.sized_for(*STUDENT_TABLES):
            source_snapshot(
                spark,
                reader,
                outputs.location,
                buckets or estimate_shuffle_partitions(spark),
            )
    return term_awards_export(spark, snapshot.path, outputs.location, run_term, policy)


def _run_per_table(
    spark: SparkSession, step: Callable[[str], Any], tables: Iterable[str]
) -> Mapping[str, Any]:
    return dict(
        zip(
            tables, run_concurrently(spark, *(partial(step, table) for table in tables))
        )
    )


def _copy_table(
    table: str, source: SourceReader, folder: str, buckets: int
) -> SnapshotReader:
    """Copy a table into ``folder``, write its manifest, and return a reader for that table only."""
    spark = source.spark
    path = TableSet.path_in(folder, table)
    df = source.stored(table)
    split = source.split(table)
    is_jdbc = isinstance(source, JdbcReader)
    hot_keys = []
    if buckets:
        # The layout write scans its input more than once, so materialize to avoid repeat JDBC reads.
        hot_keys = write_with_layout(
            table, materialize_to_parquet(df) if is_jdbc else df, path, buckets
        )
    else:
        df.write.parquet(path)
    manifest = Manifest(df.schema, buckets, hot_keys, split if is_jdbc else None)

    copied_df = SnapshotReader(spark, {table: path}, {table: manifest}).whole(table)
    ranges = KeyRanges.of(copied_df, split)
    checksums = ranges.checksums(copied_df)
    if is_jdbc and split and split.largest_part is None:
        measured_split = replace(
            split, largest_part=max(checksum.rows for checksum in checksums)
        )
        manifest = replace(manifest, database_split=measured_split)
    replace(manifest, ranges=ranges, checksums=checksums).write(spark, path)
    return SnapshotReader(spark, {table: path})


def _verify_copy(
    table: str, copy: SnapshotReader, source: SourceReader, expected: Checksum
) -> None:
    """Reject the copy if the source changed mid-read, since partitions are read at different times."""
    actual = Checksum.total(copy.manifest(table).checksums)
    if actual.rows != (source_count := source.count(table)):
        raise LoadRejectedError(
            f"{actual.rows} rows of {table} were copied, the source has {source_count}"
        )
    if actual != expected:
        raise LoadRejectedError(
            f"rows of {table} changed while the table was being copied"
        )


def _update_table(
    table: str,
    previous: SnapshotReader,
    source: SourceReader,
    checksums: list[Checksum],
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Copy a changed table, write its diff, and return its control totals and affected students."""
    previous_manifest = previous.manifest(table)
    current = _copy_table(table, source, folder, previous_manifest.buckets)
    _verify_copy(table, current, source, Checksum.total(checksums))
    checksum_pairs = enumerate(zip_longest(checksums, previous_manifest.checksums))
    changed_ranges = [index for index, (new, old) in checksum_pairs if new != old]
    changes_df = _write_changes(table, previous, current, changed_ranges, folder)
    student_id = rtrim(SNAPSHOT_TABLES[table] or lit(None))
    students_df = affected_students(changes_df, current.raw(table), student_id)
    return _totals(table, current), students_df.select(
        lit(table).alias("table_name"), "*"
    )


def _write_changes(
    table: str,
    previous: SnapshotReader,
    current: SnapshotReader,
    ranges: list[int],
    folder: str,
) -> DataFrame:
    in_ranges = previous.manifest(table).ranges.within(ranges)
    changes_df = diff_rows(
        previous.whole(table).filter(in_ranges), current.whole(table).filter(in_ranges)
    )
    path = TableSet.path_in(folder, f"{CHANGES}/{table}")
    changes_df.write.parquet(path)
    return previous.spark.read.schema(changes_df.schema).parquet(path)


def _totals(table: str, copy: SourceReader) -> DataFrame:
    return profile_columns(copy.stored(table)).select(
        lit(table).alias("table_name"), "*"
    )
