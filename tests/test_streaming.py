"""Tests for stream recovery after failures and handling of late, duplicate and out-of-order records."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from milepost.errors import InvalidRequestError
from milepost.session import STATE_STORE_SETTINGS
from milepost.sources.outputs import Outputs
from milepost.sources.tables import KeyedTable, Table
from milepost.streaming import points, registration, scores
from tests.college import HEADER, NOON, College
from tests.results import to_row_counts, rows


class IncrementalSource:
    """A test source that adds new files to one table between runs of a streaming job."""

    def __init__(self, spark, folder, table, job):
        self.college = College()
        self._spark = spark
        self._folder = folder
        self._table = table
        self._job = job

    def run(self):
        """Write the rows added since the last run and run the job to process them."""
        source = self.college.write(self._folder / "in", followed=self._table)
        return self._job(self._spark, source, self._folder / "out", batches=10)

    def run_into_stop(self):
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            self.run()


def at(minutes=0, hours=0):
    return NOON + timedelta(hours=hours, minutes=minutes)


def test_single_file_is_replayed_in_batches_and_reruns_ingest_only_new_rows(
    spark, tmp_path
):
    college, output = College(), tmp_path / "out"
    staging_table = Outputs(spark, output / "stream_award_file_ingest").table(
        "staged_points"
    )

    def run():
        register_df = points.stream_award_file_ingest(
            spark, college.write(tmp_path / "in"), output
        )
        return rows(register_df, "file_id", "data_lines")

    college.point_file(1, *["S1,AHS,A,20171"] * 5)
    assert run() == to_row_counts((1, 5))
    assert len(staging_table.current_folders()) == 3
    college.add("import_lines", 1, 7, NOON, "S1,AHS,A,20171")
    assert run() == run() == to_row_counts((1, 6))


@pytest.mark.parametrize("stop", ["stop_before", "stop_after"])
def test_roster_batch_is_applied_exactly_once_after_failure_at_commit(
    spark, tmp_path, request, stop
):
    feed = IncrementalSource(
        spark, tmp_path, "class_log", registration.stream_roster_state
    )
    feed.college.log("ann", "1", "A", 20160901)
    feed.college.log("ben", "1", "A", 20160905)
    assert rows(feed.run()) == to_row_counts(("1", 2, 0, 0, date(2016, 9, 5)))

    feed.college.log("ann", "1", "D", 20160901)
    feed.college.log("ben", "1", "W", 20160904)
    request.getfixturevalue(stop)("rosters", 3)
    feed.run_into_stop()
    assert rows(feed.run()) == to_row_counts(("1", 1, 1, 0, date(2016, 9, 5)))

    feed.college.log("ann", "1", "W", 20160902)
    assert rows(feed.run()) == to_row_counts(("1", 1, 0, 1, date(2016, 9, 5)))


def test_rosters_match_full_replay_after_many_out_of_order_batches(spark, tmp_path):
    college = College()
    rng = random.Random(3)
    latest_by_key = {}
    for _ in range(35):
        for _ in range(12):
            key = f"student {rng.randrange(40)}", f"section {rng.randrange(3)}"
            day = rng.randint(1, 28)
            action = rng.choice("ADW")
            event = day, college.log(*key, action, 20160900 + day)[0], action
            latest_by_key[key] = max(event, latest_by_key.get(key, event))
        source = college.write(tmp_path / "in", followed="class_log")

    def build_expected_roster(section):
        days, _, actions = zip(
            *(
                event
                for (_, event_section), event in latest_by_key.items()
                if event_section == section
            )
        )
        return section, *map(actions.count, "ADW"), date(2016, 9, max(days))

    rosters_df = registration.stream_roster_state(spark, source, tmp_path, batches=1000)
    assert rows(rosters_df) == to_row_counts(
        *(build_expected_roster(f"section {number}") for number in range(3))
    )
    assert registration.open_roster_table(
        Outputs(spark, tmp_path / "stream_roster_state")
    ).has_batch(34)


def test_late_event_merges_two_sessions_and_duplicate_is_ignored(
    spark, tmp_path, stop_before
):
    feed = IncrementalSource(
        spark, tmp_path, "class_log", registration.stream_registration_sessions
    )
    first_event = feed.college.log("ann", "1", "A", None, at(0))
    feed.college.log("ann", "1", "D", None, at(60))
    assert feed.run().count() == 2

    feed.college.add("class_log", *first_event)
    feed.college.log("ann", "1", "G", None, at(30))
    feed.college.log("ann", "1", "G", None, at(-30))
    stop_before("sessions", 3)
    feed.run_into_stop()
    start, end = (timestamp.replace(tzinfo=None) for timestamp in (at(-30), at(60)))
    assert rows(feed.run()) == to_row_counts(("ann", start, end, 4, 1, 1))


def test_retrying_committed_batch_preserves_streaming_state(
    spark, tmp_path, stop_after
):
    feed = IncrementalSource(
        spark, tmp_path, "class_log", registration.stream_daily_log_counts
    )
    backdated_event = feed.college.log("ann", "1", "A", 20160824)
    stop_after("daily_counts", 2)
    feed.run_into_stop()

    feed.college.add("class_log", *backdated_event)
    feed.college.log("ann", "1", "A", 20160825)
    assert rows(feed.run()) == to_row_counts((NOON.date(), "A", 2, 1, 0))


def test_drop_arriving_before_its_add_emits_one_alert(spark, tmp_path, stop_before):
    feed = IncrementalSource(
        spark, tmp_path, "class_log", registration.stream_quick_drops
    )
    drop_event = feed.college.log("ann", "1", "D", None, at(hours=336))
    feed.college.log("ann", "1", "D", None, at(hours=336, minutes=1))
    assert feed.run().isEmpty()

    add_event = feed.college.log("ann", "1", "A", None, at())
    feed.college.log("ann", "1", "D", None, at())
    feed.college.add("class_log", *drop_event)
    stop_before("alerts", 3)
    feed.run_into_stop()
    feed.college.add("class_log", *add_event)
    assert rows(feed.run(), "add_log_id", "drop_log_id") == to_row_counts(
        (add_event[0], drop_event[0])
    )


def test_later_score_retracts_award(spark, tmp_path, stop_before):
    feed = IncrementalSource(spark, tmp_path, "subtests", scores.stream_level_awards)
    feed.college.subject_course("MATH1", "MA", "1")
    for student in ("ann", "ben"):
        feed.college.enroll(student, "MATH1")
        feed.college.sits(student, "MA", 20160801, 1.5)
        feed.college.sits(student, "MA", 20161101, 2.5)
    assert rows(feed.run(), "stdnt_id", "lcp") == to_row_counts(
        ("ann", "A"), ("ben", "A")
    )

    feed.college.sits("ann", "MA", 20161201, 1.8)
    feed.college.sits("ben", "MA", 20161101, 2.5)
    feed.college.sits("not enrolled", "MA", 20161101, 2.5)
    stop_before("awards", 3)
    feed.run_into_stop()
    assert rows(feed.run(), "stdnt_id", "lcp") == to_row_counts(("ben", "A"))
    checkpoint = tmp_path / "out/stream_level_awards/20171/checkpoint"
    state_df = spark.read.format("statestore").load(str(checkpoint))
    assert rows(state_df, "key.stdnt_id") == to_row_counts(("ann",), ("ben",))

    feed.college.enroll("not enrolled", "MATH1")
    with pytest.raises(InvalidRequestError, match="use a new output"):
        feed.run()


def test_checkpoint_without_job_metadata_is_rejected(spark, tmp_path):
    feed = IncrementalSource(
        spark, tmp_path, "class_log", registration.stream_roster_state
    )
    (tmp_path / "out/stream_roster_state/checkpoint").mkdir(parents=True)
    with pytest.raises(InvalidRequestError, match="use a new output"):
        feed.run()


def test_duplicate_grade_is_ignored_but_regrade_earns_award(
    spark, tmp_path, stop_after
):
    feed = IncrementalSource(
        spark, tmp_path, "class_enrollments", points.stream_direct_awards
    )
    feed.college.direct_course("TRADE", "L9", "A")
    feed.college.passes("ann", "TRADE", on="")
    feed.run()

    feed.college.passes("ann", "TRADE", on="")
    feed.college.passes("ann", "TRADE", on="20161201")
    stop_after("awards", 3)
    feed.run_into_stop()
    assert rows(feed.run(), "completion_date") == to_row_counts(
        (None,), (date(2016, 12, 1),)
    )


def test_late_malformed_line_rejects_previously_accepted_file(
    spark, tmp_path, stop_before
):
    feed = IncrementalSource(
        spark, tmp_path, "import_lines", points.stream_award_file_ingest
    )
    feed.college.add("import_lines", 1, 3, NOON, "S1,AHS,A,20171")
    assert rows(feed.run()) == to_row_counts((1, "accepted", 1, 0, None, None))

    feed.college.add("import_lines", 1, 2, NOON, "S1,AHS")
    feed.college.add("import_lines", 1, 1, NOON, HEADER)
    stop_before("file_register", 3)
    feed.run_into_stop()
    assert rows(feed.run()) == to_row_counts((1, "refused", 2, 1, 2, "malformed"))
    outputs = Outputs(spark, tmp_path / "out" / "stream_award_file_ingest")
    assert rows(outputs.table("staged_points").read(), "line_no") == to_row_counts((3,))
    assert rows(outputs.table("quarantine").read(), "line_no") == to_row_counts((2,))


def test_registration_dates_stream_resumes_and_uses_rocksdb_state_store(
    spark, tmp_path, stop_before
):
    unconfigured_spark = spark.newSession()
    for config_key in STATE_STORE_SETTINGS:
        unconfigured_spark.conf.unset(config_key)
    feed = IncrementalSource(
        unconfigured_spark,
        tmp_path,
        "class_log",
        registration.stream_registration_dates,
    )
    latest_event = feed.college.log("ann", "1", "A", 20160905)
    feed.run()

    feed.college.log("ann", "1", "A", 20160901)
    other_event = feed.college.log("ben", "1", "A", 20160902)
    stop_before("registration_dates", 3)
    feed.run_into_stop()
    assert rows(feed.run()) == to_row_counts(
        ("ann", "1", date(2016, 9, 5), latest_event[0]),
        ("ben", "1", date(2016, 9, 2), other_event[0]),
    )
    offsets = tmp_path / "out/stream_registration_dates/checkpoint/offsets/0"
    assert "RocksDBStateStoreProvider" in offsets.read_text()


def test_latest_scores_stream_resumes_and_late_score_updates_only_history(
    spark, tmp_path, stop_before
):
    feed = IncrementalSource(spark, tmp_path, "subtests", scores.stream_latest_scores)
    feed.college.sits("ann", "R", 20161101, 185)
    feed.run()

    feed.college.sits("ann", "R", 20160101, 200)
    stop_before("latest_scores", 3)
    feed.run_into_stop()
    assert rows(feed.run()) == to_row_counts(
        ("ann", "R", date(2016, 11, 1), 185, 1, date(2016, 1, 1), 200)
    )


def test_backlog_is_split_into_batches_by_byte_limit(spark, tmp_path):
    college, rng = College(), random.Random(0)
    for file_id in range(3):
        college.point_file(file_id, rng.randbytes(600_000).hex())
        source = college.write(tmp_path / "in", followed="import_lines")
    points.stream_award_file_ingest(spark, source, tmp_path, batches=1, batch_mb=1)
    assert (
        Outputs(spark, tmp_path / "stream_award_file_ingest")
        .table("quarantine")
        .has_batch(2)
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (registration.stream_registration_sessions, "sessions"),
        (registration.stream_quick_drops, "entries"),
    ],
)
def test_small_batch_prunes_most_history_partitions(
    spark, tmp_path, monkeypatch, job, table
):
    feed = IncrementalSource(spark, tmp_path, "class_log", job)
    for month in range(48):
        feed.college.log(
            "desk", f"section {month}", "A", 20160901, at(hours=730 * month)
        )
    feed.run()

    scan_fractions, original_scan = [], Table._scan

    def scan_spy(scanned_table, folders, schema):
        if scanned_table.path.endswith(table):
            scan_fractions.append(len(folders) / len(scanned_table.head().folders))
        return original_scan(scanned_table, folders, schema)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    for month in (0, 47):
        feed.college.log(
            "desk", f"section {month}", "D", 20160902, at(1, hours=730 * month)
        )
    assert feed.run().count() == (2 if table == "entries" else 48)
    assert 0 < scan_fractions[0] <= 0.25


def _add_log_entry(college, student, number):
    college.log(
        student, f"section {number}", "AD"[len(college.rows["class_log"]) % 2], 20160901
    )


def _add_test_score(college, student, number):
    day = date(2016, 8, 1) + timedelta(days=4 * number)
    college.sits(student, "MA", int(f"{day:%Y%m%d}"), 1.5 + number % 3)


@pytest.mark.parametrize(
    "job, table, add",
    [
        (registration.stream_roster_state, "class_log", _add_log_entry),
        (scores.stream_level_awards, "subtests", _add_test_score),
    ],
)
def test_batch_of_1000_random_keys_does_not_read_output_tables(
    spark, tmp_path, monkeypatch, job, table, add
):
    feed = IncrementalSource(spark, tmp_path, table, job)
    students = [f"S{number}" for number in range(5000)]
    feed.college.subject_course("MATH1", "MA", "1")
    for student in students:
        feed.college.enroll(student, "MATH1")
        for number in range(6):
            add(feed.college, student, number)
    feed.college.write(tmp_path / "in", followed=table)
    for student in random.Random(0).sample(students, 1000):
        add(feed.college, student, 5)

    read_paths, read_paths_by_batch = [], {}
    original_read = DataFrameReader.parquet
    original_merge = KeyedTable.merge

    def read_spy(reader, *paths):
        read_paths.extend(path for path in paths if str(tmp_path / "out") in path)
        return original_read(reader, *paths)

    def merge_spy(target_table, changes, batch_id):
        original_merge(target_table, changes, batch_id)
        read_paths_by_batch[batch_id] = list(read_paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_spy)
    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    # Expect one section per student plus the six shared ones, or one award per student (latest score 3.5).
    assert feed.run().count() == len(students) + (6 if table == "class_log" else 0)
    assert read_paths and read_paths_by_batch[0] == read_paths_by_batch[1] == []


def test_multi_day_session_extends_at_both_ends(spark, tmp_path):
    feed = IncrementalSource(
        spark, tmp_path, "class_log", registration.stream_registration_sessions
    )
    for half_hour in (*range(200), *range(201, 400)):
        feed.college.log("desk", "1", "G", None, at(30 * half_hour))
    assert feed.run().count() == 2

    for half_hour in (-1, 200):
        feed.college.log("desk", "1", "A", None, at(30 * half_hour))
    feed.run()
    feed.college.log("desk", "1", "D", None, at(30 * 400))
    start, end = (at(30 * half_hour).replace(tzinfo=None) for half_hour in (-1, 400))
    assert rows(feed.run()) == to_row_counts(("desk", start, end, 402, 2, 1))


def test_tiled_join_on_skewed_key_returns_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(registration, "_ENTRIES_PER_TILE", 4)
    feed = IncrementalSource(
        spark, tmp_path, "class_log", registration.stream_quick_drops
    )
    add_ids = [
        feed.college.log("desk", "1", "A", None, at(hours=10 * n))[0] for n in range(15)
    ]
    drop_ids = [
        feed.college.log("desk", "1", "D", None, at(hours=10 * n))[0]
        for n in range(15, 33)
    ]
    expected_pairs = ((add_id, drop_id) for add_id in add_ids for drop_id in drop_ids)
    assert rows(feed.run(), "add_log_id", "drop_log_id") == to_row_counts(
        *expected_pairs
    )
