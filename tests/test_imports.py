"""Tests for point file and source extract ingestion: parsing, rejection, quarantine and reloads."""

import os
from datetime import timedelta

import pytest

from milepost.plans.imports import (
    award_file_import,
    award_file_upsert,
    import_line_check,
    refused_file_losses,
)
from milepost.plans.loads import class_table_load, source_validation
from milepost.plans.resends import award_file_resends
from milepost.sources import point_files
from milepost.sources.outputs import Outputs
from milepost.sources.point_files import read_point_files
from milepost.sources.tables import Table
from tests.college import HEADER, NOON, College
from tests.results import to_row_counts, rows


def write_file(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\r\n" for line in (HEADER, *lines)).encode("cp1252")
    )


def test_split_file_preserves_line_numbers_and_non_ascii_characters(spark, tmp_path):
    lines = [f"S{i},café – 5€,A,20171" for i in range(400)] + ["", "a\nb"]
    write_file(tmp_path / "long.csv", *lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_point_files(session, tmp_path)
    assert rows(lines_df, "line_no", "line_text") == to_row_counts(
        *enumerate([HEADER, *lines], start=1)
    )


def test_import_loads_or_rejects_each_file_independently(spark, tmp_path):
    write_file(
        tmp_path / "in/good.csv", '"DS00000001","AHS","A","20171"', "S2,ABE-MA,,20171"
    )
    write_file(tmp_path / "in/bad.csv", "S3,ABE,A,20171", "S3,ABE,AAA,20171", "")
    write_file(tmp_path / "in/header_only.csv")
    outputs = Outputs(spark, tmp_path / "out")
    for _ in range(2):
        loaded_df = award_file_import(
            spark, tmp_path / "in", outputs.location, delimited=True
        )
    assert rows(loaded_df.drop("file_id")) == to_row_counts(
        (2, "S00000001", "LS", "1532010202", "A", "20171", "Z", "7517"),
        (3, "S2", "LA", "1532010301", "", "20171", "Z", "8500"),
    )
    assert outputs.table("imported_points").read().count() == 2
    rejected_df = outputs.table("refused_files").read()
    assert rows(
        rejected_df, "file_path", "first_bad_line", "first_verdict"
    ) == to_row_counts((f"file:{tmp_path}/in/bad.csv", 3, "point_too_long"))


def test_import_loads_same_filename_from_two_directories_and_reports_unread_files(
    spark, tmp_path
):
    write_file(tmp_path / "north é+/p 1%.csv", "S1,AHS,A,20171")
    write_file(tmp_path / "south/p 1%.csv", "S2,AHS,A,20171")
    write_file(tmp_path / "south/_late.csv", "S3,AHS,A,20171")
    (tmp_path / "south/empty.csv").touch()
    outputs = Outputs(spark)
    loaded_df = award_file_import(
        spark, f"{tmp_path}/*/*.csv", outputs.location, delimited=True
    )
    assert rows(loaded_df, "stdnt_id", "line_no") == to_row_counts(("S1", 2), ("S2", 2))
    assert rows(
        outputs.table("refused_files").read(), "file_path", "first_verdict"
    ) == to_row_counts((f"file:{tmp_path}/south/_late.csv", "not_read"))


def test_upsert_applies_changed_and_repaired_files_and_skips_unchanged(spark, tmp_path):
    def run_upsert():
        result_df = award_file_upsert(
            spark, tmp_path / "in", tmp_path, delimited=True, batches=1
        )
        return rows(result_df, "stdnt_id", "trm_yr_rptd", "times_sent")

    write_file(tmp_path / "in/changed.csv", "S1,AHS,A,20161")
    write_file(tmp_path / "in/repaired.csv", "S2,AHS,A,20161", "broken")
    write_file(tmp_path / "in/same.csv", "S3,AHS,A,20161")
    assert run_upsert() == to_row_counts(("S1", "20161", 1), ("S3", "20161", 1))

    write_file(tmp_path / "in/changed.csv", "S1,AHS,A,20171")
    write_file(tmp_path / "in/repaired.csv", "S2,AHS,A,20161")
    write_file(tmp_path / "in/same.csv", "S3,AHS,A,20161")
    assert run_upsert() == to_row_counts(
        ("S1", "20171", 2), ("S2", "20161", 1), ("S3", "20161", 1)
    )


def test_import_rejects_and_reports_files_with_non_crlf_line_endings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(point_files, "_MAX_LINE_BYTES", 500)
    line = "S1,AHS,A,2017"
    contents = {
        "lf": f"{HEADER}\n{line}\n".encode(),
        "cr": f"{HEADER}\r{line}\r".encode(),
        "lf_header_alone": f"{HEADER}\n".encode(),
        "lf_at_the_end": f"{HEADER}\r\n{line}\r\n{line}\n".encode(),
        "wide_characters": f"{HEADER}\r\n{line}\r\n".encode("utf-16"),
        "long_lf": f"{line}\n".encode() * 100,
        "long_lf_inside": f"{HEADER}\r\n{(line + chr(10)) * 100}\r\n{line}\r\n".encode(),
        "unterminated": f"{HEADER}\r\nS2,AHS,A,20171".encode(),
        "marked": f"{HEADER}\r\nS3,AHS,A,20171\r\n".encode("utf-8-sig"),
        "quoted_break": f'{HEADER}\r\nS4,"two\nlines",A,20171\r\n'.encode(),
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    loaded_df = award_file_import(spark, tmp_path / "in", tmp_path, delimited=True)
    assert rows(loaded_df, "stdnt_id") == to_row_counts(("S2",), ("S3",), ("S4",))
    rejected_files = Outputs(spark, tmp_path).table("refused_files").read().collect()
    assert {
        row.file_path.rpartition("/")[2]: (row.first_bad_line, row.first_verdict)
        for row in rejected_files
    } == {
        **dict.fromkeys(
            ("lf", "cr", "lf_header_alone", "wide_characters"), (1, "bad_line_end")
        ),
        "lf_at_the_end": (3, "bad_line_end"),
        **dict.fromkeys(("long_lf", "long_lf_inside"), (0, "not_read")),
    }


def test_upsert_applies_reverted_file_despite_older_mtime(spark, tmp_path):
    def upsert_file(term, mtime):
        write_file(tmp_path / "in/p.csv", f"S1,AHS,A,{term}")
        os.utime(tmp_path / "in/p.csv", (mtime, mtime))
        result_df = award_file_upsert(
            spark, tmp_path / "in", tmp_path, delimited=True, batches=1
        )
        return rows(result_df, "trm_yr_rptd", "times_sent")

    upsert_file("20171", 1000)
    upsert_file("20172", 2000)
    assert (
        upsert_file("20171", 1000)
        == upsert_file("20171", 3000)
        == to_row_counts(("20171", 3))
    )
    history_df = Outputs(spark, tmp_path).table("file_versions").read()
    assert rows(history_df, "version") == to_row_counts((1,), (2,), (3,))
    assert len(rows(history_df, "content_id")) == 2


def test_lost_points_exclude_those_recorded_elsewhere_for_same_program(spark, tmp_path):
    college = College()
    lost_lines = ["S1,ABE-MA,A,20171", "S2,AHS,B,20171"]
    no_point_lines = ["S1,AHS,Z,20171", "S1,AHS,,20171"]
    college.point_file(
        1,
        *lost_lines,
        *no_point_lines,
        "S1,ESOL,A,20171",
        "S2,ABE-MA,B,20171",
        "broken",
    )
    college.point_file(2, "S2,ABE,B,20171")
    college.reported_point("S1", "20171", "ESOL", "A")
    assert rows(refused_file_losses(spark, college.write(tmp_path))) == to_row_counts(
        (1, 8, 1, 2)
    )


def test_deliveries_are_compared_in_arrival_order_regardless_of_batching(
    spark, tmp_path, stop_before
):
    def run_resends(*files):
        college = College()
        for file_id, day_offset, *lines in files:
            college.point_file(file_id, *lines, at=NOON + timedelta(days=day_offset))
        return rows(
            award_file_resends(spark, college.write(tmp_path / "in"), tmp_path / "out")
        )

    line_a, line_b, line_c = (f"S1,AHS,{point},20171" for point in "ABC")
    target = Outputs(spark, tmp_path / "out").table("resent_points")
    assert run_resends(
        (9, 0, line_a, line_a, line_b), (2, 5, line_b, line_c)
    ) == to_row_counts((9, 1, "changed", 3, 2, 0, 0), (2, 2, "changed", 2, 1, 1, 1))
    stop_before("deliveries", 3)
    with pytest.raises(OSError, match="made-up stop"):
        run_resends((3, 1), (4, 2, line_c, line_b), (5, 3, line_a, "broken"))
    assert run_resends((6, 6, line_c, line_c)) == to_row_counts(
        (9, 1, "changed", 3, 2, 0, 0),
        (3, 2, "changed", 0, 0, 2, 0),
        (4, 3, "changed", 2, 2, 0, 0),
        (5, 4, "refused", 0, None, None, None),
        (2, 5, "unchanged", 2, 0, 0, 2),
        (6, 6, "changed", 2, 0, 1, 1),
    )
    assert rows(target.read(), "comp_point_id") == {("C",): 2}


def test_changed_content_at_same_path_creates_new_delivery(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "in/points.csv"
    target = Outputs(spark, tmp_path).table("resent_points")

    def deliver_file(*lines, line_ending=b"\r\n"):
        write_file(path, *lines)
        path.write_bytes(path.read_bytes().replace(b"\r\n", line_ending))
        deliveries_df = award_file_resends(spark, path, tmp_path, delimited=True).sort(
            "delivery_no"
        )
        return [row.status for row in deliveries_df.collect()], target.read().count()

    assert deliver_file("S1,AHS,A,20171") == (["changed"], 1)
    version = target.head().version
    assert deliver_file("S1,AHS,A,20171") == (["changed"], 1)
    assert target.head().version == version
    assert deliver_file("broken") == (["changed", "refused"], 0)
    assert deliver_file("S1,AHS,A,20171", line_ending=b"\n") == (
        ["changed", "refused", "refused"],
        0,
    )

    scanned_partitions = set()
    original_read = Table.read

    def spy_read(table, partitions=None):
        if table.path.endswith("delivered_points"):
            scanned_partitions.update(partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    assert deliver_file("S1,AHS,A,20171") == (
        ["changed", "refused", "refused", "unchanged"],
        1,
    )
    assert len(scanned_partitions) == 2


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    college = College()
    college.point_file(1, "S1,AHS,A,20171", '"S1,AHS,A,20171', HEADER)
    outputs = Outputs(spark, tmp_path / "out")
    import_line_check(spark, college.write(tmp_path / "in"), outputs.location)
    quarantine_df = outputs.table("quarantine/import_lines").read()
    assert rows(quarantine_df, "line_no", "line_text", "verdict") == to_row_counts(
        (3, '"S1,AHS,A,20171', "malformed"), (4, HEADER, "point_too_long")
    )


def test_upsert_applies_each_file_exactly_once_after_failure(
    spark, tmp_path, stop_before
):
    college = College()
    outputs = Outputs(spark, tmp_path / "out")
    for file_id in range(1, 7):
        college.point_file(file_id, f"S00000001,AHS,A,2016{file_id}")
    college.point_file(7, "S00000001,AHS,A,20167", "")
    source = college.write(tmp_path / "in")
    stop_before("sent_points", 3)
    with pytest.raises(OSError, match="made-up stop"):
        award_file_upsert(spark, source, outputs.location)

    college.point_file(8, "DS00000001,AHS,A,20168", at=NOON - timedelta(days=1))
    result_df = award_file_upsert(
        spark, college.write(tmp_path / "in"), outputs.location
    )
    assert rows(result_df, "stdnt_id", "trm_yr_rptd", "times_sent") == to_row_counts(
        ("S00000001", "20166", 7)
    )
    file_register_df = outputs.keyed_table("file_register", "file_id").read()
    assert rows(file_register_df, "status") == {("applied",): 7, ("refused",): 1}


def test_reload_overwrites_only_requested_terms(spark, tmp_path):
    def write_extract(*enrollments):
        college = College()
        for student, term in enrollments:
            college.add(
                "class_enrollments", student, "C", term, "1", "20160231", "", None, "A"
            )
        return college.write(tmp_path / "in")

    outputs = Outputs(spark, tmp_path / "out")
    initial_source = write_extract(("a", "20161"), ("b", "20162"), ("c", "20163"))
    class_table_load(spark, initial_source, outputs.location)
    updated_source = write_extract(
        ("x", "20161"), ("y", "20162"), ("y ", "20162 "), ("z ", "20164 ")
    )
    result_df = class_table_load(
        spark, updated_source, outputs.location, terms=["20162", "20163"]
    )
    assert rows(result_df, "stdnt_id", "term", "copies") == to_row_counts(
        ("a", "20161", 1), ("y", "20162", 2)
    )
    quarantine_df = outputs.table("quarantine/unknown_term_classes").read()
    assert rows(quarantine_df) == to_row_counts(
        ("z ", "C", "20164 ", "1", "20160231", "", None, "A")
    )


def test_validation_quarantines_raw_rows_with_all_failed_rules(spark, tmp_path):
    college = College()
    outputs = Outputs(spark, tmp_path / "out")
    college.course("KNOWN", "11101")
    college.enroll("fine", "KNOWN")
    invalid_row = ("lost ", "OTHER", "20164", "9", None, "20160231", None, "A ")
    college.rows["class_enrollments"] += [invalid_row, invalid_row]
    report_df = source_validation(
        spark, college.write(tmp_path / "in"), outputs.location
    )
    failed_rules = ("unknown_term", "unknown_course", "bad_date", "no_add_entry")
    assert rows(outputs.table("quarantine/class_enrollments").read()) == to_row_counts(
        (*invalid_row, 2, failed_rules)
    )
    assert outputs.table("quarantine/class_log").read().isEmpty()
    assert rows(report_df, "bad_rows", "total_rows") == {
        (2, 3): 4,
        (0, 1): 2,
        (0, 0): 4,
    }
