"""Tests for award job outputs and their behaviour across multiple terms and reruns."""

import csv
from collections import defaultdict
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from milepost.errors import InvalidRequestError
from milepost.plans.awards import abe_awards, award_backfill, term_awards_export
from milepost.plans.student_files import student_record_pages
from milepost.plans.upkeep import award_ledger_merge, late_test_award_refresh
from milepost.rules import CIP_CODES
from milepost.sources.outputs import Outputs
from tests.college import College
from tests.results import to_row_counts, rows, get_sql_rows


def read_exported_rows(outputs, name):
    (folder,) = outputs.export(name).current_folders()
    exported_rows = []
    for part_path in Path(folder).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ["STDNT_ID", "CIP_CD", "LCP", "Completion Date"]
        exported_rows += map(tuple, data_rows)
    return to_row_counts(*exported_rows)


def to_export_rows(awards):
    return to_row_counts(
        *(
            (student, cip, lcp, str(day or ""))
            for student, _, cip, lcp, day, _ in awards
        )
    )


def test_run_overwrites_previous_outputs(spark, messy, tmp_path):
    outputs = Outputs(spark, tmp_path)
    previous_df = term_awards_export(spark, messy, tmp_path, run_term="20162")
    assert rows(previous_df) == to_row_counts(
        *get_sql_rows(messy, "term_awards_export", "20162")
    )

    term_awards_export(spark, messy, tmp_path)
    abe_awards(spark, messy, tmp_path)
    assert read_exported_rows(outputs, "award_export") == to_export_rows(
        get_sql_rows(messy, "term_awards_export")
    )
    query_by_table = {
        "start_terms": "continuous_start_terms",
        "designations": "skill_designations",
    }
    for table, query_name in query_by_table.items():
        assert rows(outputs.table(table).read()) == to_row_counts(
            *get_sql_rows(messy, query_name)
        )


@pytest.mark.parametrize("run_term", ["20174", "20183"])
def test_invalid_run_term_writes_no_output(spark, messy, tmp_path, run_term):
    with pytest.raises(InvalidRequestError):
        term_awards_export(spark, messy, tmp_path, run_term)
    assert not any(tmp_path.iterdir())


def compute_awards_sequentially(source, run_terms):
    """Compute the expected awards one term at a time, carrying held points forward."""
    held_points, awards = set(), []

    def award_if_new(student, program, lcp, day, term):
        point = (student, CIP_CODES[program], lcp)
        if point in held_points:
            return False
        held_points.add(point)
        awards.append((student, program, *point[1:], day, term))
        return True

    for term in run_terms:
        held_points.update(
            row[:3] for row in get_sql_rows(source, "known_points", term)
        )
        for student, strand, *_, lcp, _, day in sorted(
            get_sql_rows(source, "level_gains", term)
        ):
            award_if_new(student, "ESOL" if strand == "ESOL" else "ABE", lcp, day, term)
        candidates_by_class = defaultdict(list)
        for student, course, day, priority, *_, lcp in get_sql_rows(
            source, "ahs_point_candidates", term
        ):
            candidates_by_class[student, day is None, day, course].append(
                (priority, lcp)
            )
        for (student, _, day, _), candidates in sorted(candidates_by_class.items()):
            for _, lcp in sorted(candidates):
                if award_if_new(student, "AHS", lcp, day, term):
                    break
        awards += [(*row, term) for row in get_sql_rows(source, "direct_awards", term)]
    return awards


def test_backfill_matches_sequential_term_runs(spark, messy, tmp_path, stop_before):
    outputs = Outputs(spark, tmp_path)
    all_terms = sorted(row[0] for row in get_sql_rows(messy, "calendar"))[:-1]
    all_awards = compute_awards_sequentially(messy, all_terms)
    assert rows(award_backfill(spark, messy, tmp_path)) == to_row_counts(*all_awards)

    rerun_terms = ["20163", "20171"]
    rerun_awards = compute_awards_sequentially(messy, rerun_terms)
    stop_before("awards_by_term", 2)
    with pytest.raises(OSError, match="made-up stop"):
        award_backfill(spark, messy, tmp_path, *rerun_terms)
    assert rows(outputs.table("awards_by_term").read()) == to_row_counts(*all_awards)
    assert rows(award_backfill(spark, messy, tmp_path, *rerun_terms)) == to_row_counts(
        *rerun_awards
    )
    assert read_exported_rows(outputs, "backfill_export") == to_export_rows(
        rerun_awards
    )
    unchanged_awards = [row for row in all_awards if row[-1] not in rerun_terms]
    assert rows(outputs.table("awards_by_term").read()) == to_row_counts(
        *unchanged_awards, *rerun_awards
    )


def test_ledger_merge_is_idempotent(spark, tmp_path, stop_before):
    college = College()
    college.direct_course("TRADE", "L9", "A")
    for student in ("new", "known"):
        college.passes(student, "TRADE", on="20161101")
        college.passes(student, "TRADE", on="20161201")
    college.reported_point("known", "20151", "L9", " A")
    college.reported_point("idle", "20152", "L9", "A")
    source = college.write(tmp_path / "in")
    outputs = Outputs(spark, tmp_path / "out")
    cip = CIP_CODES["L9"]
    completion_date = date(2016, 11, 1)
    expected = to_row_counts(
        ("new", cip, "A", "20171", "20171", 1, completion_date),
        ("known", cip, "A", "20151", "20171", 2, completion_date),
        ("idle", cip, "A", "20152", "20152", 1, None),
    )
    stop_before("award_ledger", 2)
    with pytest.raises(OSError, match="made-up stop"):
        award_ledger_merge(spark, source, outputs.location)
    for expected_counts in ([1, 1, 1], [0, 0, 3]):
        assert rows(award_ledger_merge(spark, source, outputs.location)) == expected
        report = outputs.report("ledger_merge").latest()
        assert [
            report[metric] for metric in ("inserted", "updated", "unchanged")
        ] == expected_counts


def test_late_test_refresh_matches_full_recalculation(spark, messy, tmp_path):
    def get_completion_dates(source):
        return {row[:3]: row[4] for row in get_sql_rows(source, "new_level_points")}

    on_time = College.read(messy)
    cutoff = datetime(2017, 1, 9, tzinfo=UTC)
    on_time.rows["subtests"] = [
        row for row in on_time.rows["subtests"] if row[-1] < cutoff
    ]
    old = get_completion_dates(on_time.write(tmp_path / "on_time"))
    new = get_completion_dates(messy)
    change_types = {
        (False, True): "added",
        (True, False): "withdrawn",
        (True, True): "redated",
    }
    expected = [
        (
            *point,
            change_types[point in old, point in new],
            old.get(point),
            new.get(point),
        )
        for point in old | new
        if old.get(point) != new.get(point)
    ]
    assert {row[3] for row in expected} == set(change_types.values())

    outputs = Outputs(spark, tmp_path / "out")
    keys = ("stdnt_id", "cip_cd", "lcp")
    assert rows(
        late_test_award_refresh(spark, messy, outputs.location)
    ) == to_row_counts(*expected)
    assert late_test_award_refresh(spark, messy, outputs.location).isEmpty()
    stored_df = outputs.keyed_table("level_awards/20171", *keys).read()
    assert rows(stored_df, *keys, "completion_date") == to_row_counts(
        *((*point, day) for point, day in new.items())
    )


def test_concatenated_pages_match_full_student_record(spark, messy):
    merged_by_student = defaultdict(lambda: [(), (), ()])
    pages = rows(student_record_pages(spark, messy, page_size=40))
    for student, _, designation, *arrays in sorted(pages.elements()):
        assert 0 < sum(map(len, arrays)) <= 40
        merged = merged_by_student[student, designation]
        merged[:] = (acc + entries for acc, entries in zip(merged, arrays))
    records = [(*student, *arrays) for student, arrays in merged_by_student.items()]
    assert to_row_counts(*records) == to_row_counts(
        *get_sql_rows(messy, "student_records")
    )
