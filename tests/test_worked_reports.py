"""Tests for audit and report jobs. Each case populates a college and returns the expected rows."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tests.college import NOON, College
from tests.results import to_row_counts, started_jobs

ESOL = "1532010300"
CASES = {}


def case(fill):
    CASES[fill.__name__] = fill
    return fill


def seat(
    college, student_id, crs_id="C", ref_num="1", term="20171", grade="", state="A"
):
    college.add(
        "class_enrollments", student_id, crs_id, term, ref_num, "", "", grade, state
    )


def add_reported_classes(college, student_id, ics_num, *terms):
    for term in terms:
        college.reported_class(student_id, term, ics_num)


@case
def retests_due(college):
    college.english_course("ENG", "C")
    college.subject_course("MATH", "MA", "1")
    for student_id, retested_skill in [("stale", "R"), ("fresh", "L")]:
        college.enroll(student_id, "ENG")
        college.sits(student_id, "R", 20160208, 195)
        college.sits(student_id, "L", 20160208, 185)
        college.sits(student_id, retested_skill, 20161101, 200)
    college.enroll("undesignated", "ENG")
    college.sits("undesignated", "L", 20161101, 185)
    college.enroll("untested", "ENG")
    for student_id, test_date in [
        ("just in", 20160109),
        ("just out", 20160108),
        ("too late", 20170110),
    ]:
        college.enroll(student_id, "MATH")
        college.sits(student_id, "MA", test_date, 1.5)
    return [
        ("stale", "ESOL", "L", date(2016, 2, 8)),
        ("untested", "ESOL", None, None),
        ("just out", "MA", "MA", date(2016, 1, 8)),
        ("too late", "MA", "MA", None),
    ]


@case
def esol_start_rule_impact(college):
    college.english_course("ENG", "C")
    college.enroll("ann", "ENG")
    add_reported_classes(college, "ann", "13204", "20121", "20151", "20161")
    for lcp, submission in [
        ("A", "E"),
        ("A", "B"),
        ("B", "LE"),
        ("C", None),
        ("Z", "E"),
    ]:
        college.reported_point("ann", "20161", "ESOL", lcp, submission)
    college.reported_point("ann", "20121", "ESOL", "D")
    college.enroll("ben", "ENG")
    add_reported_classes(college, "ben", "13204", "20161")
    return [("ann", "20171", "20151", 1)]


@case
def form_range_check(college):
    college.rows["form_ranges"] += [
        ("9m", "MA", 2, 4),
        ("9M", "MA", 2, 4),
        ("9M", "LA", 4, 2),
    ]
    for subject, score in [
        ("MA", 4),
        ("MA", 4),
        ("MA", 5),
        ("MA", 0),
        ("LA", 3),
        ("RE", 3),
    ]:
        college.sits("ann", subject, 20160231, score)
    statuses = [("MA", 4, "in_range"), ("MA", 5, "out_of_range"), ("MA", 0, "no_score")]
    statuses += [("LA", 3, "out_of_range"), ("RE", 3, "no_range")]
    return [
        ("ann", "9M", subject, None, score, status)
        for subject, score, status in statuses
    ]


@case
def course_version_audit(college):
    for crs_id, level in [
        ("FINE", "B"),
        ("FINE", "B"),
        ("LEVELS", "B"),
        ("LEVELS", ""),
    ]:
        college.english_course(crs_id, level)
    for crs_id, ics_num in [
        ("ICS", "13201"),
        ("ICS", "13202"),
        ("BARE", "13204"),
        ("TWICE", "1"),
    ]:
        college.course(crs_id, ics_num)
    college.add("course_versions", "TWICE", "20171", "20171", "1")
    college.add("course_versions", "NONE", "20101", None, "1")
    for crs_id in ("FINE", "LEVELS", "ICS", "BARE", "TWICE", "NONE", "NONE"):
        seat(college, "ann", crs_id)
    return [
        ("LEVELS", "20171", "level_conflict", 1, 1, 2, 1),
        ("ICS", "20171", "ics_conflict", 2, 2, 0, 1),
        ("BARE", "20171", "no_level", 1, 1, 0, 1),
        ("TWICE", "20171", "overlap", 2, 1, 0, 1),
        ("NONE", "20171", "no_version", 0, 0, 0, 1),
    ]


@case
def roster_log_mismatches(college):
    for student_id, state, actions in [
        ("withdrawn", "A", "AW"),
        ("dropped", "A", "AD"),
        ("back", "D", "ADA"),
        ("unlogged", "A", "G"),
        ("unseated", None, "A"),
        ("gone", None, "AD"),
    ]:
        if state:
            seat(college, student_id, state=state)
        for action in actions:
            college.log(student_id, "1", action, 20160901)
    return [
        ("dropped", "1", "active", "D", NOON.date()),
        ("back", "1", "inactive", "A", NOON.date()),
        ("unlogged", "1", "active", None, None),
        ("unseated", "1", "missing", "A", NOON.date()),
    ]


@case
def submission_control_totals(college):
    for student_id, level in [
        ("ann", None),
        ("ann ", None),
        ("ann", "B"),
        ("ben", "B"),
    ]:
        college.reported_class(student_id, "20163", "13204", level)
    college.add("reported_points", "ann", "999", ESOL, "A", "E")
    return [(6, "116", "20163", 2016, 4, 3, 2), (5, "999", None, None, 1, 1, 1)]


@case
def class_submission_reconciliation(college):
    college.course("C", "13204")
    student_counts = [("even", 1, 1), ("more", 1, 2), ("none", 2, 0), ("ghost", 0, 1)]
    for student_id, enrollment_count, reported_count in student_counts:
        for i in range(enrollment_count):
            seat(college, student_id, ref_num=str(i))
        add_reported_classes(college, student_id, "13204", *["20171"] * reported_count)
    add_reported_classes(college, "credit", "11101", "20171")
    return [
        ("more", "20171", "13204", 1, 2, "count_differs"),
        ("none", "20171", "13204", 2, 0, "unreported"),
        ("ghost", "20171", "13204", 0, 1, "unsupported"),
    ]


@case
def repeated_point_reports(college):
    reported_points = [
        ("20162", "A"),
        ("20163", " A"),
        ("20163", "A"),
        ("20162", "Z"),
        ("20163", "Z"),
    ]
    for term, lcp in reported_points:
        college.reported_point("ann", term, "ESOL", lcp)
    college.reported_point("ben", "20162", "ESOL", "A")
    college.reported_point("ben", "20163", "ABE", "A")
    return [("ann", ESOL, "A", 2, "20162", "20163", 3)]


@case
def award_audit_sample(college):
    student_ids = [f"S{i}" for i in range(30)]
    for student_id in student_ids * 2:
        college.reported_point(student_id, "20171", "ESOL", "A")
    student_ids.sort(
        key=lambda student_id: hashlib.sha256(
            f"20171|{ESOL}|{student_id}|A".encode()
        ).hexdigest()
    )
    return [
        ("20171", ESOL, rank, student_id, "A", 30)
        for rank, student_id in enumerate(student_ids[:25], 1)
    ]


def add_reading_tests(college):
    for test_date, score in [
        (20160822, 185),
        (20160822, 190),
        (20161001, 181),
        (20170109, 190.5),
    ]:
        college.sits("ann", "R", test_date, score)
    college.sits("ann", "R", 20170110, 180)
    college.sits("ann", "R", 20170111, 0)


AUGUST = date(2016, 8, 22)
JANUARY = date(2017, 1, 9)
NEXT_DAY = date(2017, 1, 10)
ABOVE_THRESHOLD_SCORE = Decimal("190.5")


@case
def daily_skill_scores(college):
    add_reading_tests(college)
    daily_scores = [
        (AUGUST, 190, 1),
        (date(2016, 10, 1), 181, 1),
        (JANUARY, ABOVE_THRESHOLD_SCORE, 2),
        (NEXT_DAY, 180, 1),
    ]
    return [("ann", "R", *row) for row in daily_scores]


@case
def student_level_history(college):
    add_reading_tests(college)
    return [
        ("ann", "R", AUGUST, JANUARY, 1, 2, 190),
        ("ann", "R", JANUARY, NEXT_DAY, 2, 1, ABOVE_THRESHOLD_SCORE),
        ("ann", "R", NEXT_DAY, None, 1, 1, 180),
    ]


@case
def term_score_gains(college):
    add_reading_tests(college)
    return [
        (
            "ann",
            "R",
            "20171",
            AUGUST,
            190,
            JANUARY,
            ABOVE_THRESHOLD_SCORE,
            Decimal("0.5"),
            1,
        ),
        (
            "ann",
            "R",
            "20172",
            JANUARY,
            ABOVE_THRESHOLD_SCORE,
            NEXT_DAY,
            180,
            Decimal("-10.5"),
            -1,
        ),
    ]


@case
def enrollment_periods(college):
    add_reported_classes(college, "ann", "13201", "20121", "20121", "20132", "20161")
    college.reported_class("ann", "20141", "13204", level="H")
    return [
        ("ann", "ABE", 1, "20121", "20132", 2, None),
        ("ann", "ABE", 2, "20161", "20161", 1, 2),
    ]


@case
def cohort_retention(college):
    add_reported_classes(college, "ann", "13204", "20161", "20163")
    add_reported_classes(college, "ben", "13204", "20161", "20161")
    add_reported_classes(college, "ben", "13202", "20163")
    return [
        ("ESOL", "20161", "20161", 0, 2, 2, 1.0),
        ("ESOL", "20161", "20162", 1, 2, 0, 0.0),
        ("ESOL", "20161", "20163", 2, 2, 1, 0.5),
        ("ABE", "20163", "20163", 0, 1, 1, 1.0),
    ]


@case
def program_transitions(college):
    add_reported_classes(college, "ann", "13204", "20161")
    add_reported_classes(college, "ann", "13202", "20161", "20162")
    add_reported_classes(college, "ben", "13204", "20161")
    add_reported_classes(college, "cal", None, "20161", "20162")
    return [
        ("20161", "ESOL", "AHS", 1, 0.5),
        ("20161", "ESOL", "NONE", 1, 0.5),
        ("20161", "OTHER", "OTHER", 1, 1.0),
    ]


@case
def time_to_first_point(college):
    add_reported_classes(college, "left", "13204", "20161")
    for student_id in ("quick", "slow", "never"):
        add_reported_classes(college, student_id, "13204", "20161", "20163")
    college.reported_point("quick", "20161", "ESOL", "A")
    college.reported_point("slow", "20163", "ESOL", "A")
    college.reported_point("never", "20161", "ABE", "A")
    return [("ESOL", 1, 4, 1, 1, 0.75), ("ESOL", 3, 2, 1, 1, 0.375)]


@case
def course_pass_rates(college):
    for student_id, grade in [("ann", "F"), ("ann", "P"), ("ben", "F")]:
        seat(college, student_id, grade=grade)
    seat(college, "ann", term="20172")
    seat(college, "cal", grade="P", state="D")
    fall_metrics = (2, 2, 1, 2, 0.5)
    spring_metrics = (1, 0, 0, 1, None)
    total_metrics = (3, 2, 1, 2, 0.5)
    return [
        ("course_term", "C", "20171", *fall_metrics),
        ("course_term", "C", "20172", *spring_metrics),
        ("term", "ALL", "20171", *fall_metrics),
        ("term", "ALL", "20172", *spring_metrics),
        ("course", "C", "ALL", *total_metrics),
        ("all", "ALL", "ALL", *total_metrics),
    ]


@case
def section_daily_headcounts(college):
    log_entries = [
        ("ann", "A", 1),
        ("ann", "A", 2),
        ("ann", "W", 3),
        ("ben", "A", 1),
        ("ben", "D", 1),
    ]
    for student_id, action, day in [*log_entries, ("cal", "D", 2), ("cal", "A", 3)]:
        college.log(student_id, "1", action, 20160900 + day)
    daily_counts = [(1, 1, 0, 1), (2, 0, 0, 1), (3, 1, 1, 1)]
    return [("1", date(2016, 9, day), *counts) for day, *counts in daily_counts]


@case
def course_path_lengths(college):
    for crs_id, term in [
        ("A", "20161"),
        ("B", "20162"),
        ("C", "20163"),
        ("D", "20172"),
    ]:
        seat(college, "ann", crs_id, term=term)
    seat(college, "ann", "RARELY", term="20161")
    for i in range(20):
        seat(college, f"S{i}", "RARELY")
    return [("A", "B", 1), ("B", "C", 1), ("A", "C", 2)]


@case
def classmate_groups(college):
    student_ids = [f"S{i:04d}" for i in range(600)]
    for i, student_id in enumerate(student_ids):
        seat(college, student_id, ref_num=str(i))
        seat(college, student_id, ref_num=str(i + 1))
    seat(college, "S0005", ref_num="5", term="20172")
    seat(college, "dropped", ref_num="5", state="D")
    component_rows = [("20171", student_id, "S0000", 600) for student_id in student_ids]
    return [*component_rows, ("20172", "S0005", "S0005", 1)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def write_source_tables(job_name):
        college = College()
        CASES[job_name](college)
        return college.write(tmp_path_factory.mktemp(job_name))

    yield from started_jobs(request, spark, write_source_tables)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    _, actual = results[name].result()
    assert actual == to_row_counts(*CASES[name](College()))
