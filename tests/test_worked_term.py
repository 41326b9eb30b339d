"""Check each calculation step and report against hand-computed results for a small term dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.college import College
from tests.results import to_row_counts, started_jobs

ESOL = "1532010300"
ABE = "1532010200"
AHS = "1532010202"
L9 = "1533010200"
MAY = date(2016, 5, 2)
PRE = date(2016, 8, 1)
AUGUST = date(2016, 8, 15)
POST = date(2016, 11, 1)
GRADED = date(2016, 12, 9)
LOW, HIGH = Decimal("1.5"), Decimal("4.0")


def get_section_id(enrollment_num):
    """Return the section ID that College assigns to the n-th enrollment (1-based)."""
    return f"{2 * enrollment_num - 1:08d}"


def build_five_student_college():
    college = College()
    college.english_course("ENG", "C")
    college.subject_course("MATH", "MA", "1")
    college.course("HIS1", "13202")
    college.priority_list("HIS*", "A", "B", "C")
    college.direct_course("HIS1", "L9", "Q")

    # Ann is a new student who scores lower in listening, then gains two levels in that skill.
    college.enroll("ann", "ENG")
    college.sits("ann", "R", 20160801, 195)
    college.sits("ann", "L", 20160801, 185)
    college.sits("ann", "L", 20161101, 201)
    # Ben started in summer, so his designated skill remains reading. His only level gain
    # predates this term's enrollment.
    college.enroll("ben", "ENG", on=20160502, term="20163")
    college.enroll("ben", "ENG")
    college.reported_class("ben", "20163", "13204")
    college.sits("ben", "R", 20160502, 185)
    college.sits("ben", "R", 20160801, 191)
    # Cal gains two levels in math, but the first completion point was already reported in spring.
    college.enroll("cal", "MATH")
    college.reported_class("cal", "20162", "13201")
    college.reported_class("cal", "20162", "13201")
    college.reported_point("cal", "20162", "ABE", "A")
    college.sits("cal", "MA", 20160801, 1.5)
    college.sits("cal", "MA", 20161101, 4.0)
    # Dee was never tested, and Eve passes a high-school course.
    college.enroll("dee", "ENG")
    college.passes("eve", "HIS1")
    college.reported_point("eve", "20151", "AHS", "A")

    college.reported_point("ann", "20171", "ESOL", "B")
    college.reported_point("dee", "20171", "ESOL", " F")
    college.log("ann", get_section_id(1), "A", 20160502)
    college.log("ann", get_section_id(1), "A", 99999999)
    return college


ENGLISH_ENROLLMENTS = [
    ("ann", "20171", 1),
    ("ben", "20163", 2),
    ("ben", "20171", 3),
    ("dee", "20171", 5),
]

EXPECTED = {
    "registration_dates": [
        ("ann", get_section_id(1), AUGUST, MAY, 2),
        ("ben", get_section_id(2), MAY, MAY, 1),
        ("ben", get_section_id(3), AUGUST, AUGUST, 1),
        ("cal", get_section_id(4), AUGUST, AUGUST, 1),
        ("dee", get_section_id(5), AUGUST, AUGUST, 1),
        ("eve", get_section_id(6), AUGUST, AUGUST, 1),
    ],
    "class_course_versions": [
        *(
            (student_id, "ENG", term, get_section_id(n), "20101", "", "13204")
            for student_id, term, n in ENGLISH_ENROLLMENTS
        ),
        ("cal", "MATH", "20171", get_section_id(4), "20101", "", "13201"),
        ("eve", "HIS1", "20171", get_section_id(6), "20101", "", "13202"),
    ],
    "esol_enrollments": [
        (
            student_id,
            "ENG",
            term,
            get_section_id(n),
            MAY if n == 2 else AUGUST,
            None,
            "C",
            1,
        )
        for student_id, term, n in ENGLISH_ENROLLMENTS
    ],
    "abe_enrollments": [
        ("cal", "MATH", "20171", get_section_id(4), AUGUST, None, "MA", "1", 0)
    ],
    "prior_class_history": [
        ("ESOL", "ann", None, None, 0),
        ("ESOL", "ben", "20163", 2016, 1),
        ("ESOL", "dee", None, None, 0),
        ("ABE", "cal", "20162", 2015, 2),
    ],
    "continuous_start_terms": [
        ("ann", "ESOL", "20171"),
        ("ben", "ESOL", "20163"),
        ("dee", "ESOL", "20171"),
        ("cal", "ABE", "20162"),
    ],
    "esol_search_dates": [
        ("ann", "20171", AUGUST),
        ("ben", "20163", MAY),
        ("dee", "20171", AUGUST),
    ],
    "esol_entry_tests": [
        ("ann", "R", "81R", 195, PRE),
        ("ann", "L", "81L", 185, PRE),
        ("ben", "R", "81R", 185, MAY),
    ],
    "skill_designations": [
        ("ann", 195, 185, "L", False, "L"),
        ("ben", 185, 0, "L", True, "R"),
    ],
    "counted_tests": [
        ("ann", "ESOL", PRE, 185),
        ("ann", "ESOL", POST, 201),
        ("ben", "ESOL", MAY, 185),
        ("ben", "ESOL", PRE, 191),
        ("cal", "MA", PRE, LOW),
        ("cal", "MA", POST, HIGH),
    ],
    "known_points": [("cal", ABE, "A", "20162"), ("eve", AHS, "A", "20151")],
    "pretest_gate": [
        ("ann", "ESOL", 1, 1, 1, 1, True),
        ("ben", "ESOL", 1, 1, 2, 1, True),
        ("cal", "MA", 1, 0, 1, 1, True),
        ("dee", "ESOL", 1, 1, 0, 0, False),
    ],
    "latest_post_tests": [
        ("ann", "ESOL", 1, 1, POST, 201),
        ("ben", "ESOL", 1, 2, PRE, 191),
        ("cal", "MA", 1, 1, POST, HIGH),
    ],
    "level_gains": [
        ("ann", "ESOL", 1, 1, "ENG", ESOL, "B", 201, POST),
        ("ann", "ESOL", 1, 2, "ENG", ESOL, "C", 201, POST),
        ("ben", "ESOL", 1, 1, "ENG", ESOL, "B", 191, PRE),
        ("cal", "MA", 1, 0, "MATH", ABE, "A", HIGH, POST),
        ("cal", "MA", 1, 1, "MATH", ABE, "B", HIGH, POST),
    ],
    "esol_awards": [
        ("ann", ESOL, "B", POST, 1, "ENG"),
        ("ann", ESOL, "C", POST, 1, "ENG"),
        ("ben", ESOL, "B", PRE, 1, "ENG"),
    ],
    "abe_awards": [("cal", ABE, "B", "MA", POST, 1, "MATH")],
    "passing_completions": [("eve", "HIS1", "20171", GRADED)],
    "ahs_point_candidates": [
        ("eve", "HIS1", GRADED, priority, "HIS", priority, lcp)
        for priority, lcp in enumerate("ABC", 1)
    ],
    "ahs_awards": [("eve", AHS, "B", GRADED, "HIS1")],
    "ahs_progress": [("eve", "HIS", 3, 1, 1, 1, "C")],
    "direct_awards": [("eve", "L9", L9, "Q", GRADED)],
    "award_reconciliation": [
        ("ann", ESOL, "B", "agreed", POST, 1),
        ("ann", ESOL, "C", "unclaimed", POST, 0),
        ("ben", ESOL, "B", "unclaimed", PRE, 0),
        ("cal", ABE, "B", "unclaimed", POST, 0),
        ("dee", ESOL, "F", "unsupported", None, 1),
        ("eve", AHS, "B", "unclaimed", GRADED, 0),
        ("eve", L9, "Q", "unclaimed", GRADED, 0),
    ],
    "esol_anchor_impact": [
        ("ann", "B", POST, POST, "same"),
        ("ann", "C", POST, POST, "same"),
        ("ben", "B", PRE, None, "overall_only"),
    ],
    "course_award_outcomes": [
        ("ann", "ESOL", 1, "ENG", get_section_id(1), "awarded", 2),
        ("ben", "ESOL", 1, "ENG", get_section_id(3), "awarded", 1),
        ("cal", "MA", 1, "MATH", get_section_id(4), "awarded", 1),
        ("dee", "ESOL", 1, "ENG", get_section_id(5), "no_designation", 0),
    ],
    "level_completion_rates": [
        ("ESOL", 1, 3, 2, 2, 3, 0.666666667),
        ("MA", 0, 1, 1, 1, 1, 1.0),
    ],
    "placement_audit": [
        ("ann", "ESOL", "20171", get_section_id(1), "ENG", 1, PRE, 2, "placed_low"),
        ("ben", "ESOL", "20163", get_section_id(2), "ENG", 1, MAY, 1, "matched"),
        ("ben", "ESOL", "20171", get_section_id(3), "ENG", 1, PRE, 2, "placed_low"),
        ("cal", "MA", "20171", get_section_id(4), "MATH", 0, PRE, 0, "matched"),
        ("dee", "ESOL", "20171", get_section_id(5), "ENG", 1, None, None, "untested"),
    ],
    "student_records": [
        (
            "ann",
            "L",
            ((AUGUST, "ESOL", "20171", get_section_id(1), "ENG"),),
            ((PRE, "ESOL", 185), (POST, "ESOL", 201)),
            (),
        ),
        (
            "ben",
            "R",
            (
                (MAY, "ESOL", "20163", get_section_id(2), "ENG"),
                (AUGUST, "ESOL", "20171", get_section_id(3), "ENG"),
            ),
            ((MAY, "ESOL", 185), (PRE, "ESOL", 191)),
            (),
        ),
        (
            "cal",
            None,
            ((AUGUST, "ABE", "20171", get_section_id(4), "MATH"),),
            ((PRE, "MA", LOW), (POST, "MA", HIGH)),
            ((ABE, "A"),),
        ),
        ("dee", None, ((AUGUST, "ESOL", "20171", get_section_id(5), "ENG"),), (), ()),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source = build_five_student_college().write(tmp_path_factory.mktemp("five"))
    yield from started_jobs(request, spark, lambda job_name: source)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    _, actual = results[name].result()
    assert actual == to_row_counts(*EXPECTED[name])
