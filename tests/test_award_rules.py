"""Tests for the award rules, using synthetic students named after the cases they cover.

The run term is 20171. It starts on 22 August 2016, and the next term on 9 January 2017.
"""

from collections import defaultdict

import pytest

from milepost.errors import InvalidRequestError
from milepost.plans.calculation import AwardCalculation
from milepost.rules import COURSE_ANCHOR, AwardPolicy
from tests.college import College

ENGLISH, BASIC = "13204", "13201"


def _add_level_students(college):
    college.english_course("ENG1", "C")
    college.english_course("ENG0", "A")
    college.english_course("ENGX", "H")
    college.subject_course("MATH1", "MA", "1")
    college.subject_course("LANG2", "LA", "2")
    college.subject_course("MATH5", "MA", "5")

    def add_esol_student(
        student,
        pretest,
        post_test,
        course="ENG1",
        pretest_date=20160801,
        enroll_date=20160815,
    ):
        college.enroll(student, course, enroll_date)
        college.sits(student, "L", pretest_date, 230)
        college.sits(student, "R", pretest_date, pretest)
        college.sits(student, "R", 20161201, post_test)

    add_esol_student("two_levels", 185, 201)
    add_esol_student("post_test_on_top", 185, 190)
    add_esol_student("pretest_on_bound", 180, 201)
    add_esol_student("unlisted_level", 170, 180, course="ENG0")
    add_esol_student("excluded_level", 170, 240, course="ENGX")
    add_esol_student(
        "oldest_pretest", 185, 191, pretest_date=20150930, enroll_date=20160831
    )
    add_esol_student(
        "expired_pretest", 185, 191, pretest_date=20150929, enroll_date=20160831
    )
    add_esol_student("last_day_counts", 185, 240)
    college.sits("last_day_counts", "R", 20170109, 186)
    college.sits("last_day_counts", "R", 20170109, 195)
    college.sits("last_day_counts", "R", 20170110, 240)
    for student, submission in (
        ("held", "E"),
        ("held_as_le", "LE"),
        ("held_untyped", None),
    ):
        add_esol_student(student, 185, 201)
        college.enroll(student, "ENG1", 20160801, term="20163")
        college.reported_class(student, "20163", ENGLISH)
        college.reported_point(student, "20163", "ESOL", " B", submission)
    add_esol_student("held_long_ago", 185, 191)
    college.reported_point("held_long_ago", "20131", "ESOL", "B")

    college.enroll("reading_only", "ENG1")
    college.sits("reading_only", "R", 20160801, 185)
    college.sits("reading_only", "R", 20161201, 240)

    college.enroll("older_anchor", "ENG1", 20160105, term="20162")
    college.enroll("older_anchor", "ENG1")
    college.reported_class("older_anchor", "20162", ENGLISH)
    college.sits("older_anchor", "R", 20160104, 185)
    college.sits("older_anchor", "R", 20160420, 195)

    def add_abe_student(student, course, subject, pretest, post_test):
        college.enroll(student, course)
        college.sits(student, subject, 20150815, pretest)
        college.sits(student, subject, 20161201, post_test)

    add_abe_student("two_subjects", "MATH1", "MA", 1.5, 4.0)
    add_abe_student("two_subjects", "LANG2", "LA", 3.0, 6.0)
    add_abe_student("no_such_band", "MATH5", "MA", 9.5, 12.0)
    add_abe_student("first_class_wins", "MATH1", "MA", 1.5, 2.5)
    college.enroll("first_class_wins", "MATH1", 20161001)
    college.sits("first_class_wins", "MA", 20160801, 1.5)
    college.sits("first_class_wins", "MA", 20161001, 2.0)
    add_abe_student("kept_by_english", "MATH1", "MA", 1.5, 4.0)
    college.enroll("kept_by_english", "ENG1")
    college.reported_class("kept_by_english", "20161", ENGLISH)
    college.reported_point("kept_by_english", "20162", "ABE", "A")

    terms_by_student = {
        "no_history": [],
        "recent": ["20153", "20163"],
        "every_year": ["20141", "20151", "20161"],
        "skipped_a_year": ["20131", "20151", "20161"],
        "long_gone": ["20141", "20152"],
        "only_later": ["20171", "20172"],
    }
    for student, terms in terms_by_student.items():
        college.enroll(student, "ENG1")
        college.enroll(student, "MATH1")
        for term in terms:
            college.reported_class(student, term, ENGLISH)
            college.reported_class(student, term, BASIC)


def _add_passing_students(college):
    for course in ("HMA10", "HMA20"):
        college.course(course, "13202")
    college.priority_list("HMA**", "A", None, "B")
    college.priority_list("HMA1*", "B", "C")
    college.direct_course("TRADE", "L9", "A")

    college.passes("in_date_order", "HMA10", on="")
    college.passes("in_date_order", "HMA20", on="20161101")
    college.passes("in_date_order", "HMA10", on="20161201")
    college.passes("list_used_up", "HMA10", on="20161001")
    for day in range(10, 30):
        college.passes("list_used_up", "HMA20", on=f"201610{day}")
    college.passes("list_used_up", "HMA10", on="20161201")
    college.passes("skips_held", "HMA20")
    college.reported_point("skips_held", "20121", "AHS", "A")
    college.enroll("failed", "HMA20", grade="F")

    college.passes("passed_twice", "TRADE", on="20161101")
    college.passes("passed_twice", "TRADE", on="20161201")
    college.reported_point("passed_twice", "20171", "L9", "A")
    college.passes("held_under_other_cip", "TRADE")
    college.reported_point("held_under_other_cip", "20163", "ESOL", "A")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    college = College()
    _add_level_students(college)
    _add_passing_students(college)
    return college.write(tmp_path_factory.mktemp("rules"))


@pytest.fixture(scope="module")
def run(spark, source):
    return AwardCalculation.of_term(spark, source, "20171")


def group_by_student(awards_df):
    points_by_student = defaultdict(list)
    for row in awards_df.collect():
        points_by_student[row.stdnt_id].append(
            f"{row.program} {row.lcp} {row.completion_date}"
        )
    return defaultdict(
        list, {student: sorted(points) for student, points in points_by_student.items()}
    )


@pytest.fixture(scope="module")
def awards(run):
    return group_by_student(run.awards)


@pytest.mark.parametrize(
    "student, expected",
    [
        ("two_levels", ["ESOL B 2016-12-01", "ESOL C 2016-12-01"]),
        ("post_test_on_top", []),
        ("pretest_on_bound", []),
        ("unlisted_level", ["ESOL A 2016-12-01"]),
        ("excluded_level", []),
        ("oldest_pretest", ["ESOL B 2016-12-01"]),
        ("expired_pretest", []),
        ("last_day_counts", ["ESOL B 2017-01-09"]),
        ("held", ["ESOL C 2016-12-01"]),
        ("held_as_le", ["ESOL B 2016-12-01", "ESOL C 2016-12-01"]),
        ("held_untyped", ["ESOL B 2016-12-01", "ESOL C 2016-12-01"]),
        ("held_long_ago", ["ESOL B 2016-12-01"]),
        ("reading_only", []),
        ("older_anchor", ["ESOL B 2016-04-20"]),
        ("two_subjects", [f"ABE {lcp} 2016-12-01" for lcp in "ABKM"]),
        ("no_such_band", []),
        ("first_class_wins", ["ABE A 2016-10-01"]),
        ("kept_by_english", ["ABE B 2016-12-01"]),
        ("in_date_order", ["AHS A 2016-11-01", "AHS B 2016-12-01", "AHS C None"]),
        ("list_used_up", ["AHS A 2016-10-01", "AHS B 2016-10-10", "AHS C 2016-12-01"]),
        ("skips_held", ["AHS B 2016-12-09"]),
        ("failed", []),
        ("passed_twice", ["L9 A 2016-11-01", "L9 A 2016-12-01"]),
        ("held_under_other_cip", []),
    ],
)
def test_points_earned(awards, student, expected):
    assert awards[student] == expected


@pytest.fixture(scope="module")
def starts(run):
    return {
        (row.stdnt_id, row.program): row.start_term for row in run.start_terms.collect()
    }


@pytest.mark.parametrize(
    "student, english, basic",
    [
        ("no_history", "20171", "20171"),
        ("recent", "20153", "20153"),
        ("every_year", "20171", "20141"),
        ("skipped_a_year", "20171", "20151"),
        ("long_gone", "20171", "20171"),
        ("only_later", "20171", "20171"),
    ],
)
def test_start_term_rules_differ_by_program(starts, student, english, basic):
    assert (starts[student, "ESOL"], starts[student, "ABE"]) == (english, basic)


def test_designates_weaker_skill_unless_student_predates_policy(run):
    designation_rows = run.designations.collect()
    actual = {
        row.stdnt_id: (row.weaker_skill, row.designation) for row in designation_rows
    }
    assert actual["two_levels"] == ("R", "R")
    assert actual["reading_only"] == ("L", "L")
    assert actual["older_anchor"] == ("L", "R")
    assert "no_history" not in actual


def test_policy_overrides_anchor_pretest_months_and_direct_programs(spark, source):
    policy = AwardPolicy(
        esol_anchor=COURSE_ANCHOR,
        esol_pretest_months=12,
        abe_pretest_months=6,
        direct_programs=(),
    )
    awards = group_by_student(
        AwardCalculation.of_term(spark, source, "20171", policy).awards
    )
    assert awards["expired_pretest"] == ["ESOL B 2016-12-01"]
    assert (
        awards["older_anchor"] == awards["two_subjects"] == awards["passed_twice"] == []
    )


def test_rejects_unknown_anchor():
    with pytest.raises(InvalidRequestError):
        AwardPolicy(abe_anchor="latest")
