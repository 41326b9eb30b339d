"""Standalone jobs for each award calculation step, used to trace why a student earned a point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.operators import completions, continuity, enrollments, gains
from milepost.operators.held_points import POINT
from milepost.operators.skills import ENGLISH_SKILLS
from milepost.plans.awards import publish_designations, publish_start_terms
from milepost.plans.calculation import AwardCalculation, read_enrollments
from milepost.rules import ABE, ADD, DEFAULT_POLICY, DEFAULT_RUN_TERM, ESOL, AwardPolicy
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import releases_scratch

_ENROLLMENT_COLUMNS = [
    "stdnt_id",
    "crs_id",
    "term",
    "ref_num",
    "reg_date",
    "last_att_date",
]
_CLASS_KEY = ["stdnt_id", "strand", "seq"]


def registration_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest and earliest registration dates per student and section, ignoring drops."""
    return enrollments.registration_dates(open_source(spark, source).log([ADD]))


def term_registration_dates(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Return ``registration_dates`` across all terms for the run term's adult-education students.

    The term's awards are based on these dates. The log is filtered to those students at scan time,
    so the cost scales with their number rather than with the college's full history.
    """
    calc = AwardCalculation.of_enrolled(spark, source, run_term)
    student_filter = calc.covered_students
    dates = enrollments.registration_dates(
        student_filter.narrow(calc.records.log([ADD]))
    )
    return dates.join(student_filter.keys, "stdnt_id", "left_semi")


def class_course_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Join each active class to every version of its course that was effective in its term."""
    reader = open_source(spark, source)
    classes = reader.classes(active_only=True)
    return enrollments.join_course_versions(classes, reader.lookup("course_versions"))


def esol_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Return ESOL enrolments for all terms, with registration date, entry level and band."""
    enrolled = read_enrollments(open_source(spark, source), [ESOL])
    return enrolled.select(*_ENROLLMENT_COLUMNS, "level", "band")


def abe_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Return ABE enrolments for all terms, with registration date, subject, level and band."""
    enrolled = read_enrollments(open_source(spark, source), [ABE])
    return enrolled.select(*_ENROLLMENT_COLUMNS, "subject", "level", "band")


def prior_class_history(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Return the prior terms with reported classes for each student and programme."""
    calc = AwardCalculation.of_term(spark, source, run_term)
    return continuity.prior_history(
        read_enrollments(calc.records), calc.reported_terms, run_term
    )


@releases_scratch
def continuous_start_terms(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
) -> DataFrame:
    """Publish the term in which each student's current continuous enrolment began."""
    calc = AwardCalculation.of_term(spark, source, run_term)
    return publish_start_terms(calc, Outputs(spark, output))


def esol_search_dates(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Return the as-of date for entry test lookups: the first registration in the start term."""
    calc = AwardCalculation.of_term(spark, source, run_term, programs=[ESOL])
    return calc.search_dates.select("stdnt_id", "start_term", "search_date")


def esol_entry_tests(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Return each ESOL student's latest reading and listening tests as of their search date."""
    calc = AwardCalculation.of_term(spark, source, run_term, programs=[ESOL])
    skill_cols = [
        col(col_name).alias(skill) for skill, col_name in ENGLISH_SKILLS.items()
    ]
    return (
        calc.entry_tests.unpivot("stdnt_id", skill_cols, "skill", "test")
        .filter(col("test").isNotNull())
        .select("stdnt_id", "skill", "test.*")
    )


@releases_scratch
def skill_designations(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish whether each ESOL student is assessed on reading or listening."""
    calc = AwardCalculation.of_term(spark, source, run_term, policy, [ESOL])
    return publish_designations(calc, Outputs(spark, output))


def counted_tests(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the distinct scores that can count towards a level gain, per student and strand."""
    return AwardCalculation.of_term(spark, source, run_term, policy).counted_tests


def known_points(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Return the previously reported points that block an ESOL, ABE or AHS award."""
    calc = AwardCalculation.of_term(spark, source, run_term)
    held_points = calc.held_level_points.unionByName(calc.held_high_school_points)
    return held_points.select(*POINT, "first_term")


def course_test_windows(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the term's classes with their sequence numbers and pretest and post-test ranges."""
    return AwardCalculation.of_enrolled(spark, source, run_term, policy).windows.drop(
        "run_term"
    )


def pretest_gate(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Check whether the student has a recent pretest score strictly within each class's band."""
    classes = AwardCalculation.of_enrolled(
        spark, source, run_term, policy
    ).measured_classes
    return classes.select(*_CLASS_KEY, "band", "pretests", "in_band", "passed")


def latest_post_tests(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the highest score on the latest post-test date for each class with a post-test."""
    classes = AwardCalculation.of_enrolled(
        spark, source, run_term, policy
    ).measured_classes
    post_tested_classes = classes.filter(col("post_tests") > 0)
    return post_tested_classes.select(*_CLASS_KEY, "post_tests", "test_date", "score")


def level_gains(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one point per class and completed band, before removing held and duplicate points."""
    classes = AwardCalculation.of_enrolled(
        spark, source, run_term, policy
    ).measured_classes
    return gains.level_gains(classes).select(
        *_CLASS_KEY, "gained_band", "crs_id", "cip_cd", "lcp", "score", "test_date"
    )


def passing_completions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct passed classes for all terms, including dropped enrolments."""
    reader = open_source(spark, source)
    return completions.passed_classes(
        reader.classes(), reader.lookup("code_values")
    ).distinct()


def ahs_point_candidates(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Return the candidate points for each passed AHS course, ranked by priority."""
    calc = AwardCalculation.of_term(spark, source, run_term)
    return calc.high_school_completions.join(
        calc.course_choices, ["run_term", "crs_id"]
    ).select("stdnt_id", "crs_id", "grade_date", "choice", "prefix", "slot", "lcp")
