"""The award calculation, organised as named stages that jobs can reuse."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.operators import (
    completions,
    continuity,
    gains,
    held_points,
    high_school,
    skills,
)
from milepost.operators.class_windows import build_class_windows
from milepost.operators.enrollments import (
    abe_placements,
    esol_placements,
    program_enrollments,
    registration_dates,
)
from milepost.operators.key_filters import BloomKeyFilter
from milepost.parallel import locked_cached_property, run_concurrently
from milepost.rules import (
    ABE,
    ADD,
    ADULT_EDUCATION_ICS,
    AHS,
    CIP_CODES,
    DEFAULT_POLICY,
    ENGLISH_TEST,
    ESOL,
    SUBJECT_TEST,
    AwardPolicy,
)
from milepost.sources import staging
from milepost.sources.layouts import TableShard
from milepost.sources.records import SourceReader, Source, open_source
from milepost.sources.scratch import materialize

LEVEL_PROGRAMS = (ESOL, ABE)
AWARD_COLUMNS = ["stdnt_id", "program", "cip_cd", "lcp", "completion_date", "run_term"]
# Input tables whose size grows with the number of students.
STUDENT_TABLES = (
    "class_enrollments",
    "class_log",
    "subtests",
    "reported_classes",
    "reported_points",
)

_TEST_TYPE_BY_PROGRAM = {ESOL: ENGLISH_TEST, ABE: SUBJECT_TEST}
_PLACEMENTS_BY_PROGRAM = {
    ESOL: ("point_catalog", esol_placements),
    ABE: ("course_subjects", abe_placements),
}


def _filter_by_keys(df: DataFrame, key_filter: BloomKeyFilter | None) -> DataFrame:
    return key_filter.narrow(df) if key_filter else df


def with_registrations(
    reader: SourceReader,
    classes: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    key_filter: BloomKeyFilter | None = None,
) -> DataFrame:
    """Join classes to the latest and earliest add per student and section, using ``join_fn``.

    Pass a ``key_filter`` on the classes' students or sections to filter the log at scan time.
    """

    def process_shard(shard: TableShard) -> DataFrame:
        add_events = _filter_by_keys(staging.log(shard.rows, [ADD]), key_filter)
        return join_fn(shard.own(classes), registration_dates(add_events).drop("adds"))

    return reader.per_share("class_log", process_shard)


def read_enrollments(
    reader: SourceReader,
    programs: Sequence[str] = LEVEL_PROGRAMS,
    students: BloomKeyFilter | None = None,
) -> DataFrame:
    """Read programme enrolments (for all students by default), scanning each large table once."""
    placement_builders = dict(_PLACEMENTS_BY_PROGRAM[program] for program in programs)
    reader.check(
        "class_enrollments", "class_log", "course_versions", *placement_builders
    )
    placements = (
        build(reader.lookup(table)) for table, build in placement_builders.items()
    )
    build_enrollments = partial(
        program_enrollments,
        course_versions=reader.lookup("course_versions"),
        placements=reduce(DataFrame.unionByName, placements),
    )
    classes = reader.classes(active_only=True)
    filtered_classes = students.keep(classes) if students else classes
    return with_registrations(reader, filtered_classes, build_enrollments, students)


class AwardCalculation:
    """Award calculation stages for one or more consecutive run terms.

    Each stage is built on first access. Stages with multiple downstream consumers are checkpointed
    at that point; the rest stay lazy. Independent stages run concurrently, and all run terms are
    processed in a single plan.

    Args:
        run_terms: Consecutive terms, as returned by ``Calendar.run_terms``.
        programs: The programmes that the level stages cover: ESOL, ABE or both.
        everyone: Whether start terms, designations and held points also include students with no
            class in a run term. These students do not affect any award.
    """

    def __init__(
        self,
        records: SourceReader,
        run_terms: Sequence[str],
        policy: AwardPolicy = DEFAULT_POLICY,
        programs: Sequence[str] = LEVEL_PROGRAMS,
        everyone: bool = True,
    ):
        self.records = records
        self.run_terms = run_terms
        self.policy = policy
        self.programs = programs
        self.everyone = everyone

    @classmethod
    def of_term(
        cls,
        spark: SparkSession,
        source: Source,
        run_term: str,
        policy: AwardPolicy = DEFAULT_POLICY,
        programs: Sequence[str] = LEVEL_PROGRAMS,
    ) -> Self:
        """Create a calculation for one run term. The calendar must contain it and the next term."""
        reader = open_source(spark, source)
        return cls(
            reader, reader.calendar.run_terms(run_term, run_term), policy, programs
        )

    @classmethod
    def of_enrolled(
        cls,
        spark: SparkSession,
        source: Source,
        run_term: str,
        policy: AwardPolicy = DEFAULT_POLICY,
        programs: Sequence[str] = LEVEL_PROGRAMS,
    ) -> Self:
        """Like ``of_term``, but only read history for students with a class in the term."""
        calc = cls.of_term(spark, source, run_term)
        return cls(calc.records, calc.run_terms, policy, programs, everyone=False)

    def share(self, *stage_names: str) -> None:
        """Eagerly checkpoint the named stages so that a job can reuse them without recomputing."""
        materialized = self.together(
            *(partial(materialize, getattr(self, name)) for name in stage_names)
        )
        vars(self).update(zip(stage_names, materialized))

    def together(self, *stages: Callable[[], Any]) -> list[Any]:
        """Build the stages concurrently and return their results."""
        return run_concurrently(self.records.spark, *stages)

    # Enrolment and continuity

    @locked_cached_property
    def earlier_terms(self) -> list[str]:
        """The terms before the last run term, whose state reports are inputs to the calculation."""
        return [
            term for term in self.records.calendar.terms if term < self.run_terms[-1]
        ]

    @locked_cached_property
    def covered_students(self) -> BloomKeyFilter | None:
        """A filter for students enrolled in adult education in a run term, or None for everyone."""
        if self.everyone:
            return None
        courses = self.records.lookup("course_versions")
        adult_ed_courses = courses.filter(
            col("ics_num").isin(*ADULT_EDUCATION_ICS)
        ).select("crs_id")
        classes = self.records.classes(self.run_terms, active_only=True)
        return BloomKeyFilter(
            classes.join(adult_ed_courses, "crs_id", "left_semi").select("stdnt_id")
        )

    @locked_cached_property
    def enrollments(self) -> DataFrame:
        # ABE needs both programmes, because an ESOL enrolment also keeps ABE points from lapsing.
        required_programs = LEVEL_PROGRAMS if ABE in self.programs else self.programs
        return materialize(
            read_enrollments(self.records, required_programs, self.covered_students)
        )

    @locked_cached_property
    def reported_terms(self) -> DataFrame:
        reports = self.records.reported_classes(ADULT_EDUCATION_ICS, self.earlier_terms)
        return continuity.reported_terms(
            _filter_by_keys(reports, self.covered_students)
        )

    @locked_cached_property
    def standings(self) -> DataFrame:
        enrolled, reported = self.together(
            lambda: self.enrollments, lambda: self.reported_terms
        )
        return materialize(
            continuity.standings(enrolled, reported, self.records.calendar.terms)
        )

    @locked_cached_property
    def start_terms(self) -> DataFrame:
        """Each student's start term. Multi-term runs only need the run terms with classes."""
        standings = self.standings.filter(col("program").isin(*self.programs))
        return continuity.start_terms(
            standings, self.run_terms, len(self.run_terms) > 1
        )

    # English (ESOL) and basic education (ABE)

    @locked_cached_property
    def test_types(self) -> list[str]:
        return [_TEST_TYPE_BY_PROGRAM[program] for program in self.programs]

    @locked_cached_property
    def tests(self) -> DataFrame:
        return self.records.tests(self.test_types)

    @locked_cached_property
    def search_dates(self) -> DataFrame:
        return self.start_terms.filter(
            (col("program") == ESOL) & col("search_date").isNotNull()
        ).drop("program")

    @locked_cached_property
    def entry_tests(self) -> DataFrame:
        def process_shard(shard: TableShard) -> DataFrame:
            english_tests = staging.tests(shard.rows, [ENGLISH_TEST])
            return skills.entry_tests(shard.own(self.search_dates), english_tests)

        return self.records.per_share("subtests", process_shard)

    @locked_cached_property
    def designations(self) -> DataFrame:
        return materialize(
            skills.designations(self.entry_tests, self.policy.policy_term)
        )

    @locked_cached_property
    def counted_tests(self) -> DataFrame:
        scores = skills.explode_scores_by_skill(self.tests)
        return skills.counted_tests(scores, self.designations, self.standings)

    @locked_cached_property
    def held_level_points(self) -> DataFrame:
        cip_codes = [CIP_CODES[program] for program in self.programs]
        reports = self.records.reported_points(cip_codes, self.earlier_terms)
        return held_points.held_level_points(reports, self.standings, self.run_terms)

    @locked_cached_property
    def windows(self) -> DataFrame:
        enrolled = self.enrollments.filter(col("program").isin(*self.programs))
        calendar = self.records.calendar
        return build_class_windows(enrolled, calendar, self.run_terms, self.policy)

    @locked_cached_property
    def students(self) -> BloomKeyFilter:
        """A filter that matches all students with a class in a run term, and possibly others."""
        if not self.everyone:
            return self.covered_students
        in_scope = col("term").isin(*self.run_terms) & col("program").isin(
            *self.programs
        )
        return BloomKeyFilter(self.enrollments.filter(in_scope).select("stdnt_id"))

    def measure(
        self, exact_counts: bool = False, post_from: str = "post_from"
    ) -> DataFrame:
        """Compute test score metrics for each distinct date range in the class windows.

        Args:
            exact_counts: Deduplicate scores. This adds a shuffle and does not affect awards.
            post_from: The column of ``windows`` that holds the post-test range's start date.
        """

        def compute_metrics(ranges: DataFrame, scores: DataFrame) -> DataFrame:
            daily_scores = gains.aggregate_daily_scores(
                scores.distinct() if exact_counts else scores
            )
            return gains.with_range_metrics(ranges, daily_scores)

        return self._against_scores(compute_metrics, post_from)

    def _against_scores(
        self,
        compare_fn: Callable[[DataFrame, DataFrame], DataFrame],
        post_from: str = "post_from",
    ) -> DataFrame:
        windows, designations, student_filter = self.together(
            lambda: self.windows,
            lambda: self.designations if ESOL in self.programs else None,
            lambda: self.students,
        )
        unique_ranges = gains.deduplicate_ranges(
            windows.withColumn("post_from", col(post_from))
        )
        ranges = gains.with_skill(unique_ranges, designations)

        def process_shard(shard: TableShard) -> DataFrame:
            tests = student_filter.narrow(staging.tests(shard.rows, self.test_types))
            return compare_fn(
                shard.beside(ranges), skills.explode_scores_by_skill(tests)
            )

        return self.records.per_share("subtests", process_shard)

    @locked_cached_property
    def measured_classes(self) -> DataFrame:
        self.share("windows")
        metrics = self.measure(exact_counts=True)
        return gains.measured_classes(self.windows, metrics)

    @locked_cached_property
    def gaining_ranges(self) -> DataFrame:
        return self._against_scores(gains.gaining_ranges)

    @locked_cached_property
    def level_awards(self) -> DataFrame:
        gaining_ranges, held_level_points = self.together(
            lambda: self.gaining_ranges, lambda: self.held_level_points
        )
        return gains.level_awards(gaining_ranges, held_level_points)

    # High school (AHS) and direct points

    @locked_cached_property
    def passed_classes(self) -> DataFrame:
        classes = self.records.classes(self.run_terms)
        return completions.passed_classes(classes, self.records.lookup("code_values"))

    @locked_cached_property
    def priority_lists(self) -> DataFrame:
        return high_school.priority_lists(
            self.records.lookup("point_catalog"), self.run_terms
        )

    @locked_cached_property
    def high_school_courses(self) -> DataFrame:
        return high_school.high_school_courses(self.records.lookup("course_versions"))

    @locked_cached_property
    def course_choices(self) -> DataFrame:
        return high_school.course_choices(self.high_school_courses, self.priority_lists)

    @locked_cached_property
    def high_school_completions(self) -> DataFrame:
        return high_school.get_completions(
            self.passed_classes, self.high_school_courses
        )

    @locked_cached_property
    def held_high_school_points(self) -> DataFrame:
        reports = self.records.reported_points([CIP_CODES[AHS]], self.earlier_terms)
        return held_points.held_high_school_points(reports, self.run_terms)

    @locked_cached_property
    def high_school_awards(self) -> DataFrame:
        return high_school.allocate_points(
            self.high_school_completions,
            self.course_choices,
            self.held_high_school_points,
        )

    @locked_cached_property
    def direct_awards(self) -> DataFrame:
        catalog = self.records.lookup("point_catalog")
        programs = self.policy.direct_programs
        points = completions.direct_points(
            self.passed_classes, catalog, programs
        ).distinct()
        prior_reports = self.records.reported_points(terms=self.earlier_terms)
        return completions.exclude_previously_reported(
            points, completions.first_reported_terms(prior_reports)
        )

    @locked_cached_property
    def awards(self) -> DataFrame:
        """The newly earned points across all five programmes."""
        award_dfs = self.together(
            lambda: self.level_awards,
            lambda: self.high_school_awards,
            lambda: self.direct_awards,
        )
        return reduce(
            DataFrame.unionByName, (df.select(*AWARD_COLUMNS) for df in award_dfs)
        )
