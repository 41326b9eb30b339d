"""Build a term's state records in two phases, with the point import between them.

Outputs are written under ``state_build/``: the term's enrollments (``seats``), the core student
list (``students``), the ``records`` as Parquet partitioned by record type, and the ``errors``,
which cover edit rule violations and excluded enrollments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from milepost.errors import InvalidRequestError
from milepost.operators import state_records
from milepost.operators.key_filters import BloomKeyFilter
from milepost.operators.state_edits import find_edit_errors, find_late_enrollment_errors
from milepost.operators.state_records import STUDENT_TERM_KEY, filter_by_record_type
from milepost.parallel import run_concurrently
from milepost.plans.calculation import with_registrations
from milepost.plans.imports import award_file_import
from milepost.rules import DEFAULT_RUN_TERM, RecordType
from milepost.sources import staging
from milepost.sources.calendar import Term
from milepost.sources.layouts import TableShard
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import SourceReader, Source, open_source
from milepost.sources.scratch import materialize, releases_scratch
from milepost.sources.tables import TableSet

BEGINNING_OF_TERM, END_OF_TERM = "B", "E"
TERM_MODE, HISTORY_MODE = "35", "8"

# Run kind -> path that a completed build is copied to.
AREA_PATHS = {BEGINNING_OF_TERM: "state_areas/BOT", END_OF_TERM: "state_areas/EOT"}

SEATS = "state_build/seats"
STUDENTS = "state_build/students"
RECORDS = "state_build/records"
ERRORS = "state_build/errors"
# Output tables of the all-terms build.
BY_TERM = "state_build_by_term"
AID_RECORDS = "aid_records"
STUDENT_RECORDS = "student_records"

# Record types in build order: common to all builds, then by run kind, then by mode.
_INITIAL_RECORD_TYPES = (6, 4)
_RECORD_TYPES_BY_RUN = {BEGINNING_OF_TERM: (), END_OF_TERM: (9, 7, 3, 5)}
_RECORD_TYPES_BY_MODE = {TERM_MODE: (1, 2), HISTORY_MODE: (8, 1)}


def get_build_order(run_kind: str, mode: str) -> list[RecordType]:
    """Return the ordered record types for a run kind and mode, raising if either is unknown."""
    if run_kind not in _RECORD_TYPES_BY_RUN or mode not in _RECORD_TYPES_BY_MODE:
        raise InvalidRequestError(f"no build has run {run_kind!r} and mode {mode!r}")
    type_codes = (
        *_INITIAL_RECORD_TYPES,
        *_RECORD_TYPES_BY_RUN[run_kind],
        *_RECORD_TYPES_BY_MODE[mode],
    )
    return [RecordType(code) for code in type_codes]


@dataclass(frozen=True)
class BuildRequest:
    """Build parameters: term, run kind (B or E), mode (35 or 8) and the term's state code."""

    term: str
    run_kind: str
    mode: str
    state_code: int

    def __post_init__(self) -> None:
        get_build_order(self.run_kind, self.mode)

    @classmethod
    def of(cls, records: SourceReader, term: str, run_kind: str, mode: str) -> Self:
        """Strip trailing spaces from the parameters, validate them, and look up the state code."""
        term, run_kind, mode = (value.rstrip(" ") for value in (term, run_kind, mode))
        return cls(
            term, run_kind, mode, int(records.calendar.runnable(term).state_term)
        )


def first_half(
    records: SourceReader, outputs: Outputs, request: BuildRequest
) -> DataFrame:
    """Truncate the previous build, then write the class records and the core student list.

    Truncating first ensures that a failure cannot leave stale output that looks current.
    """
    for name in (STUDENTS, SEATS, RECORDS, ERRORS):
        outputs.table(name).clear()
    with records.sized_for("class_enrollments", "class_log"):
        return _write_class_records(records, outputs, request)


def _write_class_records(
    records: SourceReader, outputs: Outputs, request: BuildRequest
) -> DataFrame:
    classes = records.classes([request.term], active_only=True)
    build_rows = partial(
        state_records.class_rows,
        course_versions=records.lookup("course_versions"),
        term=records.calendar[request.term],
    )
    enrollments_df = with_registrations(
        records, classes, build_rows, BloomKeyFilter(classes.select("ref_num"))
    )
    if request.run_kind == BEGINNING_OF_TERM:
        enrollments_df = enrollments_df.drop("grade", "to_date")
    on_time_df = outputs.table(SEATS).replace(enrollments_df).filter(~col("is_late"))
    stored_df = outputs.table(RECORDS).replace(
        state_records.union_records({RecordType.CLASS: on_time_df})
    )
    _write_student_list(stored_df, outputs, request)
    return stored_df


def _write_student_list(
    records_df: DataFrame, outputs: Outputs, request: BuildRequest
) -> DataFrame:
    students = state_records.build_student_list(records_df).withColumn(
        "run_kind", lit(request.run_kind)
    )
    return outputs.table(STUDENTS).replace(students)


def second_half(
    records: SourceReader, outputs: Outputs, request: BuildRequest, points: DataFrame
) -> DataFrame:
    """Complete the first phase's build with the recalculated points and return all its records.

    Students with acceleration hours or points but no class are added to the student list. Mode 35
    builds a student record and the latest scores for each listed student, and copies the build to
    the run kind's area. Mode 8 builds a student record per student and term with financial aid.
    The records and their updates are committed atomically, and the errors are written last.
    """
    mode_table = "subtests" if request.mode == TERM_MODE else "financial_aid"
    with records.sized_for("class_enrollments", "student_profiles", mode_table):
        return _complete_build(records, outputs, request, points)


def _complete_build(
    records: SourceReader, outputs: Outputs, request: BuildRequest, points: DataFrame
) -> DataFrame:
    spark, calendar = records.spark, records.calendar
    term = calendar[request.term]
    classes = filter_by_record_type(outputs.table(RECORDS).read(), RecordType.CLASS)
    base_df = materialize(_build_term_records(records, request, classes, points))
    student_filter, students = run_concurrently(
        spark,
        lambda: BloomKeyFilter(base_df.select("stdnt_id")),
        lambda: _write_student_list(base_df, outputs, request),
    )

    active_df = student_filter.narrow(records.classes(active_only=True))
    if request.mode == TERM_MODE:
        scores_df = _build_score_records(records, student_filter, students, term)
        base_df = state_records.with_class_updates(base_df).union(scores_df)
    else:
        students = state_records.summarize_student_aid(
            filter_by_record_type(base_df, RecordType.FINANCIAL_AID), active_df
        )
    profiles_df = state_records.build_student_rows(
        students, records.lookup("student_profiles")
    )
    combined_df = base_df.union(
        state_records.union_records({RecordType.STUDENT: profiles_df})
    )
    enriched_df = state_records.with_student_types(combined_df, active_df)
    stored_df = outputs.table(RECORDS).replace(enriched_df, "record_type")

    def copy_to_area() -> None:
        if request.mode == TERM_MODE:
            outputs.table(AREA_PATHS[request.run_kind]).replace(stored_df)

    submission_df = stored_df.withColumn(
        "state_term", col("state_code").cast("string")
    ).withColumn("submission_type", lit(request.run_kind))
    edit_inputs = (
        filter_by_record_type(submission_df, kind)
        for kind in (RecordType.CLASS, RecordType.POINT)
    )
    late_errors_df = find_late_enrollment_errors(
        outputs.table(SEATS).read(), term.state_term
    )
    errors_df = find_edit_errors(*edit_inputs, calendar).unionByName(late_errors_df)
    materialized_errors_df, _ = run_concurrently(
        spark, lambda: materialize(errors_df), copy_to_area
    )
    outputs.table(ERRORS).replace(materialized_errors_df)
    return stored_df


def _build_term_records(
    records: SourceReader, request: BuildRequest, classes: DataFrame, points: DataFrame
) -> DataFrame:
    """Build the requested record types that do not depend on the student list."""
    lookup = records.lookup
    term = records.calendar[request.term]
    builders: dict[RecordType, Callable[[], DataFrame]] = {
        RecordType.ACCELERATION: lambda: state_records.build_acceleration_rows(
            lookup("acceleration_credits"), term
        ),
        RecordType.PROGRAM: lambda: state_records.build_program_rows(classes),
        RecordType.POINT: lambda: state_records.build_point_rows(points, term),
        RecordType.CLASS: lambda: state_records.with_entry_levels(
            classes, lookup("point_catalog"), term
        ),
        RecordType.EXAM: lambda: state_records.build_exam_rows(
            lookup("certifications"), term
        ),
        RecordType.FINANCIAL_AID: lambda: state_records.build_aid_rows(
            lookup("financial_aid")
        ),
        RecordType.FUNDED_CERTIFICATION: lambda: state_records.build_funded_certification_rows(
            lookup("certifications"), term
        ),
    }
    record_types = [
        kind
        for kind in get_build_order(request.run_kind, request.mode)
        if kind in builders
    ]
    record_dfs = run_concurrently(
        records.spark, *(builders[kind] for kind in record_types)
    )
    return state_records.union_records(dict(zip(record_types, record_dfs)))


def _build_score_records(
    records: SourceReader,
    student_filter: BloomKeyFilter,
    students: DataFrame,
    term: Term,
) -> DataFrame:
    def build_shard_scores(shard: TableShard) -> DataFrame:
        return state_records.build_score_rows(
            student_filter.narrow(staging.tests(shard.rows)), students, term
        )

    scores_df = records.per_share("subtests", build_shard_scores)
    return state_records.union_records({RecordType.TEST_SCORE: scores_df})


@releases_scratch
def state_build_first_half(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    term: str = DEFAULT_RUN_TERM,
    run_kind: str = END_OF_TERM,
    mode: str = TERM_MODE,
) -> DataFrame:
    """Start a new state build with the core student list, and return its class records."""
    records = open_source(spark, source)
    request = BuildRequest.of(records, term, run_kind, mode)
    return first_half(records, Outputs(spark, output), request)


@releases_scratch
def state_build_second_half(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    term: str = DEFAULT_RUN_TERM,
    run_kind: str = END_OF_TERM,
    mode: str = TERM_MODE,
) -> DataFrame:
    """Finish the state build using the source's point files and return a record listing.

    The listing has the code, detail and quantity of every non-class record. The first phase runs
    beforehand if its output is missing for this term and run kind.
    """
    records = open_source(spark, source)
    outputs = Outputs(spark, output)
    request = BuildRequest.of(records, term, run_kind, mode)
    students_table = outputs.table(STUDENTS)
    is_same_build = (col("term") == request.term) & (
        col("run_kind") == request.run_kind
    )
    if (
        not students_table.exists()
        or students_table.read().filter(is_same_build).isEmpty()
    ):
        first_half(records, outputs, request)
    points = award_file_import(spark, records, outputs.location)
    return state_records.build_record_listing(
        second_half(records, outputs, request, points)
    )


@releases_scratch
def state_build_per_term(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Build a student record per student and term with financial aid, for all terms in one pass.

    Each record has the term's number, code and dates, the profile in effect for that term, and the
    student's classes and aid. The student and aid records are published atomically to
    ``state_build_by_term``.
    """
    records = open_source(spark, source)

    def write_tables(folder: str) -> None:
        aid_path = TableSet.path_in(folder, AID_RECORDS)
        aid_rows_df = state_records.build_aid_rows(
            records.lookup("financial_aid")
        ).drop("entries")
        aid_rows_df.write.parquet(aid_path)
        aid_df = spark.read.schema(aid_rows_df.schema).parquet(aid_path)
        active_df = BloomKeyFilter(aid_df.select(*STUDENT_TERM_KEY)).narrow(
            records.classes(active_only=True)
        )
        aid_summary_df = state_records.summarize_student_aid(aid_df, active_df)
        students = state_records.build_student_rows(
            aid_summary_df, records.lookup("student_profiles")
        )
        students.join(
            state_records.build_term_parameters(aid_df, records.calendar), "term"
        ).select(
            *(
                "term",
                "stdnt_id",
                "term_no",
                "state_code",
                "begin_date",
                "next_begin_date",
            ),
            *("birth_date", "sex", "residency", "classes"),
            col("entries").alias("aid_records"),
            col("amount").alias("aid_amount"),
        ).write.parquet(
            TableSet.path_in(folder, STUDENT_RECORDS)
        )

    published_path = Outputs(spark, output).table_set(BY_TERM).publish(write_tables)
    return spark.read.parquet(TableSet.path_in(published_path, STUDENT_RECORDS))


def state_error_capture(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Validate all submitted records against the edit rules and overwrite ``submission_errors``."""
    records = open_source(spark, source)
    errors_df = find_edit_errors(
        staging.reported_classes(records.raw("reported_classes")),
        staging.reported_points(records.raw("reported_points")),
        records.calendar,
    )
    return Outputs(spark, output).table("submission_errors").replace(errors_df)


def state_term_parameters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the build parameters (code, dates and next term) for each term that has classes."""
    records = open_source(spark, source)
    return state_records.build_term_parameters(records.classes(), records.calendar)


def state_build_schedule(
    spark: SparkSession,
    source: Source,
    term: str = DEFAULT_RUN_TERM,
    run_kinds: Sequence[str] = tuple(_RECORD_TYPES_BY_RUN),
    modes: Sequence[str] = tuple(_RECORD_TYPES_BY_MODE),
) -> DataFrame:
    """List the build steps for each run kind and mode. Mode 8 ends with one per term with aid."""

    def build_steps(record_type: RecordType, mode: str) -> Column:
        runs_per_term = mode == HISTORY_MODE and record_type == RecordType.STUDENT
        record_type_col = lit(record_type.value).alias("record_type")
        terms = col("terms") if runs_per_term else lit([term])
        return transform(
            terms, lambda code: struct(record_type_col, code.alias("term"))
        )

    builds = (
        struct(
            lit(run_kind).alias("run_kind"),
            lit(mode).alias("build_mode"),
            concat(
                *(build_steps(kind, mode) for kind in get_build_order(run_kind, mode))
            ).alias("steps"),
        )
        for run_kind in run_kinds
        for mode in (raw_mode.rstrip(" ") for raw_mode in modes)
    )
    return (
        state_records.collect_terms(open_source(spark, source).lookup("financial_aid"))
        .select(inline(array(*builds)))
        .select("run_kind", "build_mode", posexplode("steps").alias("index", "step"))
        .select("run_kind", "build_mode", (col("index") + 1).alias("step_no"), "step.*")
    )
