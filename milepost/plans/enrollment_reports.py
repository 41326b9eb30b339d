"""Enrollment, retention, program transition and pass rate reports.

Each report first aggregates its input to one row per student and term, or to counts per term, so
the size of every window partition is bounded by the term calendar.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lead,
    map_from_entries,
    product,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from milepost.functions.text import recode
from milepost.operators import continuity
from milepost.operators.completions import seat_results
from milepost.operators.continuity import STUDENT_PROGRAM_KEY
from milepost.operators.enrollments import STAGES, stage_of
from milepost.operators.held_points import filter_valid_claims
from milepost.operators.joins import join_on
from milepost.operators.rosters import compute_daily_headcounts
from milepost.operators.totals import count_with_totals
from milepost.rules import ABE, ADULT_EDUCATION_ICS, CIP_CODES, ESOL, ROSTER_ACTIONS
from milepost.sources.records import SourceReader, Source, open_source
from milepost.sources.scratch import materialize


def _read_reported_terms(reader: SourceReader) -> DataFrame:
    return continuity.reported_terms(reader.reported_classes(ADULT_EDUCATION_ICS))


def enrollment_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrollment periods per student and program, split at each skipped reporting year."""
    reported_terms = _read_reported_terms(open_source(spark, source))
    return continuity.enrollment_periods(reported_terms).drop("start_no", "end_no")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entering cohort's retention rate per term, through the last reported term."""
    reader = open_source(spark, source)
    counts = materialize(
        _read_reported_terms(reader)
        .withColumn(
            "cohort_no", F.min("term_no").over(Window.partitionBy(*STUDENT_PROGRAM_KEY))
        )
        .groupBy("program", "cohort_no", "term_no")
        .count()
    )
    attending_count = zeroifnull(try_element_at("by_term", col("term_no")))
    cohort_size = try_element_at("by_term", col("cohort_no"))
    return (
        counts.groupBy("program", "cohort_no")
        .agg(
            map_from_entries(collect_list(struct("term_no", "count"))).alias("by_term")
        )
        .withColumn("last_no", counts.select(F.max("term_no")).scalar())
        .withColumn("term_no", explode(sequence("cohort_no", "last_no")))
        .join(reader.calendar.lookup("term_no", "term"), "term_no")
        .join(
            reader.calendar.lookup(cohort_no="term_no", cohort_term="term"), "cohort_no"
        )
        .select(
            "program",
            "cohort_term",
            "term",
            (col("term_no") - col("cohort_no")).alias("terms_since"),
            cohort_size.alias("cohort_size"),
            attending_count.alias("attending"),
            (attending_count / cohort_size).alias("retention"),
        )
    )


def program_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count student transitions between stages from each term to the next, including exits.

    A student in several stages in one term is counted under the earliest, in the order English,
    basic education, high school, other study. The last reported term is excluded because its
    outcome is not yet known.
    """
    rank_by_stage = {stage: rank for rank, stage in enumerate(STAGES)}
    student_window = Window.partitionBy("stdnt_id").orderBy("term_no")
    attends_next_term = lead("term_no").over(student_window) == col("term_no") + 1
    transitions = materialize(
        open_source(spark, source)
        .reported_classes()
        .withColumn("stage", stage_of(col("ics_num")))
        .groupBy("stdnt_id", "term", "term_no")
        .agg(F.min(recode(col("stage"), rank_by_stage)).alias("from_rank"))
        .withColumn(
            "to_rank", when(attends_next_term, lead("from_rank").over(student_window))
        )
        .groupBy("term", "from_rank", "to_rank")
        .agg(count("*").alias("students"))
    )
    stage_by_rank = dict(enumerate(STAGES))
    from_stage_total = F.sum("students").over(Window.partitionBy("term", "from_rank"))
    return transitions.filter(
        col("term") < transitions.select(F.max("term")).scalar()
    ).select(
        "term",
        recode(col("from_rank"), stage_by_rank).alias("from_stage"),
        recode(col("to_rank"), stage_by_rank, default="NONE").alias("to_stage"),
        "students",
        (col("students") / from_stage_total).alias("share"),
    )


def time_to_first_point(spark: SparkSession, source: Source) -> DataFrame:
    """Return a Kaplan-Meier table of terms from first enrollment to first point, per program.

    A student whose first enrollment period ends without a point is censored at its last term.
    """
    reader = open_source(spark, source)
    program_by_cip = {CIP_CODES[program]: program for program in (ESOL, ABE)}
    point_terms = (
        filter_valid_claims(reader.reported_points(program_by_cip))
        .select(
            "stdnt_id",
            recode(col("cip_cd"), program_by_cip).alias("program"),
            "term_no",
        )
        .distinct()
    )
    periods = continuity.enrollment_periods(_read_reported_terms(reader)).filter(
        col("period_no") == 1
    )
    in_period = col("term_no").between(col("start_no"), col("end_no"))
    duration = coalesce("point_no", "end_no") - col("start_no") + 1
    at_risk_window = Window.partitionBy("program").orderBy(desc("duration"))
    survival_window = Window.partitionBy("program").orderBy("duration")
    earned, ended = col("earned"), col("ended")
    return (
        join_on(periods, point_terms, STUDENT_PROGRAM_KEY, in_period, "left")
        .groupBy(*STUDENT_PROGRAM_KEY, "start_no", "end_no")
        .agg(F.min("term_no").alias("point_no"))
        .groupBy("program", duration.alias("duration"))
        .agg(count("point_no").alias("earned"), count("*").alias("ended"))
        .withColumn("at_risk", F.sum(ended).over(at_risk_window))
        .select(
            "program",
            "duration",
            "at_risk",
            "earned",
            (ended - earned).alias("censored"),
        )
        .withColumn(
            "still_without", product(1 - earned / col("at_risk")).over(survival_window)
        )
    )


def course_pass_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return seats, students and pass rates by course and term, by course, by term and overall."""
    reader = open_source(spark, source)
    classes = reader.classes(reader.calendar.terms, active_only=True)
    counts = count_with_totals(
        seat_results(classes, reader.lookup("code_values")),
        {"crs_id": "course", "term": "term"},
        seats=count("*"),
        graded=count_if("graded"),
        passed=count_if("passed"),
        students=count_distinct("stdnt_id"),
    )
    with reader.sized_for("class_enrollments"):
        return materialize(counts).withColumn(
            "pass_rate", try_divide("passed", "graded")
        )


def section_daily_headcounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each section's end-of-day headcount for every day with roster activity."""
    return compute_daily_headcounts(open_source(spark, source).log(ROSTER_ACTIONS))
