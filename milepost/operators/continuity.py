"""Continuous enrolment: the terms a student attended and the start of the current period.

All operators work on one row per student, programme and calendar term, so per-student arrays and
window partitions are bounded by the calendar, regardless of the number of classes.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from milepost.functions.terms import min_term, latest
from milepost.operators.enrollments import program_of
from milepost.rules import ABE, ESOL, EXCLUDED_ESOL_LEVELS

STUDENT_PROGRAM_KEY = ["stdnt_id", "program"]


def reported_terms(reported_classes: DataFrame) -> DataFrame:
    """Count ``class_rows`` per student, programme and term, keeping the term's calendar fields."""
    program = col("program")
    is_eligible = (program == ABE) | (
        (program == ESOL) & ~col("level").isin(*EXCLUDED_ESOL_LEVELS)
    )
    return (
        reported_classes.withColumn("program", program_of(col("ics_num")))
        .filter(is_eligible)
        .groupBy(
            *STUDENT_PROGRAM_KEY, "term", "term_no", "reporting_year", "carries_to"
        )
        .agg(count("*").alias("class_rows"))
    )


def standings(
    enrollments: DataFrame, term_history: DataFrame, calendar_terms: Collection[str]
) -> DataFrame:
    """Build one summary row per enrolled student and programme, usable for any run term.

    ``first_registrations`` maps each calendar term with classes to its earliest registration date.
    ``history`` holds the ``reported_terms`` rows, newest first, and is empty if there are none.
    """
    calendar_term = when(col("term").isin(*calendar_terms), col("term"))
    registered = (
        enrollments.groupBy(*STUDENT_PROGRAM_KEY, calendar_term.alias("term"))
        .agg(F.min("reg_date").alias("reg_date"))
        .select(*STUDENT_PROGRAM_KEY, struct("term", "reg_date").alias("registered"))
    )
    attended = term_history.select(
        *STUDENT_PROGRAM_KEY, struct("term", "carries_to").alias("attended")
    )
    calendar_entries = F.filter("registered", lambda entry: entry.term.isNotNull())
    return (
        registered.unionByName(attended, allowMissingColumns=True)
        .groupBy(*STUDENT_PROGRAM_KEY)
        .agg(
            collect_list("registered").alias("registered"),
            sort_array(collect_list("attended"), asc=False).alias("history"),
        )
        .filter(size("registered") > 0)
        .select(
            *STUDENT_PROGRAM_KEY,
            map_from_entries(calendar_entries).alias("first_registrations"),
            "history"
        )
    )


def start_term(run_term: Column, rule_of: str | None = None) -> Column:
    """Return the start term of a ``standings`` row's continuous enrolment as of ``run_term``.

    The start moves back to each earlier term whose ``carries_to`` covers it. ABE can chain any
    number of terms this way. ESOL is stricter: the start can only move back to the student's first
    term, and only if that term carries through to the run term itself. The rule for the row's
    programme applies unless ``rule_of`` overrides it.
    """
    history = col("history")
    rule_program = col("program") if rule_of is None else lit(rule_of)
    candidate_terms = when(rule_program == ESOL, F.slice(history, -1, 1)).otherwise(
        history
    )

    def extend_start(start: Column, candidate: Column) -> Column:
        is_continuous = (candidate.term < start) & (start <= candidate.carries_to)
        return when(is_continuous, candidate.term).otherwise(start)

    return aggregate(candidate_terms, run_term, extend_start)


def start_terms(
    student_standings: DataFrame, run_terms: Sequence[str], enrolled_only: bool
) -> DataFrame:
    """Compute ``start_term`` and ``search_date`` per student, programme and run term.

    ``search_date`` is the start term's first registration date, or null if that term appears only
    in state reports. ``enrolled_only`` excludes run terms in which the student has no class.
    """
    selected_terms = lit(list(run_terms))
    if enrolled_only:
        selected_terms = array_intersect(
            map_keys("first_registrations"), selected_terms
        )
    search_date = try_element_at("first_registrations", col("start_term"))
    return (
        student_standings.withColumn("run_term", explode(selected_terms))
        .withColumn("start_term", start_term(col("run_term")))
        .select(
            *STUDENT_PROGRAM_KEY,
            "run_term",
            "start_term",
            search_date.alias("search_date")
        )
    )


def prior_history(
    enrollments: DataFrame, term_history: DataFrame, run_term: str
) -> DataFrame:
    """Return each enrolled student's reported terms before ``run_term``, or a placeholder row."""
    prior_terms = term_history.filter(col("term") < run_term)
    return (
        enrollments.select(*STUDENT_PROGRAM_KEY)
        .distinct()
        .join(prior_terms, STUDENT_PROGRAM_KEY, "left")
        .select("program", "stdnt_id", "term", "reporting_year", "class_rows")
        .fillna({"class_rows": 0})
    )


def enrollment_periods(term_history: DataFrame) -> DataFrame:
    """Sessionize ``reported_terms`` into periods, splitting at gaps beyond ``carries_to``."""
    term_window = Window.partitionBy(*STUDENT_PROGRAM_KEY).orderBy("term")
    follows_gap = col("term") > lag("carries_to").over(term_window)
    years_skipped = col("reporting_year") - lag("reporting_year").over(term_window) - 1
    return (
        term_history.withColumn("years_away", when(follows_gap, years_skipped))
        .withColumn(
            "period_no", (count("years_away").over(term_window) + 1).cast("int")
        )
        .groupBy(*STUDENT_PROGRAM_KEY, "period_no")
        .agg(
            min_term("term").alias("start_term"),
            latest("term").alias("end_term"),
            count("*").alias("terms"),
            F.max("years_away").alias("years_away"),
            F.min("term_no").alias("start_no"),
            F.max("term_no").alias("end_no"),
        )
    )
