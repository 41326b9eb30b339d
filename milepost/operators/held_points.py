"""Find points already reported to the state and exclude them from new awards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, ltrim

from milepost.functions.terms import min_term
from milepost.operators.continuity import start_term
from milepost.operators.joins import join_on
from milepost.rules import ABE, AHS, CIP_CODES, ESOL, NO_POINT

POINT = ["stdnt_id", "cip_cd", "lcp"]

# ESOL points with this submission type do not block new awards.
_IGNORED_ESOL_SUBMISSION = "LE"


def filter_valid_claims(reported_points: DataFrame) -> DataFrame:
    """Trim leading spaces from ``lcp`` and keep only rows that claim an actual point."""
    return reported_points.withColumn("lcp", ltrim("lcp")).filter(
        ~col("lcp").isin("", NO_POINT)
    )


def can_block_english() -> Column:
    """Check whether a reported point is an ESOL point whose submission type blocks awards."""
    is_esol = col("cip_cd") == CIP_CODES[ESOL]
    return is_esol & (col("submission_type") != _IGNORED_ESOL_SUBMISSION)


def _filter_visible_reports(
    reported_points: DataFrame, run_terms: Sequence[str]
) -> DataFrame:
    """Keep reports before the last run term and add ``held_from``, their first visible run term."""
    return reported_points.filter(
        (col("lcp") != NO_POINT) & (col("term") < run_terms[-1])
    ).withColumn("held_from", greatest("next_term", lit(run_terms[0])))


def _aggregate_by_point(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*POINT).agg(
        min_term("term").alias("first_term"), min_term("held_from").alias("held_from")
    )


def held_level_points(
    reported_points: DataFrame, student_standings: DataFrame, run_terms: Sequence[str]
) -> DataFrame:
    """Return ESOL and ABE points reported within the student's continuous enrolment.

    ESOL points are checked against the ESOL enrolment, and ABE points against either programme's.
    Start terms never decrease as run terms advance, so a report that applies in any run term also
    applies in the first one where it is visible. Each report is therefore evaluated once,
    regardless of the number of consecutive run terms.
    """
    is_abe = col("cip_cd") == CIP_CODES[ABE]
    reports = (
        _filter_visible_reports(reported_points, run_terms)
        .filter(is_abe | can_block_english())
        .select("stdnt_id", "cip_cd", ltrim("lcp").alias("lcp"), "term", "held_from")
        .distinct()
    )
    within_enrollment = (is_abe | (col("program") == ESOL)) & (
        start_term(col("held_from")) <= col("term")
    )
    return _aggregate_by_point(
        join_on(
            reports, student_standings, ["stdnt_id"], within_enrollment, "left_semi"
        )
    )


def held_high_school_points(
    reported_points: DataFrame, run_terms: Sequence[str]
) -> DataFrame:
    """Return high-school points reported in any earlier term. These never expire."""
    reports = reported_points.filter(col("cip_cd") == CIP_CODES[AHS])
    return _aggregate_by_point(_filter_visible_reports(reports, run_terms))


def exclude_held_points(awards: DataFrame, held_points: DataFrame) -> DataFrame:
    """Drop awards for points that the student already holds in the award's run term."""
    return join_on(
        awards, held_points, POINT, col("held_from") <= col("run_term"), "left_anti"
    )
