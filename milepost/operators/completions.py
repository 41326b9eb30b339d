"""Identify passed classes and the completion points earned directly by passing a listed course."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from milepost.functions.terms import min_term
from milepost.operators.joins import broadcast_if_small, join_on
from milepost.rules import ACTIVE, DROPPED

# The code table, attribute and value that identify a passing grade.
_GRADE_TABLE = "GRADE"
_PASSING_ATTRIBUTE = "8"
_PASSING_VALUE = "Y"


def passing_grades(code_values: DataFrame) -> DataFrame:
    """Return the distinct grades that at least one code record marks as passing."""
    return broadcast_if_small(
        code_values.filter(
            (col("table_name") == _GRADE_TABLE)
            & (col("cnxarraycolumn") == _PASSING_ATTRIBUTE)
            & (col("field_value") == _PASSING_VALUE)
        )
        .select(col("code").alias("grade"))
        .distinct()
    )


def passed_classes(classes: DataFrame, code_values: DataFrame) -> DataFrame:
    """Return the student, course, term and grade date of every class row with a passing grade."""
    passed = classes.join(passing_grades(code_values), "grade", "left_semi")
    return passed.select("stdnt_id", "crs_id", "term", "grade_date")


def seat_results(classes: DataFrame, code_values: DataFrame) -> DataFrame:
    """Flag each seat as ``graded``, ``passed``, ``active`` or ``dropped`` if any of its rows is."""
    grades = passing_grades(code_values).withColumn("passes", lit(True))
    return (
        classes.join(grades, "grade", "left")
        .groupBy("stdnt_id", "crs_id", "term", "ref_num")
        .agg(
            (count_if(col("grade") != "") > 0).alias("graded"),
            (count("passes") > 0).alias("passed"),
            (count_if(col("trnsctn_ty") == ACTIVE) > 0).alias("active"),
            (count_if(col("trnsctn_ty") == DROPPED) > 0).alias("dropped"),
        )
    )


def direct_points(
    passed: DataFrame, point_catalog: DataFrame, programs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the points earned by passed classes for the given (point type, CIP) pairs.

    Duplicates are kept, and the catalogue's dates are ignored.
    """
    filters = (
        (col("comp_point_ty") == kind) & (col("cip_cd") == cip)
        for kind, cip in programs
    )
    points = point_catalog.filter(
        reduce(operator.or_, filters, lit(False)) & col("comp_point_id").isNotNull()
    )
    return passed.join(broadcast_if_small(points), "crs_id").select(
        "stdnt_id",
        col("term").alias("run_term"),
        col("comp_point_ty").alias("program"),
        "cip_cd",
        col("comp_point_id").alias("lcp"),
        col("grade_date").alias("completion_date"),
    )


def first_reported_terms(reported_points: DataFrame) -> DataFrame:
    """Return the first term in which each point was reported for each student, under any CIP."""
    return reported_points.groupBy("stdnt_id", "lcp").agg(
        min_term("term").alias("first_term")
    )


def exclude_previously_reported(
    points: DataFrame, first_reported: DataFrame
) -> DataFrame:
    """Drop the ``direct_points`` rows that were already reported in an earlier term."""
    reported_earlier = col("first_term") < col("run_term")
    return join_on(
        points, first_reported, ["stdnt_id", "lcp"], reported_earlier, "left_anti"
    )
