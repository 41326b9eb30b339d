"""Allocate to each passed high-school course the first available point on its priority lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from milepost.operators.joins import broadcast_if_small, is_effective_in
from milepost.rules import AHS, AHS_ICS, CIP_CODES

_LIST_POINT_TYPE = "LS"
_COURSE_KEY = ["run_term", "crs_id"]
_AWARDS_SCHEMA = (
    "array<struct<run_term:string,crs_id:string,completion_date:date,lcp:string>>"
)


def priority_lists(point_catalog: DataFrame, run_terms: Sequence[str]) -> DataFrame:
    """Return each run term's effective lists: one ``lcp`` per course ``prefix`` and ``slot``."""
    return (
        point_catalog.filter(
            (col("comp_point_ty") == _LIST_POINT_TYPE)
            & (col("comp_point_seq") >= 1)
            & col("comp_point_id").isNotNull()
        )
        .withColumn("run_term", explode(lit(list(run_terms))))
        .filter(is_effective_in(col("run_term")))
        .groupBy(
            "run_term",
            replace("crs_id", lit("*")).alias("prefix"),
            col("comp_point_seq").alias("slot"),
        )
        .agg(F.min("comp_point_id").alias("lcp"))
    )


def high_school_courses(course_versions: DataFrame) -> DataFrame:
    """Return the distinct courses with a high-school version in any term."""
    versions = course_versions.filter(col("ics_num") == AHS_ICS)
    return broadcast_if_small(versions.select("crs_id").distinct())


def course_choices(courses: DataFrame, priorities: DataFrame) -> DataFrame:
    """Rank the list slots of each course and run term as ``choice`` 1, 2, ... by prefix and slot.

    Each course ID is exploded into all its prefixes, turning the prefix match into an equi-join.
    """
    prefix_lengths = explode(sequence(lit(0), length("crs_id")))
    prefixes = courses.withColumn("length", prefix_lengths).select(
        "crs_id", left("crs_id", "length").alias("prefix")
    )
    priority_window = Window.partitionBy(*_COURSE_KEY).orderBy("prefix", "slot")
    return broadcast_if_small(
        prefixes.join(priorities, "prefix").withColumn(
            "choice", row_number().over(priority_window)
        )
    )


def get_completions(passed_classes: DataFrame, courses: DataFrame) -> DataFrame:
    """Return distinct high-school completions: student, course, run term and grade date."""
    high_school_classes = passed_classes.join(courses, "crs_id", "left_semi")
    return high_school_classes.withColumnRenamed("term", "run_term").distinct()


def allocate_points(
    completions: DataFrame, choices: DataFrame, held_points: DataFrame
) -> DataFrame:
    """Assign each completion its first available choice, in term, grade date and course order.

    Availability depends on earlier completions, so each student's are folded sequentially. Once a
    course has been completed as many times as it has points, all of them are allocated, so later
    completions can be dropped without changing the result. This bounds each student's array by the
    size of the catalogue.
    """
    ranked_choices = sort_array(collect_list(struct("choice", "lcp")))
    options = choices.groupBy(*_COURSE_KEY).agg(
        array_distinct(ranked_choices["lcp"]).alias("options")
    )

    repeat_window = Window.partitionBy("stdnt_id", *_COURSE_KEY).orderBy(
        asc_nulls_last("grade_date")
    )
    completion = struct(
        "run_term", isnull("grade_date"), "grade_date", "crs_id", "options"
    )
    eligible_completions = (
        completions.join(options, _COURSE_KEY)
        .withColumn("repeat", row_number().over(repeat_window))
        .filter(col("repeat") <= size("options"))
        .select("stdnt_id", completion.alias("turn"))
    )
    held_choices = held_points.join(choices, "lcp", "left_semi").select(
        "stdnt_id", struct("lcp", "held_from").alias("point")
    )
    return (
        eligible_completions.unionByName(held_choices, allowMissingColumns=True)
        .groupBy("stdnt_id")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            collect_list("point").alias("reported"),
        )
        .select(
            "stdnt_id",
            inline(
                aggregate("turns", array().cast(_AWARDS_SCHEMA), _allocate_next_point)
            ),
        )
        .withColumns({"program": lit(AHS), "cip_cd": lit(CIP_CODES[AHS])})
    )


def _allocate_next_point(awards: Column, turn: Column) -> Column:
    held_points = F.filter("reported", lambda point: point.held_from <= turn.run_term)
    available_points = array_except(turn.options, concat(awards.lcp, held_points.lcp))

    def build_award(lcp: Column) -> Column:
        return struct(
            turn.run_term.alias("run_term"),
            turn.crs_id.alias("crs_id"),
            turn.grade_date.alias("completion_date"),
            lcp.alias("lcp"),
        )

    return concat(awards, transform(F.slice(available_points, 1, 1), build_award))
