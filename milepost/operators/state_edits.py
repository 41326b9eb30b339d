"""Validation rules (edits) that class and point records must pass before state submission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    ltrim,
    nvl,
    struct,
    when,
)

from milepost.functions.text import fully_matches
from milepost.rules import ADULT_EDUCATION_ICS, NO_POINT, RecordType
from milepost.sources.calendar import Calendar

# The regex that each field must fully match.
_FIELD_PATTERNS = {
    "stdnt_id": r"[0-9A-Z]{9}",
    "ics_num": r"\d{5}",
    "level": r"[0-9A-Z]",
    "cip_cd": r"\d{10}",
    "lcp": r"[A-Z][0-9A-Z]?",
    "submission_type": r"B|E|LE",
}

_STUDENT_TERM_KEY = ["stdnt_id", "state_term"]

# A rule is a pair of the field to report and the failure condition.
Rule = tuple[str, Column]


def _build_format_rule(field: str, applies: Column | bool = True) -> Rule:
    return (
        field,
        (isnull(field) | ~fully_matches(col(field), _FIELD_PATTERNS[field])) & applies,
    )


def _apply_edit_rules(
    records: DataFrame, record_type: RecordType, calendar: Calendar, **rules: Rule
) -> DataFrame:
    rules = {
        "bad_student_id": _build_format_rule("stdnt_id"),
        "unknown_term": ("state_term", ~col("state_term").isin(*calendar.state_terms)),
        **rules,
    }
    violations = (
        when(
            fails, struct(lit(name).alias("rule_name"), col(field).alias("field_value"))
        )
        for name, (field, fails) in rules.items()
    )
    return (
        records.select(*_STUDENT_TERM_KEY, inline(array(*violations)), "count")
        .filter(col("rule_name").isNotNull())
        .withColumn("record_type", lit(record_type.value))
    )


def find_edit_errors(
    classes: DataFrame, points: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count failing records per record type, student, state term, rule and invalid value.

    Both inputs use the staged state report schema. In addition to the field format checks, an
    adult-education class must have a level, a claimed point must have a class in its term, and a
    point may be claimed only once per term and submission. A point record merged from several
    source records is weighted by its ``entries``.
    """
    class_errors = _apply_edit_rules(
        classes.withColumn("count", lit(1)),
        RecordType.CLASS,
        calendar,
        bad_category=_build_format_rule("ics_num"),
        bad_level=_build_format_rule(
            "level", col("ics_num").isin(*ADULT_EDUCATION_ICS)
        ),
    )

    attended = (
        classes.select(*_STUDENT_TERM_KEY).distinct().withColumn("attended", lit(True))
    )
    point_key = [*_STUDENT_TERM_KEY, "cip_cd", "lcp", "submission_type"]
    entry_count = nvl("entries", lit(1)) if "entries" in points.columns else lit(1)
    point_counts = points.groupBy(*point_key).agg(F.sum(entry_count).alias("count"))
    is_claimed = ~ltrim("lcp").isin("", NO_POINT)
    point_errors = _apply_edit_rules(
        point_counts.join(attended, _STUDENT_TERM_KEY, "left"),
        RecordType.POINT,
        calendar,
        bad_cip=_build_format_rule("cip_cd"),
        bad_point=_build_format_rule("lcp"),
        bad_submission_type=_build_format_rule("submission_type"),
        point_without_class=("lcp", is_claimed & isnull("attended")),
        duplicate_point=("lcp", is_claimed & (col("count") > 1)),
    )
    return (
        class_errors.unionByName(point_errors)
        .groupBy("record_type", *_STUDENT_TERM_KEY, "rule_name", "field_value")
        .agg(F.sum("count").alias("records"))
    )


def find_late_enrollment_errors(seats: DataFrame, state_term: str) -> DataFrame:
    """Return an error for each seat with no class record because it was added after its term."""
    return (
        seats.filter("is_late")
        .groupBy("stdnt_id", col("ref_num").alias("field_value"))
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "record_type": lit(RecordType.CLASS.value),
                "state_term": lit(state_term),
                "rule_name": lit("added_after_term"),
            }
        )
    )
