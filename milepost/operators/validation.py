"""Data quality rules that raw source rows must pass to be used in the calculation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    rtrim,
    struct,
    when,
)

from milepost.functions.dates import date_from_number, date_from_text
from milepost.functions.text import isin_padded
from milepost.operators.enrollments import SEAT_KEY
from milepost.operators.joins import broadcast_if_small
from milepost.rules import ACTIVE
from milepost.sources.calendar import Calendar


class ValidationResult(NamedTuple):
    """A table's rule names and the unmodified rows that violate any of them.

    Invalid rows are deduplicated, with their count in ``copies`` and failures in ``broken_rules``.
    """

    rules: list[str]
    offenders: DataFrame


def _deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*raw.columns).agg(count("*").alias("copies"))


def _build_validation_result(
    raw: DataFrame, flagged: DataFrame, **rules: Column
) -> ValidationResult:
    violations = array_compact(
        array(*(when(fails, name) for name, fails in rules.items()))
    )
    invalid_df = flagged.filter(greatest(lit(False), *rules.values()))
    result_df = invalid_df.select(
        *raw.columns, "copies", violations.alias("broken_rules")
    )
    return ValidationResult(list(rules), result_df)


def _mark(
    raw: DataFrame, staged: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is null where the raw row's keys have no match in ``staged``.

    Using a single struct as the join key gives each side its own shuffle, without which Spark
    would not split a skewed key.
    """
    staged_keys = staged.select(*keys).distinct().select(struct(*keys).alias(flag_col))
    join_key = struct(*(rtrim(key).alias(key) for key in keys))
    return raw.join(staged_keys, join_key == col(flag_col), "left")


def validate_classes(
    raw: DataFrame, adds: DataFrame, course_versions: DataFrame, calendar: Calendar
) -> ValidationResult:
    """Find seats with an unknown term or course, a bad grade date, or no add entry if active."""
    flagged = _mark(
        _deduplicate_with_counts(raw),
        broadcast_if_small(course_versions),
        ["crs_id"],
        "offered",
    )
    return _build_validation_result(
        raw,
        _mark(flagged, adds, SEAT_KEY, "added"),
        unknown_term=~isin_padded("eff_trm", calendar.terms),
        unknown_course=isnull("offered"),
        bad_date=(rtrim("grd_dt") != "") & date_from_text("grd_dt").isNull(),
        no_add_entry=(rtrim("trnsctn_ty") == ACTIVE) & isnull("added"),
    )


def validate_log(raw: DataFrame, classes: DataFrame) -> ValidationResult:
    """Find log entries with an invalid date or no matching seat."""
    return _build_validation_result(
        raw,
        _mark(_deduplicate_with_counts(raw), classes, SEAT_KEY, "seated"),
        bad_date=date_from_number("log_date").isNull(),
        no_seat=isnull("seated"),
    )


def validate_tests(raw: DataFrame) -> ValidationResult:
    """Find tests with an invalid date, or a null or non-positive score."""
    return _build_validation_result(
        raw,
        _deduplicate_with_counts(raw),
        bad_date=date_from_text("tst_dt").isNull(),
        bad_score=isnull("tst_scr") | (col("tst_scr") <= 0),
    )


def validate_reports(raw: DataFrame, calendar: Calendar) -> ValidationResult:
    """Find state reports whose term code is not in the calendar."""
    return _build_validation_result(
        raw,
        _deduplicate_with_counts(raw),
        unknown_term=~isin_padded("de1028", calendar.state_terms),
    )


def build_violation_counts(
    table: str, rules: Sequence[str], raw: DataFrame, invalid_df: DataFrame
) -> DataFrame:
    """Build the input to ``aggregate_rule_counts``: table row count and violations per rule."""
    row_counts = raw.agg(count("*").alias("total_rows")).select(
        explode(lit(list(rules))).alias("rule_name"),
        lit(0).alias("bad_rows"),
        "total_rows",
    )
    violations = invalid_df.select(explode("broken_rules"), "copies", lit(0))
    return row_counts.union(violations).withColumn("table_name", lit(table))


def aggregate_rule_counts(violation_counts: DataFrame) -> DataFrame:
    """Sum invalid and total rows per table and rule, including rules with no violations."""
    return violation_counts.groupBy("table_name", "rule_name").agg(
        F.sum("bad_rows").alias("bad_rows"), F.sum("total_rows").alias("total_rows")
    )
