"""Staging transforms that trim padding, convert types and standardize source column names.

Each transform is row-wise and accepts a batch or streaming DataFrame. Filters are applied before
trimming to allow predicate pushdown. Key columns from a snapshot's layout are used when present,
so Spark can prune partitions and take advantage of bucketing.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rtrim

from milepost.functions.dates import date_from_number, date_from_text
from milepost.functions.text import isin_padded
from milepost.rules import ACTIVE
from milepost.sources.layouts import OTHER_TERMS, SECTION_KEY, STUDENT_KEY, TERM_KEY

FilterValues = Collection[str] | None


def _filter_by_values(df: DataFrame, **filters: FilterValues) -> DataFrame:
    for column, values in filters.items():
        if values is not None:
            df = df.filter(isin_padded(column, values))
    return df


def _prune_partitions(df: DataFrame, terms: FilterValues) -> DataFrame:
    if terms is None or TERM_KEY not in df.columns:
        return df
    return df.filter(col(TERM_KEY).isin(*terms, OTHER_TERMS))


def _trimmed_key(df: DataFrame, source_column: str, key_column: str) -> Column:
    return col(key_column) if key_column in df.columns else rtrim(source_column)


def classes(
    df: DataFrame, terms: FilterValues = None, active_only: bool = False
) -> DataFrame:
    """Stage ``class_enrollments``. Invalid dates become null."""
    df = _prune_partitions(df, terms)
    return _filter_by_values(
        df, eff_trm=terms, trnsctn_ty=[ACTIVE] if active_only else None
    ).select(
        rtrim("stdnt_id").alias("stdnt_id"),
        rtrim("crs_id").alias("crs_id"),
        rtrim("eff_trm").alias("term"),
        rtrim("ref_num").alias("ref_num"),
        date_from_text("att_date").alias("last_att_date"),
        date_from_text("grd_dt").alias("grade_date"),
        rtrim("grade").alias("grade"),
        rtrim("trnsctn_ty").alias("trnsctn_ty"),
    )


def log(df: DataFrame, actions: FilterValues = None) -> DataFrame:
    """Stage ``class_log``. ``log_day`` is null for invalid dates."""
    return _filter_by_values(df, log_action=actions).select(
        "log_id",
        _trimmed_key(df, "stdnt_id", STUDENT_KEY).alias("stdnt_id"),
        _trimmed_key(df, "ref_num", SECTION_KEY).alias("ref_num"),
        rtrim("log_action").alias("action"),
        date_from_number("log_date").alias("log_day"),
        "logged_at",
    )


def tests(df: DataFrame, test_types: FilterValues = None) -> DataFrame:
    """Stage ``subtests``. ``test_date`` is null for invalid dates."""
    return _filter_by_values(df, tst_ty=test_types).select(
        _trimmed_key(df, "student_id", STUDENT_KEY).alias("stdnt_id"),
        rtrim("tst_ty").alias("test_type"),
        rtrim("tst_frm").alias("form"),
        rtrim("subtest").alias("subtest"),
        date_from_text("tst_dt").alias("test_date"),
        col("tst_scr").alias("score"),
        "entered_at",
    )


def reported_classes(
    df: DataFrame, categories: FilterValues = None, state_terms: FilterValues = None
) -> DataFrame:
    """Stage ``reported_classes``, replacing state data element numbers with descriptive names."""
    return _filter_by_values(
        _prune_partitions(df, state_terms), de3001=categories, de1028=state_terms
    ).select(
        rtrim("de1021").alias("stdnt_id"),
        rtrim("de1028").alias("state_term"),
        rtrim("de3001").alias("ics_num"),
        rtrim("de3022").alias("level"),
    )


def reported_points(
    df: DataFrame, cip_codes: FilterValues = None, state_terms: FilterValues = None
) -> DataFrame:
    """Stage ``reported_points``, replacing state data element numbers with descriptive names."""
    return _filter_by_values(
        _prune_partitions(df, state_terms), de2101=cip_codes, de1028=state_terms
    ).select(
        rtrim("de1021").alias("stdnt_id"),
        rtrim("de1028").alias("state_term"),
        rtrim("de2101").alias("cip_cd"),
        rtrim("de2105").alias("lcp"),
        rtrim("submission_type").alias("submission_type"),
    )
