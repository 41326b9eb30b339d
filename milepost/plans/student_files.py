"""Expose each student's award calculation data as nested records for downstream systems."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, collect_list, lit, size, sort_array, struct

from milepost.errors import InvalidRequestError
from milepost.operators.ordering import with_row_number_and_lead
from milepost.plans.calculation import AwardCalculation
from milepost.rules import DEFAULT_POLICY, DEFAULT_RUN_TERM, AwardPolicy
from milepost.sources.records import Source

# Array column name -> struct fields, which also form the ascending sort key of its entries.
_LIST_FIELDS = {
    "courses": ("reg_date", "program", "term", "ref_num", "crs_id"),
    "tests": ("test_date", "strand", "score"),
    "points": ("cip_cd", "lcp"),
}


def student_records(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per program student, with full arrays of classes, tests and prior points.

    Each row must fit in a single task's memory. Use ``student_record_pages`` if a shared account
    is too large for that.
    """
    run = AwardCalculation.of_term(spark, source, run_term, policy)
    records_df = (
        _build_list_entries(run)
        .groupBy("stdnt_id")
        .agg(*_lists())
        .filter(size("courses") > 0)
    )
    return _with_designation(records_df, run).select(
        "stdnt_id", "designation", *_LIST_FIELDS
    )


def student_record_pages(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
    page_size: int = 500,
) -> DataFrame:
    """Return ``student_records`` in pages of up to ``page_size`` entries, for accounts of any size.

    Concatenating a student's arrays in ``page_no`` order reconstructs the full record.
    """
    if page_size < 1:
        raise InvalidRequestError("a page holds at least one entry")
    run = AwardCalculation.of_term(spark, source, run_term, policy)
    entries_df = _build_list_entries(run).join(run.standings, "stdnt_id", "left_semi")
    page_no = ceil(col("position") / page_size)
    pages_df = (
        with_row_number_and_lead(entries_df, ["stdnt_id"], ["list_no", *_LIST_FIELDS])
        .groupBy("stdnt_id", page_no.alias("page_no"))
        .agg(*_lists())
    )
    return _with_designation(pages_df, run).select(
        "stdnt_id", "page_no", "designation", *_LIST_FIELDS
    )


def _build_list_entries(run: AwardCalculation) -> DataFrame:
    """Return one row per array entry, stored in a struct column named after its array."""
    source_dfs = {
        "courses": run.enrollments.select(
            "stdnt_id", *_LIST_FIELDS["courses"]
        ).distinct(),
        "tests": run.counted_tests,
        "points": run.held_level_points.unionByName(run.held_high_school_points),
    }
    entry_dfs = (
        source_dfs[name].select(
            "stdnt_id", lit(list_no).alias("list_no"), struct(*fields).alias(name)
        )
        for list_no, (name, fields) in enumerate(_LIST_FIELDS.items())
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs)


def _lists() -> list[Column]:
    return [sort_array(collect_list(name)).alias(name) for name in _LIST_FIELDS]


def _with_designation(df: DataFrame, run: AwardCalculation) -> DataFrame:
    return df.join(
        run.designations.select("stdnt_id", "designation"), "stdnt_id", "left"
    )
