"""Sequence each student's classes in a term and compute their pretest and post-test date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    floor,
    sequence,
    when,
)

from milepost.functions.text import recode
from milepost.operators.joins import join_on
from milepost.operators.ordering import with_row_number_and_lead
from milepost.rules import ABE, ESOL, OVERALL_ANCHOR, AwardPolicy
from milepost.sources.calendar import Calendar

STRAND_KEY = ["stdnt_id", "strand"]

# The last two columns are only tie-breakers, so that otherwise tied rows can span tasks.
_CLASS_ORDER = ["reg_date", "ref_num", "crs_id", "band", "last_att_date", "level"]

_RANKS_PER_BUCKET = 1024


def oldest_pretest(policy: AwardPolicy) -> Column:
    """Return the earliest valid pretest date for a class, from its ``strand`` and ``reg_date``."""
    esol_offset = when(col("strand") == ESOL, -policy.esol_pretest_months)
    return add_months("reg_date", esol_offset.otherwise(-policy.abe_pretest_months))


def build_class_windows(
    enrollments: DataFrame,
    calendar: Calendar,
    run_terms: Sequence[str],
    policy: AwardPolicy,
) -> DataFrame:
    """Number the classes of each run term per student and strand, and add their test date ranges.

    Pretests are valid from ``pre_from`` to ``reg_date``. Post-tests are valid from ``post_from``,
    set by the policy's anchor, to ``post_to``: the next class's registration date, falling back to
    the first day of the next term. All bounds are inclusive.
    """
    with_strand = enrollments.filter(col("strand").isNotNull())
    run_enrollments = with_strand.filter(col("term").isin(*run_terms)).select(
        *STRAND_KEY, "program", col("term").alias("run_term"), *_CLASS_ORDER
    )
    classes = with_row_number_and_lead(
        run_enrollments, [*STRAND_KEY, "run_term"], _CLASS_ORDER
    )
    cutoff = recode(
        col("run_term"), {term: calendar[term].next_begin_date for term in run_terms}
    )

    post_from = col("reg_date")
    anchors = {ESOL: policy.esol_anchor, ABE: policy.abe_anchor}
    if programs := [
        program for program, anchor in anchors.items() if anchor == OVERALL_ANCHOR
    ]:
        classes = _with_nth_registration(
            classes, with_strand.filter(col("program").isin(*programs))
        )
        post_from = coalesce("nth_reg_date", post_from)

    return classes.select(
        *STRAND_KEY,
        "run_term",
        col("position").cast("int").alias("seq"),
        "crs_id",
        "ref_num",
        "band",
        "reg_date",
        oldest_pretest(policy).alias("pre_from"),
        post_from.alias("post_from"),
        coalesce("following", cutoff).alias("post_to"),
    )


def _rank_bucket(rank: Column) -> Column:
    return floor(rank / _RANKS_PER_BUCKET)


def _with_nth_registration(classes: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add ``nth_reg_date``: the registration date at rank ``position`` across all enrolments.

    Each registration date covers a range of ranks. The range join is bucketed by rank, which
    spreads a skewed student key across many tasks and keeps the join linear.
    """
    date_window = Window.partitionBy(*STRAND_KEY).orderBy("nth_reg_date")
    first_rank = col("last_rank") - col("count") + 1
    last_rank = col("last_rank")
    ranges = (
        enrollments.groupBy(*STRAND_KEY, col("reg_date").alias("nth_reg_date"))
        .count()
        .withColumn("last_rank", F.sum("count").over(date_window))
        .withColumn(
            "bucket",
            explode(sequence(_rank_bucket(first_rank), _rank_bucket(last_rank))),
        )
    )
    position = col("position")
    bucketed = classes.withColumn("bucket", _rank_bucket(position))
    return join_on(
        bucketed,
        ranges,
        [*STRAND_KEY, "bucket"],
        position.between(first_rank, last_rank),
        "left",
    )
