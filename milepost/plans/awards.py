"""Jobs that calculate the completion points newly earned in a term or a range of terms."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.operators.held_points import POINT
from milepost.plans.calculation import STUDENT_TABLES, AwardCalculation
from milepost.rules import ABE, DEFAULT_POLICY, DEFAULT_RUN_TERM, ESOL, AwardPolicy
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import releases_scratch

logger = logging.getLogger(__name__)

# Maps each exported column to its CSV header.
EXPORT_HEADER = {
    "stdnt_id": "STDNT_ID",
    "cip_cd": "CIP_CD",
    "lcp": "LCP",
    "completion_date": "Completion Date",
}


@releases_scratch
def term_awards_export(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Calculate and export every point newly earned in the term, across all five programmes.

    Overwrites ``start_terms``, ``designations``, ``term_awards`` and ``award_export`` in the output
    location. Nothing is written unless the calendar and all source schemas pass validation.
    """
    calc = AwardCalculation.of_term(spark, source, run_term, policy)
    with calc.records.sized_for(*STUDENT_TABLES):
        awards = calc.awards
        outputs = Outputs(spark, output)
        saved_awards, *_ = calc.together(
            lambda: outputs.table("term_awards").replace(awards),
            lambda: publish_start_terms(calc, outputs),
            lambda: publish_designations(calc, outputs),
        )
        export_awards(saved_awards, outputs, "award_export")
    return saved_awards


@releases_scratch
def award_backfill(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    first_term: str | None = None,
    last_term: str | None = None,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill awards for a range of terms in one pass, carrying held points forward.

    An ESOL, ABE or AHS point is awarded at most once in the range. The range defaults to every
    term that has a next term. Overwrites ``backfill_export`` and the ``awards_by_term`` partitions
    in the range.
    """
    reader = open_source(spark, source)
    run_terms = reader.calendar.run_terms(first_term, last_term)
    with reader.sized_for(*STUDENT_TABLES):
        awards = AwardCalculation(reader, run_terms, policy).awards
        outputs = Outputs(spark, output)
        saved_awards = outputs.table("awards_by_term").replace_partitions(
            awards, "run_term", run_terms
        )
        export_awards(saved_awards, outputs, "backfill_export")
    return saved_awards


def esol_awards(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the term's new ESOL points, each with the class that earned it.

    Overwrites ``designations`` and the ESOL partition of ``start_terms``.
    """
    calc = AwardCalculation.of_term(spark, source, run_term, policy, [ESOL])
    awards = calc.level_awards
    outputs = Outputs(spark, output)
    calc.together(
        lambda: publish_start_terms(calc, outputs),
        lambda: publish_designations(calc, outputs),
    )
    return awards.select(*POINT, "completion_date", "seq", "crs_id")


def abe_awards(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the term's new maths, language and reading points, each with the class that earned it.

    Overwrites the ABE partition of ``start_terms``.
    """
    calc = AwardCalculation.of_term(spark, source, run_term, policy, [ABE])
    awards = calc.level_awards.withColumnRenamed("strand", "subject")
    publish_start_terms(calc, Outputs(spark, output))
    return awards.select(*POINT, "subject", "completion_date", "seq", "crs_id")


def ahs_awards(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Return the term's new AHS points, at most one per passed course and grade date."""
    awards = AwardCalculation.of_term(spark, source, run_term).high_school_awards
    return awards.select(*POINT, "completion_date", "crs_id")


def direct_awards(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the term's points for passing a listed course, excluding any previously reported."""
    return AwardCalculation.of_term(spark, source, run_term, policy).direct_awards.drop(
        "run_term"
    )


def publish_start_terms(calc: AwardCalculation, outputs: Outputs) -> DataFrame:
    """Overwrite only the ``start_terms`` partitions for the calculation's programmes."""
    start_terms = calc.start_terms.select("stdnt_id", "program", "start_term")
    return outputs.table("start_terms").replace_partitions(
        start_terms, "program", calc.programs, unique_by=["stdnt_id", "program"]
    )


def publish_designations(calc: AwardCalculation, outputs: Outputs) -> DataFrame:
    """Overwrite the ``designations`` table with the skill each ESOL student is assessed on."""
    designations = calc.designations.drop("run_term")
    return outputs.table("designations").replace(designations, unique_by=["stdnt_id"])


def export_awards(awards: DataFrame, outputs: Outputs, name: str) -> None:
    """Overwrite the named CSV export with the given awards."""
    export_df = awards.select(
        *(col(column).alias(header) for column, header in EXPORT_HEADER.items())
    )
    export_dir = outputs.export(name).replace(export_df.hint("rebalance"))
    logger.info("awards exported to %s", export_dir)
