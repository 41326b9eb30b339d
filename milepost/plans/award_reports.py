"""Reports that explain a term's awards and reconcile them with submitted claims."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from milepost.functions.scores import top_band
from milepost.operators import gains
from milepost.operators.class_windows import STRAND_KEY
from milepost.operators.continuity import start_term
from milepost.operators.held_points import POINT, can_block_english, filter_valid_claims
from milepost.operators.joins import join_on
from milepost.plans.calculation import AwardCalculation
from milepost.rules import (
    ABE,
    CIP_CODES,
    DEFAULT_POLICY,
    DEFAULT_RUN_TERM,
    ESOL,
    OVERALL_ANCHOR,
    AwardPolicy,
)
from milepost.sources.records import Source
from milepost.sources.scratch import materialize


def award_reconciliation(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Mark each calculated or submitted point of the term as agreed, unclaimed or unsupported."""
    calc = AwardCalculation.of_enrolled(spark, source, run_term, policy)
    computed = calc.awards.select(
        *POINT, "completion_date", lit(False).alias("submitted")
    )
    submitted = (
        filter_valid_claims(calc.records.reported_points(CIP_CODES.values()))
        .filter(col("term") == run_term)
        .select(*POINT, lit(True).alias("submitted"))
    )
    status = (
        when(bool_and("submitted"), "unsupported")
        .when(bool_or("submitted"), "agreed")
        .otherwise("unclaimed")
    )
    return (
        computed.unionByName(submitted, allowMissingColumns=True)
        .groupBy(*POINT)
        .agg(
            status.alias("status"),
            F.min("completion_date").alias("completion_date"),
            count_if("submitted").alias("submitted_rows"),
        )
    )


def esol_anchor_impact(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare ESOL awards under the overall and per-course start dates for post-test ranges."""
    overall_policy = replace(policy, esol_anchor=OVERALL_ANCHOR)
    calc = AwardCalculation.of_enrolled(spark, source, run_term, overall_policy, [ESOL])
    calc.share("windows", "held_level_points")

    def get_completion_dates(start_col: str, output_col: str) -> DataFrame:
        awards = gains.level_awards(
            calc.measure(post_from=start_col), calc.held_level_points
        )
        return awards.select(
            "stdnt_id", "lcp", col("completion_date").alias(output_col)
        )

    overall_date = col("overall_date")
    course_date = col("course_date")
    effect = (
        when(course_date.isNull(), "overall_only")
        .when(overall_date.isNull(), "course_only")
        .when(overall_date == course_date, "same")
        .otherwise("redated")
    )
    return (
        get_completion_dates("post_from", "overall_date")
        .join(
            get_completion_dates("reg_date", "course_date"), ["stdnt_id", "lcp"], "full"
        )
        .withColumn("effect", effect)
    )


def esol_start_rule_impact(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Find ESOL students who count as new only because ESOL has a stricter continuity rule.

    ``chained_start`` is their start term under the ABE rule. ``lapsed_points`` counts the ESOL
    points claimed since then that would block a new award under the ABE rule but currently do not.
    """
    calc = AwardCalculation.of_term(spark, source, run_term, programs=[ESOL])
    current_term = lit(run_term)
    restarted_students = calc.standings.select(
        "stdnt_id",
        start_term(current_term).alias("start_term"),
        start_term(current_term, rule_of=ABE).alias("chained_start"),
    ).filter(col("chained_start") < col("start_term"))
    reports = calc.records.reported_points([CIP_CODES[ESOL]])
    claims = filter_valid_claims(reports).filter(
        can_block_english() & (col("term") < run_term)
    )
    latest_claims = claims.groupBy("stdnt_id", "lcp").agg(F.max("term").alias("term"))
    claimed_since_start = col("term") >= col("chained_start")
    return (
        join_on(
            restarted_students, latest_claims, ["stdnt_id"], claimed_since_start, "left"
        )
        .groupBy(*restarted_students.columns)
        .agg(count("lcp").alias("lapsed_points"))
    )


def course_award_outcomes(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Label each class in the term with the first eligibility check it failed, or ``awarded``."""
    calc = AwardCalculation.of_enrolled(spark, source, run_term, policy)
    calc.share("windows")
    metrics, held_points = calc.together(
        lambda: materialize(calc.measure()), lambda: calc.held_level_points
    )
    award_counts = (
        gains.level_awards(metrics, held_points)
        .groupBy(*STRAND_KEY, "seq")
        .agg(count("*").alias("new_points"))
    )
    band = col("band")
    outcome = (
        when(band.isNull() | (band < 0) | (band >= top_band("strand")), "no_band")
        .when(isnull("skill"), "no_designation")
        .when(col("pretests") == 0, "no_pretest")
        .when(~col("passed"), "pretest_out_of_band")
        .when(col("post_tests") == 0, "no_post_test")
        .when(~gains.has_gain(), "no_gain")
        .when(isnull("new_points"), "already_held")
        .otherwise("awarded")
    )
    return (
        gains.measured_classes(calc.windows, metrics)
        .join(award_counts, [*STRAND_KEY, "seq"], "left")
        .select(
            *STRAND_KEY,
            "seq",
            "crs_id",
            "ref_num",
            outcome.alias("outcome"),
            "new_points"
        )
        .fillna({"new_points": 0})
    )


def level_completion_rates(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count students enrolled, validly pretested and completing a level, by strand and entry band.

    A student's entry band is the band of their first class in the term, or -1 if it has none.
    """
    calc = AwardCalculation.of_enrolled(spark, source, run_term, policy)
    metrics, held_points = calc.together(
        lambda: materialize(calc.measure()), lambda: calc.held_level_points
    )
    entry_band = coalesce(min_by("band", "seq"), lit(-1))
    students = metrics.groupBy(*STRAND_KEY).agg(
        entry_band.alias("entry_band"), bool_or("passed").alias("pretested")
    )
    award_counts = gains.level_awards(metrics, held_points).groupBy(*STRAND_KEY).count()
    return (
        students.join(award_counts, STRAND_KEY, "left")
        .groupBy("strand", "entry_band")
        .agg(
            count("*").alias("students"),
            count_if("pretested").alias("pretested"),
            count("count").alias("completers"),
            zeroifnull(F.sum("count")).alias("points"),
        )
        .withColumn("completion_rate", col("completers") / col("students"))
    )


def ahs_progress(
    spark: SparkSession, source: Source, run_term: str = DEFAULT_RUN_TERM
) -> DataFrame:
    """Report progress and the next unearned point per priority list for the term's AHS students."""
    calc = AwardCalculation.of_term(spark, source, run_term)
    candidate_points = (
        calc.high_school_completions.join(calc.course_choices, ["run_term", "crs_id"])
        .groupBy("stdnt_id", "lcp", "prefix")
        .agg(F.min("slot").alias("slot"))
    )
    held_points = calc.held_high_school_points.select(
        "stdnt_id", "lcp", lit(False).alias("is_new")
    )
    new_points = calc.high_school_awards.select(
        "stdnt_id", "lcp", lit(True).alias("is_new")
    )
    is_unearned = isnull("is_new")
    return (
        candidate_points.join(
            held_points.unionByName(new_points), ["stdnt_id", "lcp"], "left"
        )
        .groupBy("stdnt_id", "prefix")
        .agg(
            count("*").alias("list_points"),
            count_if(~col("is_new")).alias("held_before"),
            count_if("is_new").alias("earned_now"),
            count_if(is_unearned).alias("remaining"),
            min_by("lcp", when(is_unearned, col("slot"))).alias("next_lcp"),
        )
    )
