"""Test score reports: daily levels, level history, gains per term and placement."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from milepost.functions.scores import top_band
from milepost.operators import scores
from milepost.operators.class_windows import oldest_pretest
from milepost.operators.joins import as_of_join, join_on
from milepost.operators.scores import SCORED_TEST_TYPES, STUDENT_SKILL_KEY
from milepost.operators.skills import ENGLISH_SKILLS, explode_scores_by_skill
from milepost.plans.calculation import AwardCalculation, read_enrollments
from milepost.rules import DEFAULT_POLICY, DEFAULT_RUN_TERM, ESOL, READING, AwardPolicy
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import materialize


def daily_skill_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's best score and its band, per skill and test date."""
    return scores.get_best_daily_scores(
        open_source(spark, source).tests(SCORED_TEST_TYPES)
    )


def student_level_history(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Overwrite ``level_history`` with the effective date ranges of each student's skill bands."""
    intervals = scores.build_level_intervals(daily_skill_scores(spark, source))
    return Outputs(spark, output).table("level_history").replace(intervals)


def term_score_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's score on entering a term and last score within it, for all terms."""
    reader = open_source(spark, source)
    gains = scores.compute_term_gains(
        daily_skill_scores(spark, reader), reader.calendar
    )
    return gains.drop("begin_date", "pre")


def placement_audit(
    spark: SparkSession, source: Source, policy: AwardPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each class's band with the student's latest test as of the registration date.

    English classes are compared with the reading score.
    """
    reader = open_source(spark, source)
    placement_columns = ["stdnt_id", "strand", "term", "ref_num", "crs_id", "band"]
    band = col("band")
    test_band = col("test_band")
    classes = materialize(
        read_enrollments(reader)
        .dropna(subset=["strand", "band"])
        .select(*placement_columns, "reg_date", _placement_skill())
        .distinct()
    )
    levels = daily_skill_scores(spark, reader).select(
        *STUDENT_SKILL_KEY, "test_date", band.alias("test_band")
    )
    status = (
        when(isnull("test_date"), "untested")
        .when(col("test_date") < oldest_pretest(policy), "expired")
        .when(band < test_band, "placed_low")
        .when(band > test_band, "placed_high")
        .otherwise("matched")
    )
    return as_of_join(
        classes, levels, STUDENT_SKILL_KEY, "reg_date", "test_date"
    ).select(*placement_columns, "test_date", "test_band", status.alias("status"))


def retests_due(
    spark: SparkSession,
    source: Source,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the term's students who need a retest to register for their strand next term.

    Without a recent pretest, their next class cannot earn a point. An English pretest is valid only
    for the student's designated ``skill`` in the run term. A student with no designation could still
    be assigned either skill, so ``skill`` is null and a test in either qualifies. ``test_date`` is
    the latest qualifying test on or before the next term's start date, or null if there is none.
    """
    calculation = AwardCalculation.of_enrolled(spark, source, run_term, policy)
    next_term_start = calculation.records.calendar[run_term].next_begin_date
    skill = when(col("strand") == ESOL, col("designation")).otherwise(col("strand"))
    students = (
        calculation.enrollments.filter(
            (col("term") == run_term) & col("strand").isNotNull()
        )
        .select("stdnt_id", "strand")
        .distinct()
        .join(calculation.designations, "stdnt_id", "left")
        .select(
            "stdnt_id",
            "strand",
            skill.alias("skill"),
            lit(next_term_start).alias("reg_date"),
        )
    )
    strand = when(col("skill").isin(*ENGLISH_SKILLS), ESOL).otherwise(col("skill"))
    latest_tests = (
        explode_scores_by_skill(calculation.tests)
        .filter(col("test_date") <= next_term_start)
        .groupBy("stdnt_id", strand.alias("strand"), col("skill").alias("tested"))
        .agg(F.max("test_date").alias("test_date"))
    )
    skill_matches = isnull("skill") | (col("skill") == col("tested"))
    return (
        join_on(students, latest_tests, ["stdnt_id", "strand"], skill_matches, "left")
        .groupBy(*students.columns)
        .agg(F.max("test_date").alias("test_date"))
        .filter(isnull("test_date") | (col("test_date") < oldest_pretest(policy)))
        .select("stdnt_id", "strand", "skill", "test_date")
    )


def _placement_skill() -> Column:
    strand = col("strand")
    return when(strand == ESOL, READING).otherwise(strand).alias("skill")


def level_progression_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the probability of reaching a skill's top band from each lower band before exiting.

    Transitions between a student's consecutive test dates are modeled as a Markov chain per skill.
    The chain has at most seven states, so it is solved exactly within a single row.
    """
    student_skill_window = Window.partitionBy(*STUDENT_SKILL_KEY).orderBy("test_date")
    max_band = top_band("skill")
    has_next_test = col("target").isNotNull()
    transition_counts = collect_list(when(has_next_test, struct("target", "count")))
    state = struct(
        F.sum("count").alias("moves"),
        zeroifnull(F.sum(when(~has_next_test, col("count")))).alias("exits"),
        map_from_entries(transition_counts).alias("onward"),
    )
    return (
        daily_skill_scores(spark, source)
        .withColumn("target", lead("band").over(student_skill_window))
        .filter(col("band") < max_band)
        .groupBy("skill", "band", "target")
        .count()
        .groupBy("skill", "band")
        .agg(state.alias("state"))
        .groupBy("skill")
        .agg(map_from_entries(collect_list(struct("band", "state"))).alias("chain"))
        .withColumn("reach", _absorption_probabilities(col("chain"), max_band))
        .select("skill", "reach", explode("chain").alias("band", "state"))
        .withColumn("reach_top", get("reach", "band"))
        .select("skill", "band", "state.moves", "state.exits", "reach_top")
    )


def _absorption_probabilities(chain: Column, max_band: Column) -> Column:
    """Return the probabilities of absorption in the top band, indexed by starting band.

    Uses state elimination: for each lower band in turn, incoming transitions are redistributed over
    its outgoing transitions. Only transitions to the top band remain, and their probability is
    exactly 0 where no path exists.
    """

    def build_transition_row(band: Column) -> Column:
        state = try_element_at(chain, band)
        return transform(
            sequence(lit(0), max_band),
            lambda target: zeroifnull(
                try_element_at(state.onward, target) / state.moves
            ),
        )

    def eliminate_state(matrix: Column, pivot: Column) -> Column:
        pivot_row = matrix[pivot]

        def update_row(row: Column) -> Column:
            return transform(
                row,
                lambda probability, target: when(target == pivot, 0.0).otherwise(
                    probability
                    + row[pivot] * pivot_row[target] / (1 - pivot_row[pivot])
                ),
            )

        return transform(matrix, update_row)

    lower_bands = sequence(lit(0), max_band - 1)
    reduced_matrix = aggregate(
        lower_bands, transform(lower_bands, build_transition_row), eliminate_state
    )
    return transform(reduced_matrix, lambda row: row[max_band])
