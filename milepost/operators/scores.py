"""Score histories, built from one score per day to bound the size of each student's window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lag,
    last,
    lead,
    sequence,
    struct,
    when,
)

from milepost.functions.scores import band_reached, english_skill
from milepost.operators.skills import filter_scored_tests
from milepost.rules import ENGLISH_TEST, SUBJECT_TEST, SUBJECTS
from milepost.sources.calendar import Calendar
from milepost.sources.schemas import SCORE

STUDENT_SKILL_KEY = ["stdnt_id", "skill"]
SCORED_TEST_TYPES = (ENGLISH_TEST, SUBJECT_TEST)

_TERM_PRETEST_MONTHS = 12


def get_usable_scores(tests: DataFrame) -> DataFrame:
    """Return the scored tests with a known skill, each assigned to exactly one skill."""
    test_type = col("test_type")
    subtest = col("subtest")
    is_english = test_type == ENGLISH_TEST
    skill = when(is_english, english_skill(col("form"))).otherwise(subtest)
    return (
        filter_scored_tests(tests)
        .filter(is_english | ((test_type == SUBJECT_TEST) & subtest.isin(*SUBJECTS)))
        .select("stdnt_id", skill.alias("skill"), "test_date", "score")
    )


def with_band(scores: DataFrame) -> DataFrame:
    """Add the ``band`` that each score has reached in its skill."""
    return scores.withColumn("band", band_reached("skill", "score"))


def get_best_daily_scores(tests: DataFrame) -> DataFrame:
    """Return the best score and its band per student, skill and test day."""
    grouped = get_usable_scores(tests).groupBy(*STUDENT_SKILL_KEY, "test_date")
    return with_band(grouped.agg(F.max("score").alias("score")))


def build_level_intervals(daily_scores: DataFrame) -> DataFrame:
    """Merge consecutive test days in one band into intervals that end where the next begins."""
    date_window = Window.partitionBy(*STUDENT_SKILL_KEY).orderBy("test_date")
    interval_window = Window.partitionBy(*STUDENT_SKILL_KEY).orderBy("valid_from")
    return (
        daily_scores.withColumn("changed", col("band") != lag("band").over(date_window))
        .withColumn("spell", count_if("changed").over(date_window))
        .groupBy(*STUDENT_SKILL_KEY, "spell", "band")
        .agg(
            F.min("test_date").alias("valid_from"),
            count("*").alias("test_days"),
            F.max("score").alias("best_score"),
        )
        .withColumn("valid_to", lead("valid_from").over(interval_window))
        .select(
            *STUDENT_SKILL_KEY,
            "valid_from",
            "valid_to",
            "band",
            "test_days",
            "best_score",
        )
    )


def compute_term_gains(daily_scores: DataFrame, calendar: Calendar) -> DataFrame:
    """Pair each term's last score with the latest score in the twelve months before the term.

    A test belongs to a term if its date is in ``(begin_date, next_begin_date]``. The pretest is
    the test immediately before the term's first, so no test is paired with more than one term.
    The ``pre`` struct holds the pretest's full row from ``daily_scores``.
    """
    day_after_begin = date_add("begin_date", 1)
    term_days = (
        calendar.lookup("term", "begin_date", "next_begin_date")
        .filter(day_after_begin <= col("next_begin_date"))
        .withColumn("test_date", explode(sequence(day_after_begin, "next_begin_date")))
    )
    test = struct(
        *(name for name in daily_scores.columns if name not in STUDENT_SKILL_KEY)
    )
    window = Window.partitionBy(*STUDENT_SKILL_KEY).orderBy("test_date")
    is_first_in_term = col("previous.test_date") <= col("begin_date")
    is_last_in_term = isnull("next_date") | (col("next_date") > col("next_begin_date"))
    cutoff = add_months("begin_date", -_TERM_PRETEST_MONTHS)
    return (
        daily_scores.join(term_days, "test_date", "left")
        .withColumns(
            {
                "previous": lag(test).over(window),
                "next_date": lead("test_date").over(window),
            }
        )
        .withColumn(
            "pre", last(when(is_first_in_term, col("previous")), True).over(window)
        )
        .filter(
            col("term").isNotNull() & is_last_in_term & (col("pre.test_date") >= cutoff)
        )
        .select(
            *STUDENT_SKILL_KEY,
            "term",
            col("pre.test_date").alias("pre_date"),
            col("pre.score").alias("pre_score"),
            col("test_date").alias("post_date"),
            col("score").alias("post_score"),
            (col("score") - col("pre.score")).cast(SCORE).alias("gain"),
            (col("band") - col("pre.band")).alias("bands_gained"),
            "begin_date",
            "pre",
        )
    )
