"""Designate the skill each English student is measured on, and map tests to skills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from milepost.functions.scores import english_skill
from milepost.functions.text import ascii_upper, contains_letter
from milepost.operators.joins import join_on
from milepost.rules import (
    ABE,
    ENGLISH_TEST,
    ESOL,
    LISTENING,
    READING,
    SUBJECT_TEST,
    SUBJECTS,
)
from milepost.sources.schemas import SCORE

ENGLISH_SKILLS = {READING: "reading", LISTENING: "listening"}


def filter_scored_tests(tests: DataFrame) -> DataFrame:
    """Return the tests with a positive score and a valid date."""
    return tests.filter((col("score") > 0) & col("test_date").isNotNull())


def entry_tests(search_dates: DataFrame, tests: DataFrame) -> DataFrame:
    """Return the latest English tests as of the search date, per student and run term.

    ``reading`` and ``listening`` are each a struct of form, score and test_date, or null. Same-day
    ties are broken by highest score, then lowest form. Tests are deduplicated to one per day and
    form before the join to the terms.
    """
    daily_scores = (
        filter_scored_tests(tests.filter(col("test_type") == ENGLISH_TEST))
        .groupBy("stdnt_id", "form", "test_date")
        .agg(F.max("score").alias("score"))
    )
    within_cutoff = col("test_date") <= col("search_date")
    return (
        join_on(daily_scores, search_dates, ["stdnt_id"], within_cutoff)
        .groupBy("stdnt_id", "run_term", "start_term")
        .agg(*latest_test_per_skill_aggs())
    )


def latest_test_per_skill_aggs(eligible: Column | bool = True) -> list[Column]:
    """Build aggregates that select the latest eligible ``reading`` and ``listening`` tests."""
    form = ascii_upper("form")
    test_skill = english_skill(col("form"))
    test = struct(form.alias("form"), "score", "test_date")
    sort_key = struct(-unix_date("test_date"), -col("score"), form.isNull(), form)
    return [
        min_by(test, when((test_skill == skill) & eligible, sort_key)).alias(name)
        for skill, name in ENGLISH_SKILLS.items()
    ]


def designations(entry_df: DataFrame, policy_term: str) -> DataFrame:
    """Designate the lower-scoring skill from ``entry_tests``, treating a missing score as zero.

    From the policy term onward, students who started before it are always designated reading.
    """
    scores = (
        coalesce(f"{name}.score", lit(0).cast(SCORE)).alias(f"{name}_score")
        for name in ENGLISH_SKILLS.values()
    )
    weaker = when(col("listening_score") < col("reading_score"), LISTENING).otherwise(
        READING
    )
    overridden = (col("start_term") < policy_term) & (col("run_term") >= policy_term)
    return entry_df.select("stdnt_id", "run_term", "start_term", *scores).select(
        "stdnt_id",
        "run_term",
        "reading_score",
        "listening_score",
        weaker.alias("weaker_skill"),
        overridden.alias("overridden"),
        when(overridden, READING).otherwise(weaker).alias("designation"),
    )


def tested_skills() -> list[Column]:
    """Return a column for each skill a test can count toward, null where it does not apply.

    An English form counts toward each skill whose letter it contains: neither, one or both.
    """
    test_type = col("test_type")
    subtest = col("subtest")
    return [
        *(
            when(
                (test_type == ENGLISH_TEST) & contains_letter(col("form"), skill), skill
            )
            for skill in ENGLISH_SKILLS
        ),
        when((test_type == SUBJECT_TEST) & subtest.isin(*SUBJECTS), subtest),
    ]


def explode_scores_by_skill(tests: DataFrame) -> DataFrame:
    """Explode each scored test into one row per skill in ``tested_skills``, keeping duplicates."""
    skills = array(*tested_skills())
    return (
        filter_scored_tests(tests)
        .select("stdnt_id", explode(skills).alias("skill"), "test_date", "score")
        .filter(col("skill").isNotNull())
    )


def counted_tests(
    scores: DataFrame, designated_skills: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the distinct scores in each student's designated skill or basic-education subjects.

    ``scores`` is the output of ``explode_scores_by_skill``.
    """
    english = designated_skills.select(
        "stdnt_id", col("designation").alias("skill"), lit(ESOL).alias("strand")
    )
    subjects = (
        members.filter(col("program") == ABE)
        .select("stdnt_id", explode(lit(list(SUBJECTS))).alias("skill"))
        .withColumn("strand", col("skill"))
    )
    return (
        scores.distinct()
        .join(english.unionByName(subjects), ["stdnt_id", "skill"])
        .select("stdnt_id", "strand", "test_date", "score")
    )
