"""Incrementally recalculate level awards for students whose tests have changed."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    inline,
    least,
    struct,
    when,
)

from milepost.functions.scores import representative_score
from milepost.operators import gains, skills
from milepost.operators.held_points import POINT
from milepost.operators.joins import salted_join
from milepost.rules import ENGLISH_TEST

WITHDRAWN = "withdrawn"

_AWARD_KEY = ["stdnt_id", "program", "cip_cd", "lcp"]


@dataclass(frozen=True)
class LevelAwardInputs:
    """All inputs to a term's English and basic-education awards, except the tests."""

    ranges: DataFrame
    search_dates: DataFrame
    held: DataFrame
    policy_term: str

    def of_students(self, students: DataFrame) -> Self:
        """Filter the inputs to the given students. Awards are independent across students."""
        dfs = (self.ranges, self.search_dates, self.held)
        filtered = (df.join(students, "stdnt_id", "left_semi") for df in dfs)
        return type(self)(*filtered, self.policy_term)

    def checksum(self) -> str:
        """Return a checksum of the inputs that does not depend on row order."""
        dfs = (self.ranges, self.search_dates, self.held)
        hashes = (
            df.selectExpr("cast(xxhash64(*) AS decimal(38)) AS hash") for df in dfs
        )
        (total,) = reduce(DataFrame.unionByName, hashes).agg(F.sum("hash")).first()
        return f"{self.policy_term}:{total or 0}"

    def awards(self, tests: DataFrame) -> DataFrame:
        """Compute awards, and the skill designations they depend on, from only the given tests."""
        entry_tests = skills.entry_tests(self.search_dates, tests)
        return self._awards(entry_tests, skills.explode_scores_by_skill(tests))

    def evidence(self, tests: DataFrame) -> DataFrame:
        """Aggregate the test data needed for awards into one row per tested student in the term.

        Each row has the two entry tests and ``marks``, the distinct representative scores per skill
        and day within the student's ranges. Row size is bounded by the calendar, regardless of the
        number of tests. This is a plain aggregation, so ``tests`` may be a streaming DataFrame.
        """
        day = col("test_date")
        is_entry = (col("test_type") == ENGLISH_TEST) & (day <= col("search_date"))

        def collect_scores(skill: Column) -> Column:
            daily_score = struct(
                skill.alias("skill"), day, col("stand_in").alias("score")
            )
            is_eligible = skill.isNotNull() & day.between(
                col("first_day"), col("last_day")
            )
            return collect_set(when(is_eligible, daily_score))

        return (
            salted_join(
                skills.filter_scored_tests(tests), self._horizons(), ["stdnt_id"]
            )
            .withColumn("stand_in", representative_score("score"))
            .groupBy("stdnt_id")
            .agg(
                *skills.latest_test_per_skill_aggs(is_entry),
                concat(*map(collect_scores, skills.tested_skills())).alias("marks"),
            )
        )

    def verdicts(self, evidence: DataFrame) -> DataFrame:
        """Return every potential point for these students, with a null date if it is unearned."""
        student_inputs = self.of_students(evidence.select("stdnt_id"))
        entry_tests = evidence.drop("marks").filter(
            coalesce("reading", "listening").isNotNull()
        )
        earned = student_inputs._awards(
            entry_tests.join(self.search_dates, "stdnt_id"),
            evidence.select("stdnt_id", inline("marks")),
        )
        potential = gains.potential_points(student_inputs.ranges).select(_AWARD_KEY)
        points = earned.unionByName(potential, allowMissingColumns=True).groupBy(
            _AWARD_KEY
        )
        return points.agg(F.min("completion_date").alias("completion_date"))

    def _horizons(self) -> DataFrame:
        """Return each student's search date, if any, and the date bounds of all their ranges."""
        bounds = self.ranges.groupBy("stdnt_id").agg(
            F.min(least("pre_from", "post_from")).alias("first_day"),
            F.max(greatest("reg_date", "post_to")).alias("last_day"),
        )
        return bounds.join(
            self.search_dates.select("stdnt_id", "search_date"), "stdnt_id", "left"
        )

    def _awards(self, entry_tests: DataFrame, scores: DataFrame) -> DataFrame:
        ranges = gains.with_skill(
            self.ranges, skills.designations(entry_tests, self.policy_term)
        )
        range_metrics = gains.with_range_metrics(
            ranges, gains.aggregate_daily_scores(scores)
        )
        return gains.level_awards(range_metrics, self.held).select(
            *_AWARD_KEY, "completion_date"
        )


def diff_awards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the points that were added, withdrawn or redated, with their old and new dates."""
    old_date = col("old_date")
    new_date = col("new_date")
    change_type = (
        when(old_date.isNull(), "added")
        .when(new_date.isNull(), WITHDRAWN)
        .when(old_date != new_date, "redated")
    )
    return (
        old.withColumnRenamed("completion_date", "old_date")
        .join(
            new.withColumnRenamed("completion_date", "new_date"),
            [*POINT, "program"],
            "full",
        )
        .select(*POINT, "program", change_type.alias("change"), "old_date", "new_date")
        .filter(col("change").isNotNull())
    )
