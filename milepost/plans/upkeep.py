"""Maintain stored awards: upsert the cumulative ledger and correct for late-arriving tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    col,
    collect_set,
    count_if,
    isnull,
    least,
    lit,
    nvl,
    size,
    sort_array,
    struct,
)

from milepost.functions.dates import utc_midnight
from milepost.operators import gains
from milepost.operators.held_points import POINT, filter_valid_claims
from milepost.operators.key_filters import BloomKeyFilter
from milepost.operators.refresh import WITHDRAWN, LevelAwardInputs, diff_awards
from milepost.plans.calculation import AwardCalculation
from milepost.rules import CIP_CODES, DEFAULT_POLICY, DEFAULT_RUN_TERM, AwardPolicy
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source
from milepost.sources.scratch import (
    materialize,
    releases_scratch,
    materialize_to_parquet,
)
from milepost.sources.tables import KeyedTable


@releases_scratch
def award_ledger_merge(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert the term's awards into ``award_ledger`` by student, CIP and point, and return it.

    A new ledger is seeded with the points claimed before the run term. Each row tracks its terms,
    so merging a term is idempotent, even after other terms have been merged. Inserted, updated and
    unchanged row counts are written to the ``ledger_merge`` report.
    """
    run = AwardCalculation.of_enrolled(spark, source, run_term, policy)
    outputs = Outputs(spark, output)
    awards_df = run.awards.groupBy(*POINT).agg(
        F.min("completion_date").alias("award_date")
    )
    ledger = outputs.keyed_table("award_ledger", *POINT)
    if not ledger.exists():
        claims_df = filter_valid_claims(run.records.reported_points(CIP_CODES.values()))
        ledger.merge(
            claims_df.filter(col("term") < run_term)
            .groupBy(*POINT)
            .agg(sort_array(collect_set("term")).alias("term_list"))
            .withColumn("completion_date", lit(None).cast("date"))
        )

    existing_df = ledger.read()
    term_array = lit([run_term])
    merged_values = struct(
        sort_array(array_union(nvl("term_list", term_array), term_array)).alias(
            "term_list"
        ),
        least("completion_date", "award_date").alias("completion_date"),
    )
    changes_df = materialize(
        awards_df.join(existing_df, POINT, "left")
        .withColumn("merged", merged_values)
        .filter(col("merged") != struct("term_list", "completion_date"))
        .select(*POINT, "merged.*", isnull("term_list").alias("is_new"))
    )
    inserted, updated = changes_df.agg(
        count_if("is_new"), count_if(~col("is_new"))
    ).first()
    ledger.merge(changes_df.drop("is_new"))
    outputs.report("ledger_merge").write(
        run_term=run_term,
        inserted=inserted,
        updated=updated,
        unchanged=existing_df.count() - updated,
    )
    return ledger.read().select(
        *POINT,
        array_min("term_list").alias("first_term"),
        array_max("term_list").alias("last_term"),
        size("term_list").cast("long").alias("terms"),
        "completion_date",
    )


def late_test_award_refresh(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Update ``level_awards/<run term>`` for late-arriving tests and return the changes.

    A test is late if entered at or after midnight UTC on the next term's first day. A missing
    table is first initialized from the on-time tests. Only students with a late test are
    recalculated, and the resulting table matches a full recalculation.
    """
    run = AwardCalculation.of_enrolled(spark, source, run_term, policy)
    cutoff = utc_midnight(run.records.calendar[run_term].next_begin_date)
    flagged_df = run.tests.withColumn("late", col("entered_at") >= cutoff).drop(
        "entered_at"
    )
    inputs, tests = run.together(
        lambda: build_level_award_inputs(run),
        lambda: _get_student_tests(run.students, flagged_df),
    )
    is_late = col("late")
    awards_table = Outputs(spark, output).keyed_table(
        f"level_awards/{run_term}", *POINT
    )
    if not awards_table.exists():
        awards_table.merge(inputs.awards(tests.filter(~is_late)))
    students = materialize_to_parquet(
        tests.filter(is_late).select("stdnt_id").distinct()
    )
    student_tests_df = tests.join(students, "stdnt_id", "left_semi")
    return refresh_student_awards(
        awards_table, inputs, students, student_tests_df
    ).drop("program")


def build_level_award_inputs(run: AwardCalculation) -> LevelAwardInputs:
    """Materialize the stages that do not depend on tests, so they are computed only once."""
    input_dfs = run.together(
        lambda: materialize_to_parquet(gains.deduplicate_ranges(run.windows)),
        lambda: materialize_to_parquet(run.search_dates),
        lambda: materialize_to_parquet(run.held_level_points),
    )
    return LevelAwardInputs(*input_dfs, run.policy.policy_term)


def refresh_student_awards(
    awards_table: KeyedTable,
    basis: LevelAwardInputs,
    students: DataFrame,
    tests: DataFrame,
    batch_id: int | None = None,
) -> DataFrame:
    """Recalculate the students' awards from all their tests, then merge and return the changes."""
    recalculated_df = basis.of_students(students).awards(materialize(tests))
    changes_df = materialize(
        diff_awards(awards_table.read(matching=students), recalculated_df)
    )
    updates_df = changes_df.withColumnRenamed("new_date", "completion_date").select(
        *recalculated_df.columns, (col("change") == WITHDRAWN).alias(KeyedTable.DELETED)
    )
    awards_table.merge(updates_df, batch_id)
    return changes_df


def _get_student_tests(students: BloomKeyFilter, tests: DataFrame) -> DataFrame:
    # Deduplicate before any join: duplicates compress so well that Spark would not detect the skew.
    return materialize(students.narrow(tests).distinct())
