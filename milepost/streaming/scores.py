"""Streaming jobs for test scores. They use event time (the test date), not arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from milepost.operators import scores
from milepost.operators.held_points import POINT
from milepost.operators.scores import SCORED_TEST_TYPES, STUDENT_SKILL_KEY
from milepost.plans.calculation import AwardCalculation
from milepost.plans.upkeep import build_level_award_inputs
from milepost.rules import DEFAULT_POLICY, DEFAULT_RUN_TERM, AwardPolicy
from milepost.sources import staging
from milepost.sources.outputs import Location
from milepost.sources.records import Source
from milepost.sources.scratch import releases_scratch
from milepost.sources.tables import KeyedTable
from milepost.streaming.feeds import DEFAULT_BATCH_MB, DEFAULT_BATCHES, Feed


@releases_scratch
def stream_latest_scores(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Upsert the latest score and band, first test date and best score per student and skill."""
    feed = Feed(spark, source, output, "stream_latest_scores", batches, batch_mb)
    summary_df = (
        scores.get_usable_scores(staging.tests(feed.read("subtests")))
        .groupBy(*STUDENT_SKILL_KEY)
        .agg(
            F.max(struct("test_date", "score")).alias("latest"),
            F.min("test_date").alias("first_date"),
            F.max("score").alias("best_score"),
        )
    )
    latest_df = scores.with_band(summary_df.select("*", "latest.*")).select(
        *STUDENT_SKILL_KEY, "test_date", "score", "band", "first_date", "best_score"
    )
    return feed.upsert(latest_df, "latest_scores", *STUDENT_SKILL_KEY)


@releases_scratch
def stream_level_awards(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
    run_term: str = DEFAULT_RUN_TERM,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update the term's English and basic-education awards as scores arrive.

    Each student's aggregated scores are in Spark's state store. A batch recalculates its students
    from that state, and upserts or deletes each point they could earn. Points can therefore be
    added, redated or revoked without scanning earlier scores or awards.

    Inputs that do not depend on scores are computed once per run. If the other tables or the policy
    have changed those inputs since the output was created, the state is stale and the run fails.
    """
    feed = Feed(
        spark, source, output, f"stream_level_awards/{run_term}", batches, batch_mb
    )
    award_inputs = build_level_award_inputs(
        AwardCalculation.of_enrolled(spark, feed.records, run_term, policy)
    )
    feed.pin(basis=award_inputs.checksum())
    awards_table = feed.outputs.keyed_table("awards", *POINT)
    awards_table.create_if_missing(
        "stdnt_id string, program string, cip_cd string, lcp string, completion_date date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = award_inputs.verdicts(feed.land(batch_df))
        awards_table.merge(
            decisions_df.withColumn(KeyedTable.DELETED, isnull("completion_date")),
            batch_id,
        )

    tests_df = staging.tests(feed.read("subtests"), SCORED_TEST_TYPES)
    feed.each_batch(award_inputs.evidence(tests_df), process_batch, awards_table)
    return awards_table.read()
