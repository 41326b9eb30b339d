"""Streaming jobs for posted grades and incoming point files."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import completions, importing
from milepost.rules import DEFAULT_POLICY, AwardPolicy
from milepost.sources import staging
from milepost.sources.outputs import Location
from milepost.sources.records import Source
from milepost.sources.scratch import releases_scratch, materialize_to_parquet
from milepost.streaming.feeds import (
    DEFAULT_BATCH_MB,
    DEFAULT_BATCHES,
    Feed,
    deduplicate_stream,
)


@releases_scratch
def stream_direct_awards(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
    policy: AwardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Award each direct point once, in the term of its class, as passing grades are posted."""
    feed = Feed(spark, source, output, "stream_direct_awards", batches, batch_mb)
    records = feed.records
    classes_df = staging.classes(feed.read("class_enrollments"), records.calendar.terms)
    points_df = completions.direct_points(
        completions.passed_classes(classes_df, records.lookup("code_values")),
        records.lookup("point_catalog"),
        policy.direct_programs,
    )
    reported_df = materialize_to_parquet(
        completions.first_reported_terms(records.reported_points())
    )
    awards_df = completions.exclude_previously_reported(
        deduplicate_stream(points_df), reported_df
    )
    return feed.append(awards_df.withColumnRenamed("run_term", "term"), "awards")


@releases_scratch
def stream_award_file_ingest(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Validate point-file lines as they arrive, and track which files can be loaded.

    Valid lines are appended to ``staged_points`` and invalid ones to ``quarantine``. A file's lines
    may span batches, so a late invalid line causes a previously accepted file to be rejected.
    """
    feed = Feed(spark, source, output, "stream_award_file_ingest", batches, batch_mb)
    status_table = feed.outputs.keyed_table("file_register", "file_id")
    status_table.create_if_missing(
        "file_id bigint, status string, data_lines bigint, bad_lines bigint,"
        " first_bad_line bigint, first_verdict string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = feed.land(batch_df)
        feed.outputs.table("staged_points").append(
            importing.to_point_rows(validated_df), batch_id
        )
        feed.outputs.table("quarantine").append(
            importing.get_invalid_lines(validated_df), batch_id
        )
        existing_df = status_table.read(
            matching=validated_df.select("file_id").distinct()
        )
        line_counts_df = importing.to_line_counts(validated_df).unionByName(
            existing_df.drop("status")
        )
        status_table.merge(importing.aggregate_file_statuses(line_counts_df), batch_id)

    feed.each_batch(
        importing.validate_lines(feed.read("import_lines")), process_batch, status_table
    )
    return status_table.read()
