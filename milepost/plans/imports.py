"""Import jobs for manually maintained point files. Each file is loaded in full or rejected.

The jobs read the source's ``import_lines`` table. With ``delimited``, the source is instead a
directory of raw files: code page 1252, CRLF line endings, a header and four text fields. Files
with other line endings are rejected.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, rtrim, when, xxhash64, zeroifnull

from milepost.errors import InvalidRequestError
from milepost.operators import importing
from milepost.operators.file_framing import detect_file_framing
from milepost.operators.held_points import filter_valid_claims
from milepost.operators.importing import (
    FIELD_NAMES,
    POINT_COLUMNS,
    REFUSED,
    SENT_POINT_KEY,
)
from milepost.rules import CIP_CODES
from milepost.sources.outputs import Location, Outputs
from milepost.sources.point_files import (
    assign_file_versions,
    list_files,
    read_point_files,
    read_binary_lines,
)
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import materialize, releases_scratch
from milepost.sources.tables import KeyedTable, Table

logger = logging.getLogger(__name__)

PENDING, APPLIED = "pending", "applied"


def read_validated_lines(
    spark: SparkSession, origin: Source, delimited: bool, history: Table | None = None
) -> DataFrame:
    """Read the lines from ``origin``, adding each line's validation result and parsed fields.

    If ``history`` is given, each version of a delimited file gets its own file ID.
    """
    if not delimited:
        return importing.validate_lines(open_source(spark, origin).raw("import_lines"))
    lines = read_point_files(spark, origin)
    return importing.validate_lines(
        assign_file_versions(lines, history) if history else lines
    )


def point_file_framing(spark: SparkSession, source: str) -> DataFrame:
    """Report the encoding, line endings and suggested fix for each point file in a directory.

    Files marked ``refused`` fail the import on framing alone. The report also flags two cases that
    the import accepts: UTF-8 files, whose accented characters are decoded incorrectly, and files
    that end mid-line, whose last term value may be truncated.
    """
    return detect_file_framing(
        list_files(spark, source), read_binary_lines(spark, source)
    )


def import_line_check(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    delimited: bool = False,
) -> DataFrame:
    """Parse every data line and say why it would fail. Replaces ``quarantine/import_lines``."""
    validated = materialize(
        read_validated_lines(spark, source, delimited).filter(col("line_no") != 1)
    )
    Outputs(spark, output).table("quarantine/import_lines").replace(
        importing.get_invalid_lines(validated)
    )
    return validated.select("file_id", "line_no", "verdict", *FIELD_NAMES)


@releases_scratch
def award_file_import(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    delimited: bool = False,
) -> DataFrame:
    """Overwrite ``imported_points`` with the rows of every file that has no invalid lines.

    Rejected files are listed in ``refused_files``, each with its first invalid line.
    """
    outputs = Outputs(spark, output)
    validated = materialize(
        read_validated_lines(spark, source, delimited).drop("line_text")
    )
    statuses = importing.aggregate_file_statuses(importing.to_line_counts(validated))
    rejected_files = outputs.table("refused_files").replace(
        statuses.filter(col("status") == REFUSED)
    )
    points = importing.to_point_rows(
        validated.join(rejected_files, "file_id", "left_anti")
    )
    return outputs.table("imported_points").replace(
        points.select("file_id", "line_no", *POINT_COLUMNS)
    )


def refused_file_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Count the valid points in each rejected file that were not otherwise reported to the state.

    One invalid line rejects a whole file, so this shows which files to fix first. A point counts as
    lost unless a loadable file or a state claim matches on student, point type, code and term.
    Matching uses point type rather than CIP code because files only distinguish high school, basic
    education and everything else. Blank and "none" codes are ignored.
    """
    reader = open_source(spark, source)
    validated = materialize(
        read_validated_lines(spark, reader, delimited=False).drop("line_text")
    )
    statuses = importing.aggregate_file_statuses(importing.to_line_counts(validated))
    rejected_files = materialize(statuses.filter(col("status") == REFUSED))

    join_keys = ["stdnt_id", "comp_point_ty", "lcp", "trm_yr_rptd"]
    points = filter_valid_claims(
        importing.to_point_rows(validated).withColumn("lcp", rtrim("comp_point_id"))
    )
    submitted = materialize(points.select("file_id", *join_keys).distinct())
    claims = filter_valid_claims(reader.reported_points(CIP_CODES.values())).select(
        "stdnt_id", importing.point_type_from_cip(col("cip_cd")), "lcp", "term"
    )
    reported = (
        submitted.join(rejected_files, "file_id", "left_anti")
        .select(*join_keys)
        .union(claims)
        .distinct()
    )
    unreported = submitted.join(rejected_files, "file_id", "left_semi").join(
        reported, join_keys, "left_anti"
    )
    return rejected_files.join(
        unreported.groupBy("file_id").count(), "file_id", "left"
    ).select(
        "file_id",
        "first_bad_line",
        "bad_lines",
        zeroifnull("count").alias("lost_points"),
    )


@releases_scratch
def award_file_upsert(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    delimited: bool = False,
    batches: int = 2,
) -> DataFrame:
    """Upsert points from new files into ``sent_points``, keeping the latest row per point.

    ``file_register`` tracks each file as refused, pending or applied. Restarts are idempotent: a
    file's batch is assigned at registration and the table records its last applied batch, so no
    file is applied twice. A delimited file counts as new when its contents differ from the latest
    version recorded for its path in ``file_versions``.
    """
    if batches < 1:
        raise InvalidRequestError("files are applied in at least one batch")
    outputs = Outputs(spark, output)
    registry = outputs.keyed_table("file_register", "file_id")
    points_table = outputs.keyed_table("sent_points", *SENT_POINT_KEY)
    lines = read_validated_lines(
        spark, source, delimited, outputs.table("file_versions")
    )
    validated = materialize(lines.drop("line_text"))
    points = importing.to_point_rows(validated).withColumn("times_sent", lit(1))
    points_table.create_if_missing(importing.get_latest_points(points).schema)

    _register_new_files(registry, validated, batches)
    pending_files = materialize(registry.read().filter(col("status") == PENDING))
    for (batch_no,) in sorted(pending_files.select("batch_no").distinct().collect()):
        updates = points.join(
            pending_files.filter(col("batch_no") == batch_no), "file_id", "left_semi"
        )
        existing = points_table.read(
            matching=updates.select(*SENT_POINT_KEY).distinct()
        )
        merged = importing.get_latest_points(
            updates.select(existing.columns).unionByName(existing)
        )
        points_table.merge(merged, batch_no)
        logger.info("applied batch %d of point files", batch_no)
    registry.merge(pending_files.withColumn("status", lit(APPLIED)))

    return points_table.read().select(
        *SENT_POINT_KEY,
        "comp_point_ty",
        "pgm_cd",
        "trm_yr_rptd",
        "file_id",
        "line_no",
        "times_sent"
    )


def _register_new_files(
    registry: KeyedTable, validated: DataFrame, batches: int
) -> None:
    files = importing.aggregate_file_statuses(importing.to_line_counts(validated))
    first_batch = 0
    if registry.exists():
        registered_files = registry.read()
        files = files.join(registered_files, "file_id", "left_anti")
        first_batch = registered_files.agg(F.max("batch_no") + 1).first()[0] or 0
    is_rejected = col("status") == REFUSED
    batch_no = pmod(xxhash64("file_id"), lit(batches)) + first_batch
    status = when(is_rejected, REFUSED).otherwise(PENDING)
    registry.merge(
        files.withColumns({"batch_no": when(~is_rejected, batch_no), "status": status})
    )
