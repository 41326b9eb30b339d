"""Full-snapshot loads of a point file that is repeatedly delivered under the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.errors import InvalidRequestError
from milepost.operators import importing
from milepost.operators.importing import POINT_COLUMNS, REFUSED
from milepost.operators.ordering import with_row_number_and_lead
from milepost.plans.imports import read_validated_lines
from milepost.sources.database import load_table
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source
from milepost.sources.scratch import releases_scratch, materialize_to_parquet
from milepost.sources.tables import Table

CHANGED, UNCHANGED = "changed", "unchanged"

_CHANGE_COLUMNS = ["added", "withdrawn", "kept"]
_OUTPUT_COLUMNS = ["file_id", "delivery_no", "status", "target_rows", *_CHANGE_COLUMNS]
_REGISTER_SCHEMA = (
    "file_id bigint, delivery_no int, status string, target_rows bigint, added bigint,"
    " withdrawn bigint, kept bigint, received_at timestamp, compared_with bigint"
)
_ARRIVALS_SCHEMA = "file_id bigint, received_at timestamp, status string, target_rows bigint, shelf bigint"

# Maximum number of partitions for the deliveries ingested in one run.
_PARTITIONS_PER_RUN = 16


@releases_scratch
def award_file_resends(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    delimited: bool = False,
    target_url: str | None = None,
    target_table: str = "resent_points",
) -> DataFrame:
    """Load the latest delivery of the point file and return change counts for every delivery.

    Each file in ``import_lines`` is one delivery. With ``delimited``, the source is the file's fixed
    path, and a new delivery is detected whenever its contents differ from the previous one. The
    target is ``target_table`` under the output location, or in the database at ``target_url``. It is
    overwritten with the latest delivery, or emptied if that delivery is rejected for an invalid line.

    The ``deliveries`` registry counts the distinct points added, withdrawn and kept since the last
    accepted delivery. It is written last, so the next run completes an interrupted one, and a run
    with no new delivery writes nothing. Earlier deliveries are read only when they are needed for
    a comparison.
    """
    outputs = Outputs(spark, output)
    registry = outputs.table("deliveries")
    arrivals_table = outputs.table("arrivals")
    points = outputs.table("delivered_points")
    registry.create_if_missing(_REGISTER_SCHEMA)
    arrivals_table.create_if_missing(_ARRIVALS_SCHEMA)

    lines = read_validated_lines(
        spark, source, delimited, outputs.table("delivery_versions")
    )
    if delimited and lines.select("file_id").distinct().count() > 1:
        raise InvalidRequestError("deliveries are read from the path of one file")
    _ingest_new_deliveries(lines.drop("line_text", "file_path"), points, arrivals_table)
    registered = registry.read()
    arrivals = arrivals_table.read()
    if arrivals.count() == registered.count():
        return registered.select(*_OUTPUT_COLUMNS)

    deliveries = materialize_to_parquet(_number_deliveries(arrivals))
    latest = deliveries.orderBy(desc("delivery_no")).first()
    should_load = (col("file_id") == latest.file_id) & lit(latest.status != REFUSED)
    latest_points = (
        points.read([str(latest.shelf)]).filter(should_load).select(*POINT_COLUMNS)
    )
    if target_url:
        load_table(latest_points, target_url, target_table)
    else:
        outputs.table(target_table).replace(latest_points)
    return registry.replace(_with_change_counts(deliveries, registered, points)).select(
        *_OUTPUT_COLUMNS
    )


def _ingest_new_deliveries(
    lines: DataFrame, points: Table, arrivals_table: Table
) -> None:
    """Append the points of new deliveries, then record their partitions in ``arrivals_table``.

    Each write uses its own ``shelf`` partitions, so any orphaned by an interrupted run are not read.
    """
    if (
        new_lines := materialize_to_parquet(
            lines.join(arrivals_table.read(), "file_id", "left_anti")
        )
    ).isEmpty():
        return
    first_partition = points.head().version * _PARTITIONS_PER_RUN
    partition = (
        first_partition + pmod(xxhash64("file_id"), _PARTITIONS_PER_RUN)
    ).alias("shelf")
    new_points = importing.to_point_rows(new_lines).select(
        "file_id", *POINT_COLUMNS, partition
    )
    points.append(new_points, partition_by="shelf")
    arrivals_table.append(_summarize_deliveries(new_lines).select("*", partition))


def _summarize_deliveries(lines: DataFrame) -> DataFrame:
    is_rejected = bool_or(importing.is_invalid_line())
    valid_line_count = count_if(col("verdict") == importing.OK)
    return lines.groupBy("file_id").agg(
        F.min("received_at").alias("received_at"),
        when(is_rejected, REFUSED).otherwise(CHANGED).alias("status"),
        when(is_rejected, 0).otherwise(valid_line_count).alias("target_rows"),
    )


def _number_deliveries(summaries: DataFrame) -> DataFrame:
    """Add ``delivery_no``, and link consecutive accepted deliveries through ``compared_with``."""
    sort_key = struct("received_at", "file_id")
    arrivals = summaries.withColumns({"all": lit(0), "arrival": sort_key})
    accepted = with_row_number_and_lead(
        arrivals.filter(col("status") != REFUSED), ["all"], ["arrival"]
    )
    predecessors = accepted.select(
        "following.file_id", col("file_id").alias("compared_with")
    )
    return (
        with_row_number_and_lead(arrivals, ["all"], ["arrival"])
        .select(*summaries.columns, col("position").cast("int").alias("delivery_no"))
        .join(predecessors, "file_id", "left")
    )


def _with_change_counts(
    deliveries: DataFrame, registered: DataFrame, points: Table
) -> DataFrame:
    """Return the updated registry, computing change counts only for new pairs of deliveries."""
    pair = struct("file_id", "compared_with").alias("pair")
    is_accepted = col("status") != REFUSED
    existing_counts = registered.filter(is_accepted).select(pair, *_CHANGE_COLUMNS)
    files_to_compare = materialize_to_parquet(
        deliveries.filter(is_accepted)
        .select(pair)
        .join(existing_counts, "pair", "left_anti")
        .select(
            "pair",
            explode(array("pair.file_id", "pair.compared_with")).alias("file_id"),
        )
    )
    partitions = (
        deliveries.join(files_to_compare, "file_id", "left_semi")
        .select("shelf")
        .distinct()
        .collect()
    )
    is_newer = col("file_id") == col("pair.file_id")
    in_new = col("now")
    in_old = col("before")
    new_counts = (
        points.read({str(partition) for (partition,) in partitions})
        .select("file_id", *POINT_COLUMNS)
        .distinct()
        .join(files_to_compare, "file_id")
        .groupBy("pair", *POINT_COLUMNS)
        .agg(bool_or(is_newer).alias("now"), bool_or(~is_newer).alias("before"))
        .groupBy("pair")
        .agg(
            count_if(in_new & ~in_old),
            count_if(in_old & ~in_new),
            count_if(in_new & in_old),
        )
    )
    is_unchanged = col("added") + col("withdrawn") == 0
    status = (
        when(~is_accepted, REFUSED).when(is_unchanged, UNCHANGED).otherwise(CHANGED)
    )
    return (
        deliveries.withColumn("pair", pair)
        .join(existing_counts.union(new_counts), "pair", "left")
        .withColumns(
            {name: when(is_accepted, zeroifnull(name)) for name in _CHANGE_COLUMNS}
        )
        .withColumn("status", status)
        .select(registered.columns)
    )
