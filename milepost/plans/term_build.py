"""End-to-end term pipeline that calculates and loads awards as part of the state build."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from milepost.errors import LoadRejectedError
from milepost.operators import importing
from milepost.plans import state_build
from milepost.plans.awards import publish_designations, publish_start_terms
from milepost.plans.calculation import STUDENT_TABLES, AwardCalculation
from milepost.plans.publishing import Publication
from milepost.plans.state_build import END_OF_TERM, TERM_MODE, BuildRequest
from milepost.rules import DEFAULT_POLICY, DEFAULT_RUN_TERM, AwardPolicy
from milepost.sources.outputs import Location, Outputs
from milepost.sources.point_files import LINE_END, read_exported_points
from milepost.sources.records import SourceReader, Source, open_source
from milepost.sources.scratch import releases_scratch
from milepost.sources.tables import Table
from milepost.sources.targets import Target, open_target

logger = logging.getLogger(__name__)

FirstBuildPhase = Callable[[SourceReader, Outputs, BuildRequest], object]
SecondBuildPhase = Callable[[SourceReader, Outputs, BuildRequest, DataFrame], object]

_TARGET_SCHEMA = StructType(
    [StructField(name, StringType()) for name in importing.POINT_COLUMNS]
)


@releases_scratch
def term_build_run(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    term: str = DEFAULT_RUN_TERM,
    run_kind: str = END_OF_TERM,
    mode: str = TERM_MODE,
    policy: AwardPolicy = DEFAULT_POLICY,
    first_half: FirstBuildPhase = state_build.first_half,
    second_half: SecondBuildPhase = state_build.second_half,
    raise_if_refused: bool = False,
    publish_to: Location | Target = None,
    target_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the full term pipeline and return the resulting ``recalculated_points`` table.

    Truncates the target, runs the first build phase, exports the awards to a point file, loads
    that file, and runs the second phase. ``start_terms`` and ``designations`` are also overwritten.
    If ``publish_to`` is set to a directory or ``jdbc:`` URL, the loaded points and those two tables
    are published there together, as in ``term_results_publish``.

    The ``term_build`` report records the last stage reached and its status. A failure skips the
    remaining stages; every stage overwrites its outputs, so rerun to recover. An award that exceeds
    the target's field widths rejects the load and leaves the table empty. A rejected load raises
    only if ``raise_if_refused`` is set; other failures always raise.
    """
    reader = open_source(spark, source)
    outputs = Outputs(spark, output)
    request = BuildRequest.of(reader, term, run_kind, mode)
    publication = publish_to and Publication(
        open_target(spark, publish_to), target_names
    )
    run = AwardCalculation(reader, [request.term], policy)
    target = outputs.table("recalculated_points")
    try:
        with _track_stage("empty_target", outputs, request):
            target.clear(_TARGET_SCHEMA)
        with _track_stage("first_half", outputs, request):
            first_half(reader, outputs, request)
        with _track_stage("calculate", outputs, request):
            export_path = _calculate_and_export(run, outputs)
        with _track_stage("import", outputs, request):
            points_df = _load(read_exported_points(spark, export_path), target)
        if publication:
            with _track_stage("publish", outputs, request):
                publication.publish(run, points_df)
        with _track_stage("second_half", outputs, request):
            second_half(reader, outputs, request, points_df)
    except LoadRejectedError:
        if raise_if_refused:
            raise
    return target.read()


def _calculate_and_export(run: AwardCalculation, outputs: Outputs) -> str:
    """Export the awards, publish start terms and designations, and return the export directory."""
    with run.records.sized_for(*STUDENT_TABLES):
        lines_df = importing.to_point_file_layout(run.awards)
        export_path, *_ = run.together(
            lambda: outputs.export("handover").replace(lines_df, LINE_END),
            lambda: publish_start_terms(run, outputs),
            lambda: publish_designations(run, outputs),
        )
    return export_path


def _load(exported_df: DataFrame, target: Table) -> DataFrame:
    """Load the points and return them with ``program``, which is not in the target schema."""
    validated_df = importing.validate_field_widths(exported_df).withColumn(
        "program", col("type_text")
    )
    points_df = importing.to_point_rows_strict(validated_df)
    target.replace(points_df.select(importing.POINT_COLUMNS))
    return points_df


@contextmanager
def _track_stage(name: str, outputs: Outputs, request: BuildRequest) -> Iterator[None]:
    report = outputs.report("term_build")
    try:
        yield
    except Exception as error:
        logger.error(
            "the run of term %s failed in stage %s: %s", request.term, name, error
        )
        report.write(**asdict(request), stage=name, status="failed", error=str(error))
        raise
    report.write(**asdict(request), stage=name, status="done")
