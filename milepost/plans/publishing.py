"""Atomic publishing of a term's results to the college's tables."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from milepost.errors import DuplicateKeyError, InvalidRequestError, LoadRejectedError
from milepost.operators import importing
from milepost.plans.calculation import AwardCalculation
from milepost.plans.imports import read_validated_lines
from milepost.rules import ABE, AHS, DEFAULT_POLICY, DEFAULT_RUN_TERM, ESOL, AwardPolicy
from milepost.sources.database import TableLoad
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source
from milepost.sources.schemas import INT, TEXT, columns
from milepost.sources.scratch import releases_scratch, materialize_to_parquet
from milepost.sources.targets import Target, open_target

logger = logging.getLogger(__name__)

START_TERMS = "start_terms"
DESIGNATIONS = "designations"
POINTS = "points"

# Schemas of the college's three tables. Columns missing from the results are written as null.
TARGET_SCHEMAS = {
    START_TERMS: columns(stdnt_id=TEXT, term=TEXT, type=TEXT),
    DESIGNATIONS: columns(stdnt_id=TEXT, designation=TEXT),
    POINTS: columns(
        isn_st_ocp_lcp_stdnt_a=INT,
        add_date=TEXT,
        add_time=TEXT,
        add_user_id=TEXT,
        add_pgm=TEXT,
        maint_date=TEXT,
        maint_time=TEXT,
        maint_user_id=TEXT,
        maint_pgm=TEXT,
        hold=INT,
        stdnt_id=TEXT,
        comp_point_ty=TEXT,
        cip_cd=TEXT,
        comp_point_id=TEXT,
        trm_yr=TEXT,
        trm_yr_rptd=TEXT,
        compl_dt=TEXT,
        apprentice_yn=TEXT,
        pgm_cd=TEXT,
    ),
}
_LISTING_FIELDS = [
    *columns(table_name=TEXT, term=TEXT, type=TEXT, designation=TEXT),
    *TARGET_SCHEMAS[POINTS],
]


@dataclass(frozen=True)
class Publication:
    """The target and overwrite scope for a term's results.

    Attributes:
        names: Target table name overrides for ``start_terms``, ``designations`` and ``points``.
        program: ESOL, ABE or AHS, to overwrite only that program's rows. The points table does not
            distinguish L9 and LE points from English points, so they are treated as ESOL.
    """

    target: Target
    names: Mapping[str, str] | None = None
    program: str | None = None

    def __post_init__(self) -> None:
        if unknown_tables := set(self.names or ()) - set(TARGET_SCHEMAS):
            raise InvalidRequestError(
                f"no published table is called {', '.join(sorted(unknown_tables))}"
            )
        if len(set(map(self._name, TARGET_SCHEMAS))) < len(TARGET_SCHEMAS):
            raise InvalidRequestError("the published tables need different names")
        if self.program not in (None, ESOL, ABE, AHS):
            raise InvalidRequestError(
                f"{self.program!r} is none of {ESOL}, {ABE} and {AHS}"
            )

    def publish(self, calculation: AwardCalculation, points: DataFrame) -> None:
        """Write the calculated start terms and designations, plus ``points``, in one commit."""
        point_type = importing.get_point_type(self.program)
        loads = {POINTS: self._load(POINTS, points, comp_point_ty=point_type)}
        if self.program != AHS:
            start_terms = calculation.start_terms.withColumnsRenamed(
                {"start_term": "term", "program": "type"}
            )
            key = "stdnt_id", "type"
            loads[START_TERMS] = self._load(
                START_TERMS, start_terms, *key, type=self.program
            )
        if self.program in (None, ESOL):
            loads[DESIGNATIONS] = self._load(
                DESIGNATIONS, calculation.designations, "stdnt_id"
            )
        self.target.publish({self._name(table): load for table, load in loads.items()})

    def read(self) -> DataFrame:
        """Union the three tables, tagging rows with ``table_name``. Missing columns are null."""
        tables = (
            self.target.read(self._name(table), schema).withColumn(
                "table_name", lit(table)
            )
            for table, schema in TARGET_SCHEMAS.items()
        )
        return reduce(
            DataFrame.union, (_conform_to_schema(df, _LISTING_FIELDS) for df in tables)
        )

    def _name(self, table: str) -> str:
        return (self.names or {}).get(table, table)

    def _load(
        self, table: str, rows: DataFrame, *key: str, **program_filters: str | None
    ) -> TableLoad:
        scope = (
            {column: [value] for column, value in program_filters.items()}
            if self.program
            else {}
        )
        load = TableLoad(_conform_to_schema(rows, TARGET_SCHEMAS[table]), scope)
        return TableLoad(load.rows.filter(load.condition), scope, key)


@releases_scratch
def term_results_publish(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    term: str = DEFAULT_RUN_TERM,
    target: Location | Target = None,
    target_names: Mapping[str, str] | None = None,
    program: str | None = None,
    point_file: Location = None,
    policy: AwardPolicy = DEFAULT_POLICY,
    raise_if_refused: bool = False,
) -> DataFrame:
    """Atomically publish the term's start terms, designations and points, then read them back.

    ``target`` is a ``jdbc:`` URL or a directory, and defaults to ``<output>/published``. Its three
    tables are fully overwritten unless ``program`` limits the overwrite to that program's rows.
    Points come from the delimited ``point_file`` if given, otherwise from the term's awards.

    The publication is rejected if a point exceeds a target column's width, a line is invalid or a
    key is duplicated. All three tables are then left unchanged, and their existing rows are returned
    unless ``raise_if_refused`` is set. The ``publication`` report records each run's outcome.
    """
    outputs = Outputs(spark, output)
    destination = open_target(spark, target or outputs.path("published"))
    publication = Publication(destination, target_names, program)
    calculation = AwardCalculation.of_term(spark, source, term, policy)
    report = outputs.report("publication")
    try:
        if point_file:
            validated = read_validated_lines(spark, point_file, delimited=True).drop(
                "line_text"
            )
        else:
            validated = importing.validate_field_widths(
                importing.to_point_file_layout(calculation.awards)
            )
        publication.publish(
            calculation,
            importing.to_point_rows_strict(materialize_to_parquet(validated)),
        )
    except Exception as error:
        logger.error("the results of term %s were not published: %s", term, error)
        report.write(term=term, status="failed", error=str(error))
        if raise_if_refused or not isinstance(
            error, LoadRejectedError | DuplicateKeyError
        ):
            raise
    else:
        report.write(term=term, status="published")
    return publication.read()


def _conform_to_schema(rows: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    missing_columns = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in rows.columns
    }
    return rows.withColumns(missing_columns).select(*(field.name for field in schema))
