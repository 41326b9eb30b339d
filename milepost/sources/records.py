"""Readers for the college's source tables in a Parquet directory, a snapshot or a database."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial, reduce
from os import PathLike
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from milepost.errors import InvalidRequestError, SchemaMismatchError
from milepost.functions.text import rtrim_string_columns
from milepost.parallel import locked_cached_property, run_concurrently
from milepost.session import SKEW_SETTINGS, set_defaults
from milepost.sizing import sized_tasks
from milepost.sources import database, staging
from milepost.sources.calendar import Calendar
from milepost.sources.database import PartitionSpec
from milepost.sources.files import FileSystem
from milepost.sources.layouts import (
    SECTION_KEY,
    STUDENT_KEY,
    TERM_KEY,
    TableShard,
    read_shards,
)
from milepost.sources.manifests import Manifest
from milepost.sources.schemas import SCHEMAS, resolve_schema
from milepost.sources.staging import FilterValues
from milepost.sources.tables import TableSet

# Range partitioning column for each large table, used for JDBC reads and checksums.
DEFAULT_PARTITION_SPECS = {
    "class_enrollments": PartitionSpec("ref_num"),
    "class_log": PartitionSpec("log_id"),
    "subtests": PartitionSpec("tst_dt"),
    "reported_classes": PartitionSpec("de1021"),
    "reported_points": PartitionSpec("de1021"),
    "import_lines": PartitionSpec("line_no"),
    "student_profiles": PartitionSpec("profile_id"),
    "financial_aid": PartitionSpec("aid_id"),
    "acceleration_credits": PartitionSpec("credit_id"),
    "certifications": PartitionSpec("exam_id"),
}


class SourceReader(ABC):
    """Base class for reading source tables with their declared schemas, either raw or staged.

    Args:
        names: Physical table names in the source, where they differ from the logical names.
        splits: Per-table range partitioning that overrides ``DEFAULT_PARTITION_SPECS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        names: Mapping[str, str] | None = None,
        splits: Mapping[str, PartitionSpec] | None = None,
    ):
        if unknown_tables := {*(names or ()), *(splits or ())} - set(SCHEMAS):
            raise InvalidRequestError(
                f"no source table is called {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._names = dict(names or {})
        self._splits = {**DEFAULT_PARTITION_SPECS, **(splits or {})}
        self._opened: dict[str, list[TableShard]] = {}
        self._sizes: dict[str, int] = {}
        self._opening = {table: Lock() for table in SCHEMAS}

    @abstractmethod
    def stored(self, table: str) -> DataFrame:
        """Read the table with the source's native columns and types."""

    def count(self, table: str) -> int:
        """Return the row count of the source table."""
        return self.stored(table).count()

    def split(self, table: str) -> PartitionSpec | None:
        """Return the table's range partition spec, or None for an unpartitioned lookup table."""
        return self._splits.get(table)

    def _open(self, table: str) -> list[TableShard]:
        """Read the table's shards, cast to the schema returned by ``resolve_schema``."""
        source_df = self.stored(table)
        schema = resolve_schema(table, source_df.schema)
        cast_columns = (
            col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema
        )
        return [TableShard(source_df.select(*cast_columns))]

    def shares(self, table: str) -> list[TableShard]:
        """Return the table's shards, including any key columns added by its storage layout."""
        with self._opening[table]:
            if table not in self._opened:
                self._opened[table] = self._open(table)
        return self._opened[table]

    def per_share(
        self, table: str, transform: Callable[[TableShard], DataFrame]
    ) -> DataFrame:
        """Apply a transform to each shard and union the results.

        The transform must process each student independently. Applying it per shard lets Spark
        take advantage of any bucketing.
        """
        return reduce(DataFrame.unionByName, map(transform, self.shares(table)))

    def _keyed(self, table: str) -> DataFrame:
        return self.per_share(table, lambda shard: shard.rows)

    def whole(self, table: str) -> DataFrame:
        """Return the ``raw`` columns followed by any extra columns in the source."""
        return self._keyed(table).drop(STUDENT_KEY, SECTION_KEY, TERM_KEY)

    def raw(self, table: str) -> DataFrame:
        """Return the rows as stored. Raise ``SchemaMismatchError`` on an incompatible schema."""
        return self._keyed(table).select(SCHEMAS[table].names)

    def check(self, *tables: str) -> None:
        """Open the tables concurrently to fail fast on a schema mismatch."""
        unopened = (table for table in tables if table not in self._opened)
        run_concurrently(
            self.spark, *(partial(self.shares, table) for table in unopened)
        )

    def sized_for(self, *tables: str) -> AbstractContextManager[None]:
        """Return a ``sized_tasks`` context for the largest given table. Row counts are cached."""
        uncounted = [table for table in tables if table not in self._sizes]
        counts = run_concurrently(
            self.spark, *(partial(self.count, table) for table in uncounted)
        )
        self._sizes.update(zip(uncounted, counts))
        return sized_tasks(self.spark, max(self._sizes[table] for table in tables))

    def lookup(self, table: str) -> DataFrame:
        """Return a lookup table with its string columns right-trimmed."""
        return rtrim_string_columns(self.raw(table))

    @locked_cached_property
    def calendar(self) -> Calendar:
        """The term calendar built from ``term_xwalk``."""
        return Calendar(self.lookup("term_xwalk"))

    def classes(
        self, terms: FilterValues = None, active_only: bool = False
    ) -> DataFrame:
        """Return class enrollments, optionally filtered by term or active status."""
        return staging.classes(self._keyed("class_enrollments"), terms, active_only)

    def log(self, actions: FilterValues = None) -> DataFrame:
        """Return the registration log, optionally filtered by action."""
        return staging.log(self._keyed("class_log"), actions)

    def tests(self, test_types: FilterValues = None) -> DataFrame:
        """Return test scores, optionally filtered by test type."""
        return staging.tests(self._keyed("subtests"), test_types)

    def reported_classes(
        self, categories: FilterValues = None, terms: FilterValues = None
    ) -> DataFrame:
        """Return reported classes joined to the calendar, dropping unknown state term codes."""
        raw_df = self._keyed("reported_classes")
        return self._dated(
            staging.reported_classes(raw_df, categories, self._codes(terms))
        )

    def reported_points(
        self, cip_codes: FilterValues = None, terms: FilterValues = None
    ) -> DataFrame:
        """Return reported points joined to the calendar, dropping unknown state term codes."""
        raw_df = self._keyed("reported_points")
        return self._dated(
            staging.reported_points(raw_df, cip_codes, self._codes(terms))
        )

    def _codes(self, terms: FilterValues) -> FilterValues:
        return terms and [self.calendar[term].state_term for term in terms]

    def _dated(self, reported_df: DataFrame) -> DataFrame:
        fields = (
            "term",
            "term_no",
            "state_year",
            "reporting_year",
            "next_term",
            "carries_to",
        )
        return reported_df.join(
            self.calendar.lookup("state_term", *fields), "state_term"
        )


class FolderReader(SourceReader):
    """Reads tables stored at ``<folder>/<table>.parquet``, each a single file or a directory.

    A table may be partitioned by its own columns, e.g. ``eff_trm=20171``. Partition pruning then
    limits a job to the terms it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Mapping[str, str] | None = None,
        splits: Mapping[str, PartitionSpec] | None = None,
    ):
        super().__init__(spark, names, splits)
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{self._names.get(table, table)}.parquet"

    def stored(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet(self.path(table))

    def _open(self, table: str) -> list[TableShard]:
        schema = resolve_schema(table, self._schema(table))
        return [TableShard(self.spark.read.schema(schema).parquet(self.path(table)))]

    def _schema(self, table: str) -> StructType:
        """Return the source schema.

        Partition columns use their declared types because directory names are untyped.
        """
        fs = FileSystem(self.spark, self.folder)
        path = self.path(table)
        if not fs.exists(path):
            raise SchemaMismatchError(f"{table} is missing from {self.folder}")
        partition_cols = {name.lower() for name in fs.partition_columns(path)}
        partition_fields = {
            f.name: f for f in SCHEMAS[table] if f.name in partition_cols
        }
        inferred_schema = self.spark.read.parquet(path).schema
        return StructType(
            [partition_fields.get(f.name.lower(), f) for f in inferred_schema]
        )


class SnapshotReader(SourceReader):
    """Reads the tables of one snapshot version, using the layout in each table's manifest."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        manifests: Mapping[str, Manifest] | None = None,
    ):
        super().__init__(spark)
        self._paths = paths
        self._manifests = dict(manifests or {})

    def manifest(self, table: str) -> Manifest:
        if table not in self._paths:
            raise SchemaMismatchError(f"{table} is missing from the snapshot")
        if table not in self._manifests:
            self._manifests[table] = Manifest.read(self.spark, self._paths[table])
        return self._manifests[table]

    def stored(self, table: str) -> DataFrame:
        schema = self.manifest(table).schema
        shard_dfs = (shard.rows for shard in self._read(table, schema))
        return reduce(DataFrame.union, shard_dfs).select(
            *(f"`{name}`" for name in schema.names)
        )

    def _open(self, table: str) -> list[TableShard]:
        return self._read(table, resolve_schema(table, self.manifest(table).schema))

    def _read(self, table: str, schema: StructType) -> list[TableShard]:
        manifest = self.manifest(table)
        path = self._paths[table]
        if not manifest.buckets:
            return [TableShard(self.spark.read.schema(schema).parquet(path))]
        return read_shards(
            self.spark, table, path, schema, manifest.buckets, manifest.crowded
        )


class JdbcReader(SourceReader):
    """Reads database tables or views over JDBC, with one connection per key range.

    Args:
        options: Spark JDBC options applied to every table, such as ``user``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        names: Mapping[str, str] | None = None,
        splits: Mapping[str, PartitionSpec] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, names, splits)
        self._url = url
        self._options = {"fetchsize": "10000", **(options or {})}

    def reuse_cuts(self, snapshot_path: str | PathLike) -> None:
        """Reuse partition boundaries from a snapshot of this database to avoid a sort per table.

        Boundaries are not reused if others were provided or requested, or if the table has
        outgrown them.
        """
        paths = TableSet(self.spark, str(snapshot_path)).paths()
        for table in paths.keys() & self._splits.keys():
            manifest = Manifest.read(self.spark, paths[table])
            requested_spec = self._splits[table]
            self._splits[table] = (
                manifest.reusable_split(requested_spec) or requested_spec
            )

    def split(self, table: str) -> PartitionSpec | None:
        if table in self._splits:
            self._splits[table] = database.resolve_boundaries(
                *self._place(table), self._splits[table]
            )
        return super().split(table)

    def stored(self, table: str) -> DataFrame:
        return database.read_table(*self._place(table), self.split(table))

    def count(self, table: str) -> int:
        return database.count_rows(*self._place(table))

    def _place(self, table: str) -> tuple[SparkSession, str, str, Mapping[str, str]]:
        return self.spark, self._url, self._names.get(table, table), self._options


class InMemoryReader(SourceReader):
    """Reads tables from caller-provided DataFrames, such as catalog tables."""

    def __init__(self, spark: SparkSession, dataframes: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = dataframes

    def stored(self, table: str) -> DataFrame:
        return self._frames[table]


Source = str | PathLike | SourceReader


def open_source(
    spark: SparkSession,
    source: Source,
    names: Mapping[str, str] | None = None,
    splits: Mapping[str, PartitionSpec] | None = None,
    cuts_from: str | PathLike | None = None,
) -> SourceReader:
    """Create a reader for a directory, snapshot or ``jdbc:`` URL, or return the given reader.

    ``names`` maps logical table names to physical ones, and ``splits`` sets their range
    partitioning. A JDBC source reuses partition boundaries from the ``cuts_from`` snapshot, if
    there is one. Also enables skew join handling unless the session is configured otherwise.
    """
    set_defaults(spark, SKEW_SETTINGS)
    if isinstance(source, SourceReader):
        reader = source
    elif str(source).startswith("jdbc:"):
        reader = JdbcReader(spark, str(source), names, splits)
    elif paths := TableSet(spark, str(source)).paths():
        reader = SnapshotReader(spark, paths)
    else:
        reader = FolderReader(spark, str(source), names, splits)
    if cuts_from and isinstance(reader, JdbcReader):
        reader.reuse_cuts(cuts_from)
    return reader
