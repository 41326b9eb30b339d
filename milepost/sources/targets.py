"""Output targets that publish a set of tables atomically to a directory or a database."""

from collections.abc import Mapping
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from milepost.parallel import run_concurrently
from milepost.sources import database
from milepost.sources.database import TableLoad, PartitionSpec
from milepost.sources.tables import TableSet, check_unique


class FolderTarget:
    """Publishes Parquet tables to a directory in a single commit."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self._spark = spark
        self._tables = TableSet(spark, str(folder))

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been published yet."""
        paths = self._tables.paths()
        return self._spark.read.schema(schema).parquet(
            *([paths[table]] if table in paths else [])
        )

    def publish(self, loads: Mapping[str, TableLoad]) -> None:
        """Load all tables atomically. Raise ``DuplicateKeyError`` on a duplicate key."""

        def write_tables(folder: str) -> None:
            write_tasks = (
                partial(self._write, folder, *item) for item in loads.items()
            )
            run_concurrently(self._spark, *write_tasks)

        self._tables.publish(write_tables)

    def _write(self, folder: str, table: str, load: TableLoad) -> None:
        path = TableSet.path_in(folder, table)
        schema = load.rows.schema
        retained_df = self.read(table, schema).filter(f"({load.condition}) IS NOT TRUE")
        retained_df.union(load.rows).write.parquet(path)
        check_unique(
            self._spark.read.schema(schema).parquet(path), load.unique_by, table
        )


class DatabaseTarget:
    """Publishes to existing database tables over JDBC.

    Args:
        options: Spark JDBC options, such as ``user``.
        split: Range partitioning used when reading the tables back.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        split: PartitionSpec = PartitionSpec("stdnt_id"),
    ):
        self._spark = spark
        self._url = url
        self._options = dict(options or {})
        self._split = split

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table, selecting and casting its columns to match ``schema``."""
        jdbc_args = self._spark, self._url, table, self._options
        df = database.read_table(
            *jdbc_args, database.resolve_boundaries(*jdbc_args, self._split)
        )
        return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))

    def publish(self, loads: Mapping[str, TableLoad]) -> None:
        """Load all tables atomically. Raise ``DuplicateKeyError`` on a duplicate key."""
        database.load_tables(self._spark, self._url, loads, self._options)


Target = FolderTarget | DatabaseTarget


def open_target(spark: SparkSession, target: str | PathLike | Target) -> Target:
    """Create a target for a directory or ``jdbc:`` URL, or return the given target."""
    if isinstance(target, Target):
        return target
    if str(target).startswith("jdbc:"):
        return DatabaseTarget(spark, str(target))
    return FolderTarget(spark, target)
