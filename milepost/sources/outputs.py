"""The output directory for a job's tables, exports and reports."""

import logging
import uuid
from os import PathLike

from pyspark.sql import Column, SparkSession

from milepost.sources.reports import Report
from milepost.sources.scratch import new_scratch_path, is_local
from milepost.sources.tables import (
    CsvExport,
    KeyedTable,
    Table,
    TableSet,
    VersionedFolder,
)

logger = logging.getLogger(__name__)

Location = str | PathLike | None


def _generate_output_location(spark: SparkSession) -> str:
    if is_local(spark):
        return new_scratch_path(spark)
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/milepost/{uuid.uuid4().hex}"


class Outputs:
    """Named outputs under a common base location.

    On a cluster, the location defaults to a new directory in the warehouse, which unlike scratch
    space does not expire. Only local sessions, meant for experimentation, default to scratch space.
    """

    def __init__(self, spark: SparkSession, location: Location = None):
        self.spark = spark
        self.location = (
            _generate_output_location(spark)
            if location is None
            else str(location).rstrip("/")
        )
        if location is None:
            logger.info("no output location was given; writing to %s", self.location)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def folder(self, name: str) -> VersionedFolder:
        """Return a versioned directory for arbitrary files, such as a saved model."""
        return VersionedFolder(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.spark, self.path(name))

    def table_set(self, name: str) -> TableSet:
        """Return a set of tables that are committed together."""
        return TableSet(self.spark, self.path(name))

    def keyed_table(
        self, name: str, *key_columns: str, partition: Column | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts on the given key columns."""
        return KeyedTable(self.spark, self.path(name), key_columns, partition)

    def export(self, name: str) -> CsvExport:
        """Return a CSV export."""
        return CsvExport(self.spark, self.path(name))

    def report(self, name: str) -> Report:
        """Return the report that holds a job's per-run metrics."""
        return Report(self.spark, self.path(f"reports/{name}"))
