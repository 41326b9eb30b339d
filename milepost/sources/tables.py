"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory under ``data/`` and becomes visible only once a numbered commit
file under ``commits/`` references it. Readers never see a partial write, and an interrupted job
can be rerun without cleanup. Committed data is never deleted: directories that the latest commit
does not reference can be expired by the storage retention policy. Each table supports a single
writer at a time.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from milepost.errors import DuplicateKeyError, StorageError
from milepost.sizing import spread
from milepost.sources.files import FileSystem
from milepost.sources.reports import Journal
from milepost.sources.scratch import draft_folder


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _get_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def check_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise ``DuplicateKeyError`` if any rows share a key. An empty ``key`` skips the check."""
    if key and (
        duplicate := df.groupBy(*key).count().filter("count > 1").drop("count").first()
    ):
        raise DuplicateKeyError(
            f"{table} was offered {duplicate.asDict()} more than once"
        )


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its data directories, schema and last committed batch ID."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    last_batch: int = -1


class VersionedFolder:
    """An output directory versioned by a commit log, independent of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = Journal(spark, f"{self.path}/commits")

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit with version 0 before the first write."""
        version = self._commits.last_number()
        return Commit(**self._commits.read(version)) if version else Commit()

    def exists(self) -> bool:
        return self.head().version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self.head().last_batch

    def current_folders(self) -> list[str]:
        """Return the full paths of the data directories in the latest commit."""
        return [f"{self.path}/{folder}" for folder in self.head().folders]

    def publish(self, write_fn: Callable[[str], object]) -> str:
        """Write a new directory with ``write_fn``, commit it and return its path."""
        head = self.head()
        with draft_folder(self.spark, f"{self.path}/{self._stem(head)}") as output_path:
            write_fn(output_path)
        self._commit(
            head, self._contents(output_path.removeprefix(f"{self.path}/"), head)
        )
        return output_path

    def _contents(self, folder: str, head: Commit) -> list[str]:
        return [folder]

    def _stem(self, head: Commit) -> str:
        return f"data/{head.version + 1:010d}-"

    def _commit(
        self,
        head: Commit,
        folders: list[str],
        schema: StructType | None = None,
        batch_id: int | None = None,
    ) -> None:
        last_batch = head.last_batch if batch_id is None else batch_id
        commit = Commit(
            head.version + 1, folders, schema and schema.jsonValue(), last_batch
        )
        self._commits.add(commit.version, asdict(commit))


class TableSet(VersionedFolder):
    """A set of Parquet tables committed together atomically.

    Each published directory holds new versions of some tables. Unchanged tables are not rewritten.
    """

    _SUFFIX = ".parquet"

    @classmethod
    def path_in(cls, folder: str, table: str) -> str:
        """Return a table's path within a directory being published."""
        return f"{folder}/{table}{cls._SUFFIX}"

    def paths(self) -> dict[str, str]:
        """Return each table's path as of the latest commit, or an empty dict if there is none."""
        table_folders = self._homes(self.head().folders)
        return {
            table: self.path_in(f"{self.path}/{folder}", table)
            for table, folder in table_folders.items()
        }

    def _contents(self, folder: str, head: Commit) -> list[str]:
        active_folders = set(self._homes([folder, *head.folders]).values())
        return [
            folder,
            *(existing for existing in head.folders if existing in active_folders),
        ]

    def _homes(self, folders_newest_first: list[str]) -> dict[str, str]:
        fs = FileSystem(self.spark, self.path)
        return {
            name.removesuffix(self._SUFFIX): folder
            for folder in reversed(folders_newest_first)
            for name in fs.names(f"{self.path}/{folder}", f"*{self._SUFFIX}")
        }


class Table(VersionedFolder):
    """A Parquet table that supports full overwrite, partition overwrite and append."""

    def read(
        self, partitions: Collection[str] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the current version, optionally limited to the given partitions.

        Later writes do not affect the returned DataFrame. Excluding the partition column with
        ``without`` reads the table in a single scan, regardless of how many writes produced it.
        """
        head = self.head()
        if head.schema is None:
            raise StorageError(f"no table has been written at {self.path}")
        folders = [
            f
            for f in head.folders
            if partitions is None or _get_partition_value(f) in partitions
        ]
        columns = [
            column
            for column in StructType.fromJson(head.schema)
            if column.name != without
        ]
        return self._scan(folders, StructType(columns))

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            self.clear(_parse_schema(schema))

    def clear(self, schema: StructType | None = None) -> None:
        """Truncate the table. This is a no-op if it was never written and no schema is given."""
        head = self.head()
        if schema or head.schema:
            self._commit(head, [], schema or StructType.fromJson(head.schema))

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        unique_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table and return its new contents. Duplicate keys abort the commit."""
        head = self.head()
        folders = self._write(head, df, partition_by, unique_by)
        self._commit(head, folders, df.schema)
        return self._scan(folders, df.schema)

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values: Collection[str],
        unique_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the given partitions and return their new contents.

        Any given partition with no rows in ``df`` is cleared.
        """
        head = self.head()
        new_folders = self._write(
            head, df.filter(col(column).isin(*values)), column, unique_by
        )
        replaced_suffixes = tuple(f"/{column}={value}" for value in values)
        retained_folders = [
            f for f in head.folders if not f.endswith(replaced_suffixes)
        ]
        self._commit(head, retained_folders + new_folders, df.schema)
        return self._scan(new_folders, df.schema)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        rows_per_file: int = 0,
        partition_by: str | None = None,
    ) -> None:
        """Append the rows, skipping the write if ``batch_id`` has already been committed."""
        head = self.head()
        if batch_id is None or batch_id > head.last_batch:
            new_folders = self._write(
                head, df, partition_by, rows_per_file=rows_per_file
            )
            self._commit(head, head.folders + new_folders, df.schema, batch_id)

    def _write(
        self,
        head: Commit,
        df: DataFrame,
        partition_by: str | None = None,
        unique_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> list[str]:
        folder = self._stem(head) + uuid.uuid4().hex[:12]
        output_path = f"{self.path}/{folder}"
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
                output_path
            )
            partitions = FileSystem(self.spark, output_path).names(output_path, "*=*")
            folders = [f"{folder}/{name}" for name in partitions]
        else:
            options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
            df.write.options(**options).parquet(output_path)
            folders = [folder]
        if unique_by:
            check_unique(self._scan(folders, df.schema), unique_by, self.path)
        return folders

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        # Partition discovery uses a single base path, so each partitioned write needs its own scan.
        paths_by_base = defaultdict(list)
        for folder in folders:
            parent, _, name = folder.rpartition("/")
            has_partition_column = (
                "=" in name and unquote(name.partition("=")[0]) in schema.names
            )
            base_path = f"{self.path}/{parent}" if has_partition_column else None
            paths_by_base[base_path].append(f"{self.path}/{folder}")
        scans = []
        for base_path, paths in (paths_by_base or {None: []}).items():
            reader = self.spark.read.schema(schema)
            scans.append(
                (reader.option("basePath", base_path) if base_path else reader).parquet(
                    *paths
                )
            )
        return reduce(DataFrame.unionByName, scans).select(*schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Merges append only the changed rows, and reads return the latest row for each key. Key lookups
    scan the full table unless ``partition`` is set to an integer expression over the key columns
    with bounded cardinality, which enables partition pruning. A partition is compacted once it
    accumulates more than ``max_changes`` merges, which bounds the number of rows stored per key.
    """

    DELETED = "_deleted"
    _VERSION = "_version"
    _PARTITION = "key_partition"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: Column | None = None,
        max_changes: int = 32,
    ):
        self.key = list(key)
        self._changes = Table(spark, path)
        self._partition = partition
        self._max_changes = max_changes

    def exists(self) -> bool:
        return self._changes.exists()

    def has_batch(self, batch_id: int) -> bool:
        return self._changes.has_batch(batch_id)

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so it can be read before the first merge."""
        changes_schema = StructType(list(_parse_schema(schema))).add(
            self.DELETED, "boolean"
        )
        self._changes.create_if_missing(changes_schema.add(self._VERSION, "integer"))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the distinct key values in ``matching``."""
        partitions = None
        if matching is not None and self._partition is not None:
            partitions_df = matching.select(self._partition).distinct()
            partitions = {str(value) for (value,) in partitions_df.collect()}
        # Exclude the partition column to get a single scan. Otherwise Spark repeats the join for
        # each scan and may run all of those joins in one task.
        changes_df = self._changes.read(partitions, without=self._PARTITION)
        if matching is None:
            changes_df = spread(changes_df, changes_df.count(), *self.key)
        else:
            changes_df = changes_df.join(
                matching, matching.columns, "left_semi"
            ).select(changes_df.columns)
        return self._current(changes_df).drop(self._VERSION, self.DELETED)

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one row per key, and delete keys whose ``DELETED`` flag is true.

        The changes are ignored if ``batch_id`` has already been committed.
        """
        head = self._changes.head()
        if self.DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(self.DELETED, lit(False))
        changes_df = changes_df.withColumn(self._VERSION, lit(head.version + 1))
        if self._partition is None:
            self._changes.append(changes_df, batch_id)
        else:
            partitioned_df = changes_df.withColumn(self._PARTITION, self._partition)
            self._changes.append(partitioned_df, batch_id, partition_by=self._PARTITION)
        self._fold()

    def _fold(self) -> None:
        merge_counts = Counter(map(_get_partition_value, self._changes.head().folders))
        if to_compact := [
            name for name, count in merge_counts.items() if count > self._max_changes
        ]:
            compacted_df = self._current(self._changes.read(to_compact))
            if self._partition is None:
                self._changes.replace(compacted_df)
            else:
                self._changes.replace_partitions(
                    compacted_df, self._PARTITION, to_compact
                )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(desc(self._VERSION))
        ranked_df = changes_df.withColumn("_age", row_number().over(version_window))
        return ranked_df.filter((col("_age") == 1) & ~col(self.DELETED)).drop("_age")


class AggregateTable(KeyedTable):
    """A keyed table that aggregates merged rows per key, so writers avoid a read-modify-write.

    ``totals`` maps each non-key column to its aggregate function, such as ``F.sum`` or ``F.max``.
    Keys are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        totals: Mapping[str, Callable[[str], Column]],
    ):
        super().__init__(spark, path, key)
        self._totals = {**totals, self._VERSION: F.max}

    def _current(self, changes_df: DataFrame) -> DataFrame:
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in self._totals.items())
        return changes_df.groupBy(*self.key).agg(
            *agg_exprs, lit(False).alias(self.DELETED)
        )


class CsvExport(VersionedFolder):
    """A versioned CSV export for downstream systems. Each part file includes a header row."""

    def replace(self, df: DataFrame, line_separator: str = "\n") -> str:
        """Publish the DataFrame as the current export and return its output directory."""
        writer = df.write.options(
            header=True,
            lineSep=line_separator,
            escape='"',
            emptyValue="",
            dateFormat="yyyy-MM-dd",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return self.publish(writer.csv)
