"""Partitioned JDBC reads and transactional multi-table loads."""

import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from decimal import Decimal
from itertools import pairwise
from typing import Any, Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from milepost.errors import InvalidRequestError, StorageError
from milepost.sources.scratch import scratch_scope, materialize_to_parquet
from milepost.sources.tables import check_unique

_DEFAULT_NUM_PARTITIONS = 32
_JDBC_WRITE_OPTIONS = {"batchsize": "10000", "numPartitions": "16"}
_PART, _ATTEMPT = "load_part", "load_attempt"
# COUNT returns a 32-bit integer in some databases, so it could overflow.
_DECIMAL_COUNT_SQL = "SUM(CAST(1 AS DECIMAL(19)))"
# Values whose literals are interpreted the same way in every SQL dialect.
_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _:.-]{1,64}")


@dataclass(frozen=True)
class PartitionSpec:
    """Range partitioning for reading a table, on a column of any orderable type.

    ``cuts`` holds the partition boundaries in the database's sort order. If it is ``None``, the
    database is queried for boundaries that give about ``parts`` equal partitions, which requires
    it to sort the table. The outer ranges are unbounded and the first includes nulls, so every
    row is in exactly one partition. A snapshot records the largest partition's row count in
    ``largest_part`` when the boundaries are first used, to detect when they become stale.
    """

    column: str
    parts: int = _DEFAULT_NUM_PARTITIONS
    cuts: Sequence[int | str] | None = None
    largest_part: int | None = None

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse ``COLUMN``, ``COLUMN:PARTS``, or ``COLUMN:PARTS:LOW:HIGH`` for numeric ranges."""
        match = re.fullmatch(r"(\w+)(?::([1-9]\d*)(?::(-?\d+):(-?\d+))?)?", text)
        if not match:
            raise InvalidRequestError(f"{text!r} is not COLUMN[:PARTS[:LOW:HIGH]]")
        num_partitions = int(match[2] or _DEFAULT_NUM_PARTITIONS)
        if match[3] is None:
            return cls(match[1], num_partitions)
        low, high = int(match[3]), int(match[4])
        boundaries = {
            low + (high - low) * i // num_partitions for i in range(1, num_partitions)
        }
        return cls(match[1], num_partitions, sorted(boundaries))


def normalize_boundaries(values: Iterable[object]) -> list[int | str]:
    """Convert values to ints or strings in order, dropping nulls, duplicates and unsafe literals."""
    non_null = (value for value in values if value is not None)
    bounds = (
        int(value) if isinstance(value, int | Decimal) else str(value)
        for value in non_null
    )
    return list(
        dict.fromkeys(
            bound for bound in bounds if _SAFE_LITERAL_PATTERN.fullmatch(str(bound))
        )
    )


def resolve_boundaries(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    split: PartitionSpec,
) -> PartitionSpec:
    """Return the spec, querying the database for quantile boundaries if none are set."""
    if split.cuts is not None:
        return split
    column = split.column
    ntile_query = f"SELECT {column}, NTILE({split.parts}) OVER (ORDER BY {column}) AS tile FROM {table}"
    bounds_query = f"(SELECT tile, MIN({column}) AS cut FROM ({ntile_query}) tiles GROUP BY tile) cuts"
    boundary_rows = sorted(read_table(spark, url, bounds_query, options).collect())[1:]
    return replace(
        split, cuts=normalize_boundaries(bound for _, bound in boundary_rows)
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    split: PartitionSpec | None = None,
) -> DataFrame:
    """Read a table, view or subquery over JDBC, using one task and connection per partition."""
    predicates = (
        _build_range_predicates(split.column, split.cuts)
        if split and split.cuts
        else None
    )
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(options))


def _build_range_predicates(column: str, cuts: Sequence[object]) -> list[str]:
    bounds = [literal(bound) for bound in cuts]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *(f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)),
        f"{column} >= {bounds[-1]}",
    ]


def literal(value: object) -> str:
    """Format an integer or string as a standard SQL literal."""
    return (
        str(value)
        if isinstance(value, int)
        else "'" + str(value).replace("'", "''") + "'"
    )


def count_rows(
    spark: SparkSession, url: str, table: str, options: Mapping[str, str]
) -> int:
    """Return the table's row count, pushing the aggregation down to the database."""
    count_query = f"(SELECT {_DECIMAL_COUNT_SQL} AS n FROM {table}) counted"
    return int(read_table(spark, url, count_query, options).first()[0] or 0)


@dataclass(frozen=True)
class TableLoad:
    """The rows to load into a table, and which existing rows they replace.

    Attributes:
        replacing: Maps columns to the values that identify rows to delete. An empty mapping
            deletes all rows, and ``None`` deletes none.
        unique_by: Key columns that must be unique together across the new rows.
    """

    rows: DataFrame
    replacing: Mapping[str, Collection[str]] | None = field(default_factory=dict)
    unique_by: Sequence[str] = ()

    @property
    def condition(self) -> str:
        """The SQL predicate that matches the existing rows to delete."""
        if self.replacing is None or not all(self.replacing.values()):
            return "1 = 0"
        predicates = (
            f"{column} IN ({', '.join(map(literal, values))})"
            for column, values in self.replacing.items()
        )
        return " AND ".join(predicates) or "1 = 1"


def load_table(
    df: DataFrame,
    url: str,
    table: str,
    append: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite or append to a single existing table using ``load_tables``."""
    load_tables(
        df.sparkSession, url, {table: TableLoad(df, None if append else {})}, options
    )


def load_tables(
    spark: SparkSession,
    url: str,
    loads: Mapping[str, TableLoad],
    options: Mapping[str, str] | None = None,
) -> None:
    """Load existing tables atomically, raising ``DuplicateKeyError`` on a duplicate key.

    Executors write to one staging table per target, unique to this call, over ``numPartitions``
    connections. A single transaction then copies all rows into the targets, so they keep their
    keys and constraints and are never seen partially loaded. The staging tables are dropped
    whether the load succeeds or fails.

    A task may be retried after inserting some or all of its rows, and a zombie task may still
    insert them later. Each staged row is therefore tagged with its partition ID and task attempt
    ID, and only one complete attempt per partition is copied.
    """
    jdbc_options, statements = dict(options or {}), []
    num_partitions = int((_JDBC_WRITE_OPTIONS | jdbc_options)["numPartitions"])
    with scratch_scope(spark), ExitStack() as cleanup:
        partitioned = {
            table: _assign_partitions(load.rows, num_partitions)
            for table, load in loads.items()
        }
        for table, load in loads.items():
            check_unique(partitioned[table], load.unique_by, table)
        for table, load in loads.items():
            staging, tagged_df = f"{table}_{uuid.uuid4().hex[:8]}", _with_attempt_id(
                partitioned[table], num_partitions
            )
            tagged_df.limit(0).write.jdbc(url, staging, "errorifexists", jdbc_options)
            cleanup.callback(
                _execute_in_transaction,
                spark,
                url,
                jdbc_options,
                [f"DROP TABLE {staging}"],
            )
            tagged_df.write.jdbc(
                url, staging, "append", _JDBC_WRITE_OPTIONS | jdbc_options
            )
            staged_query = _build_complete_attempts_query(
                partitioned[table], url, staging, jdbc_options
            )
            statements.append(f"DELETE FROM {table} WHERE {load.condition}")
            statements.append(
                f"INSERT INTO {table} ({', '.join(load.rows.columns)}) {staged_query}"
            )
        _execute_in_transaction(spark, url, jdbc_options, statements)


def _assign_partitions(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Assign evenly distributed partition IDs, materialized so that retries see the same rows."""
    partition_id = pmod(xxhash64(monotonically_increasing_id()), num_partitions).cast(
        "int"
    )
    return materialize_to_parquet(rows.withColumn(_PART, partition_id))


def _with_attempt_id(partitioned_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition to one task per partition ID and tag each row with its task attempt ID."""

    # Nested so that it is pickled by value and executors don't need the library installed.
    def append_attempt_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        attempt_id = TaskContext.get().taskAttemptId()
        for batch in batches:
            yield batch.append_column(_ATTEMPT, pa.repeat(attempt_id, len(batch)))

    schema = StructType([*partitioned_df.schema, StructField(_ATTEMPT, LongType())])
    return partitioned_df.repartitionById(num_partitions, _PART).mapInArrow(
        append_attempt_id, schema
    )


def _build_complete_attempts_query(
    partitioned_df: DataFrame, url: str, staging: str, options: Mapping[str, str]
) -> str:
    """Build a query that selects the staged rows of one complete task attempt per partition."""
    spark = partitioned_df.sparkSession
    # Spark created the staging table with quoted identifiers, which some databases don't case-fold.
    quote_identifier = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        url
    ).quoteIdentifier
    *columns, partition_col, attempt_col = map(
        quote_identifier, [*partitioned_df.columns, _ATTEMPT]
    )
    group_cols = f"{partition_col}, {attempt_col}"
    count_query = f"(SELECT {group_cols}, {_DECIMAL_COUNT_SQL} AS n FROM {staging} GROUP BY {group_cols}) attempts"
    expected_counts = dict(partitioned_df.groupBy(_PART).count().collect())
    staged_counts = (
        map(int, row) for row in read_table(spark, url, count_query, options).collect()
    )
    complete_attempts = {
        part_id: attempt_id
        for part_id, attempt_id, count in staged_counts
        if count == expected_counts[part_id]
    }
    if missing := expected_counts.keys() - complete_attempts.keys():
        raise StorageError(
            f"no attempt staged all rows of parts {sorted(missing)} in {staging}"
        )
    predicate = " OR ".join(
        f"({partition_col} = {part_id} AND {attempt_col} = {attempt_id})"
        for part_id, attempt_id in complete_attempts.items()
    )
    return f"SELECT {', '.join(columns)} FROM {staging} WHERE {predicate or '1 = 0'}"


def _execute_in_transaction(
    spark: SparkSession, url: str, options: Mapping[str, str], statements: Sequence[str]
) -> None:
    connection = _connect(spark, url, options)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def _connect(spark: SparkSession, url: str, options: Mapping[str, str]) -> Any:
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, properties)
