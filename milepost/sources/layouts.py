"""Storage layouts for source tables that reduce shuffling and scanning in the award jobs.

Enrolments and state reports are queried by term, so they are partitioned by term. The class log
and test scores are queried by student, so they are bucketed by their aggregation and join key
and need no further shuffle. Source keys are space-padded, so each of these tables gains trimmed
key columns; its original columns are unchanged.

Each bucket is read by a single task. To avoid skew, the rows of students with a *hot key* are
stored separately and distributed evenly. Those rows are shuffled like any unbucketed source.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl, pmod, rtrim, when, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from milepost.functions.text import fully_matches
from milepost.sources.files import FileSystem

STUDENT_KEY = "student_key"
SECTION_KEY = "section_key"
TERM_KEY = "term_key"
# Catch-all partition for malformed term values, which bounds the number of partitions.
OTHER_TERMS = "other"

# Maps each table to its term column and the regex that valid values match.
TERM_COLUMNS = {
    "class_enrollments": ("eff_trm", "(19|20)[0-9]{2}[123]"),
    "reported_classes": ("de1028", "[123][0-9]{2}"),
    "reported_points": ("de1028", "[123][0-9]{2}"),
}
# Maps each table to its bucket keys and their source columns.
BUCKET_COLUMNS = {
    "class_log": {STUDENT_KEY: "stdnt_id", SECTION_KEY: "ref_num"},
    "subtests": {STUDENT_KEY: "student_id"},
}

_BUCKETED = "students=bucketed"
_CROWDED = "students=crowded"
# A key is hot if its row count exceeds both half the average bucket size and this minimum.
_MIN_HOT_KEY_ROWS = 100
_SLOTS_PER_BUCKET = 16


@dataclass(frozen=True)
class TableShard:
    """A table's rows for a subset of students. Each student belongs to exactly one shard.

    Attributes:
        crowded: IDs of the hot-key students that this shard contains or, if ``buckets`` is set,
            excludes.
    """

    rows: DataFrame
    crowded: Sequence[str] = ()
    buckets: int = 0

    def own(self, df: DataFrame) -> DataFrame:
        """Filter another DataFrame to the students in this shard."""
        if not self.crowded:
            return df
        is_hot = nvl("stdnt_id", lit("")).isin(*self.crowded)
        return df.filter(~is_hot if self.buckets else is_hot)

    def beside(self, df: DataFrame) -> DataFrame:
        """Apply ``own`` and co-partition with bucketed test scores, so a union needs no shuffle."""
        shard_df = self.own(df)
        return (
            shard_df.repartition(self.buckets, "stdnt_id") if self.buckets else shard_df
        )


def write_with_layout(
    table: str, df: DataFrame, path: str, num_buckets: int
) -> list[str]:
    """Write a source table in its layout, if it has one, and return the hot-key student IDs."""
    if table in BUCKET_COLUMNS:
        return _write_buckets(table, df, path, num_buckets)
    if table in TERM_COLUMNS:
        column, pattern = TERM_COLUMNS[table]
        term = when(fully_matches(rtrim(column), pattern), rtrim(column)).otherwise(
            OTHER_TERMS
        )
        rebalanced_df = df.withColumn(TERM_KEY, term).hint("rebalance", TERM_KEY)
        rebalanced_df.write.partitionBy(TERM_KEY).parquet(path)
    else:
        df.write.parquet(path)
    return []


def read_shards(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    num_buckets: int,
    hot_student_ids: Sequence[str],
) -> list[TableShard]:
    """Read the shards written by ``write_with_layout``, using ``schema`` plus the key columns."""
    keys = [TERM_KEY] if table in TERM_COLUMNS else list(BUCKET_COLUMNS.get(table, ()))
    keyed_schema = StructType(
        [*schema, *(StructField(key, StringType()) for key in keys)]
    )
    if table not in BUCKET_COLUMNS:
        return [TableShard(spark.read.schema(keyed_schema).parquet(path))]
    location = _get_bucket_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(f"""
            CREATE TABLE {name} ({keyed_schema.toDDL()}) USING parquet
            CLUSTERED BY ({", ".join(keys)}) INTO {num_buckets} BUCKETS
            LOCATION '{location}'
        """)
        shards = [TableShard(spark.table(name), hot_student_ids, num_buckets)]
    if hot_student_ids:
        shards.append(
            TableShard(
                spark.read.schema(keyed_schema).parquet(f"{path}/{_CROWDED}"),
                hot_student_ids,
            )
        )
    return shards


def _write_buckets(table: str, df: DataFrame, path: str, num_buckets: int) -> list[str]:
    keys = BUCKET_COLUMNS[table]
    keyed_df = df.withColumns({key: rtrim(column) for key, column in keys.items()})
    hash_slot = pmod(xxhash64(*keys), lit(num_buckets * _SLOTS_PER_BUCKET))
    slot_counts = dict(keyed_df.groupBy(hash_slot).count().collect())
    student_id = nvl(STUDENT_KEY, lit(""))
    avg_bucket_rows = sum(slot_counts.values()) / num_buckets
    # Fewer than 2 * num_buckets keys can exceed this threshold.
    threshold = max(avg_bucket_rows / 2, _MIN_HOT_KEY_ROWS)
    # A key can't have more rows than its hash slot, so only keys in hot slots need exact counts.
    hot_slots = [slot_id for slot_id, count in slot_counts.items() if count > threshold]
    hot_keys_df = (
        keyed_df.filter(hash_slot.isin(*hot_slots))
        .groupBy(*keys)
        .count()
        .filter(col("count") > threshold)
    )
    hot_row_counts = dict(hot_keys_df.groupBy(student_id).sum("count").collect())
    is_hot = student_id.isin(*hot_row_counts)

    spark = df.sparkSession
    bucketed_df = keyed_df.filter(~is_hot).repartition(num_buckets, *keys)
    with _temporary_table_name(spark) as name:
        writer = bucketed_df.write.bucketBy(num_buckets, *keys)
        writer.saveAsTable(name, "parquet", path=_get_bucket_path(spark, path))
    if hot_row_counts:
        num_files = math.ceil(sum(hot_row_counts.values()) / avg_bucket_rows)
        keyed_df.filter(is_hot).repartition(num_files).write.parquet(
            f"{path}/{_CROWDED}"
        )
    return sorted(hot_row_counts)


def _get_bucket_path(spark: SparkSession, path: str) -> str:
    # The catalog would resolve a relative path against the warehouse directory.
    return FileSystem(spark, path).qualified(f"{path}/{_BUCKETED}")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The tables are external, so dropping one
    deletes no files, and existing DataFrames remain usable.
    """
    name = f"milepost_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
