"""Helpers for reading, keying and selecting documents, and materializing intermediate results."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, isnull, struct, xxhash64

from milepost.sources.scratch import new_scratch_path

Store = Callable[..., DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_KEYS = 250_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with operators' columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def row_key() -> Column:
    """Build a non-null join key that distinguishes texts sharing an id and sorts null ids last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key``, with its original columns nested in a ``row`` struct."""
    return docs.select(row_key(), struct("*").alias("row"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width keys and broadcast it if it fits in tens of MB.

    This avoids shuffling the text side of the join. Larger tables fall back to a shuffle join.
    """
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def store_step(
    frame: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files.

    Later steps read the written table, so executors only need disk for one step's shuffles at once.
    """
    spark = frame.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store_step`` that writes to a temporary directory, which is deleted on exit."""
    folder = new_scratch_path(spark)
    try:
        yield partial(store_step, folder=folder)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
