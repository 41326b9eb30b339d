"""Bound partition sizes so that larger tables use more tasks rather than more memory.

Spark coalesces small shuffle partitions but never exceeds the configured partition count. It also
sizes tasks by compressed bytes, and short codes and dates take roughly 20x that space in a sort or
hash table.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from milepost.session import HASH_JOIN_SETTINGS

ROWS_PER_TASK = 250_000
BYTES_PER_TASK = 8 * 2**20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Session -> (original settings, number of active sized_tasks contexts).
_open: dict[SparkSession, tuple[dict[str, str | None], int]] = {}
_conf_lock = Lock()


def estimate_shuffle_partitions(spark: SparkSession, rows: int = 0) -> int:
    """Return the shuffle partition count for ``rows`` rows, never below the session's setting."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), math.ceil(rows / ROWS_PER_TASK)
    )


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if the session has too few shuffle partitions for ``rows`` rows."""
    num_partitions = estimate_shuffle_partitions(df.sparkSession, rows)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > estimate_shuffle_partitions(df.sparkSession)
        else df
    )


@contextmanager
def sized_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for tables of up to ``rows`` rows.

    Existing settings for more or smaller partitions take precedence. Contexts may be nested or
    concurrent; the session's original settings are restored when the last one exits.
    """
    with _conf_lock:
        keys = (_SHUFFLE_PARTITIONS_KEY, *_PARTITION_SIZE_KEYS, *HASH_JOIN_SETTINGS)
        current = {key: spark.conf.get(key, None) for key in keys}
        num_partitions = estimate_shuffle_partitions(spark, rows)
        overrides = {
            _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
            **{
                key: str(min(_parse_bytes(current[key]), BYTES_PER_TASK))
                for key in _PARTITION_SIZE_KEYS
            },
            **{key: current[key] or value for key, value in HASH_JOIN_SETTINGS.items()},
        }
        _apply_settings(spark, overrides)
        original_settings, ref_count = _open.get(spark, (current, 0))
        _open[spark] = original_settings, ref_count + 1
    try:
        yield
    finally:
        with _conf_lock:
            original_settings, ref_count = _open.pop(spark)
            if ref_count > 1:
                _open[spark] = original_settings, ref_count - 1
            else:
                _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_bytes(size: str | None) -> int:
    if size is None:
        return BYTES_PER_TASK
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
