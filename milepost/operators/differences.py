"""Row-level diffs between two versions of a table, and the students they affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from milepost.operators.key_filters import BloomKeyFilter

CHANGE, COPIES = "row_change", "row_copies"
ADDED, REMOVED = "added", "removed"


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the multiset diff: each distinct added or removed row and its number of copies.

    Rows are compared on all columns as stored, using null-safe equality, so an update appears as a
    removal and an addition. A column missing from one side is treated as null. Counts are partially
    aggregated before a single shuffle on all columns, so neither duplicates nor a hot student key
    cause skew.
    """
    combined = new_df.withColumn(COPIES, lit(1)).unionByName(
        old_df.withColumn(COPIES, lit(-1)), allowMissingColumns=True
    )
    columns = [f"`{name}`" for name in combined.columns if name != COPIES]
    net_count = col(COPIES)
    change_type = when(net_count > 0, ADDED).otherwise(REMOVED)
    return (
        combined.groupBy(*columns)
        .agg(F.sum(COPIES).alias(COPIES))
        .filter(net_count != 0)
        .select(*columns, change_type.alias(CHANGE), F.abs(net_count).alias(COPIES))
    )


def affected_students(
    changes: DataFrame, new_df: DataFrame, student_col: Column
) -> DataFrame:
    """Count ``added``, ``removed`` and ``kept`` rows for each student in a ``diff_rows`` result.

    A Bloom filter limits counting in the new version to those students and a few false positives.
    """
    student_id = student_col.alias("stdnt_id")
    zero = lit(0)
    count_cols = (
        when(col(CHANGE) == change_type, col(COPIES)).otherwise(0).alias(change_type)
        for change_type in (ADDED, REMOVED)
    )
    change_counts = changes.select(student_id, *count_cols, zero.alias("now"))
    current_rows = BloomKeyFilter(change_counts.select("stdnt_id")).narrow(
        new_df.select(student_id)
    )
    return (
        change_counts.union(current_rows.select("stdnt_id", zero, zero, lit(1)))
        .groupBy("stdnt_id")
        .agg(
            F.sum(ADDED).alias(ADDED),
            F.sum(REMOVED).alias(REMOVED),
            (F.sum("now") - F.sum(ADDED)).alias("kept"),
        )
        .filter(col(ADDED) + col(REMOVED) > 0)
    )
