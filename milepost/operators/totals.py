"""Two-way reports with subtotals and a grand total, and per-column control totals."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping_id, inline, lit, struct, when
from pyspark.sql.types import DataType, StringType

from milepost.functions.text import recode

# The placeholder for a rolled-up column, and the scope label of the grand total.
TOTAL, EVERYTHING = "ALL", "all"


def count_with_totals(
    df: DataFrame, scopes: Mapping[str, str], **counts: Column
) -> DataFrame:
    """Count over a cube of two non-null columns, returning a grand total even for empty input.

    Args:
        scopes: Maps each of the two grouping columns to its label in the ``scope`` column.
        counts: Aggregate expressions, keyed by output column name.
    """
    first, second = scopes.values()
    scope = recode(
        grouping_id(), dict(enumerate((f"{first}_{second}", first, second, EVERYTHING)))
    )
    cubed = (
        df.cube(*scopes)
        .agg(
            scope.alias("scope"), *(count.alias(name) for name, count in counts.items())
        )
        .select("scope", *scopes, *counts)
        .fillna(TOTAL, list(scopes))
    )
    zero_total = df.sparkSession.range(0, 1, 1, 1).select(
        *map(lit, [EVERYTHING, TOTAL, TOTAL, *[0] * len(counts)])
    )
    sums = (F.sum(name).alias(name) for name in counts)
    return cubed.union(zero_total).groupBy("scope", *scopes).agg(*sums)


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, exact distinct values and characters per column, even for empty input.

    Each column is scanned separately, so a task aggregates the values of only one column. Multiple
    distinct counts in one aggregation would hold a full-width row for every value of every column.
    Columns of the same type share a shuffle.
    """
    dfs_by_type = defaultdict(list)
    for index, field in enumerate(df.schema):
        column = col(f"`{field.name}`").alias("value")
        dfs_by_type[field.dataType].append(df.select(lit(index).alias("place"), column))

    def get_default_length(dtype: DataType) -> Column:
        return lit(0 if isinstance(dtype, StringType) else None).cast("long")

    def compute_stats(dtype: DataType) -> DataFrame:
        value, count = col("value"), col("count")
        length = (
            F.length(value) * count
            if isinstance(dtype, StringType)
            else get_default_length(dtype)
        )
        value_counts = (
            reduce(DataFrame.union, dfs_by_type[dtype])
            .groupBy("place", "value")
            .count()
        )
        return value_counts.groupBy("place").agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_values"),
            F.sum(length).alias("text_length"),
        )

    zeros = (
        struct(*map(lit, (index, 0, 0, 0)), get_default_length(field.dataType))
        for index, field in enumerate(df.schema)
    )
    default_stats = df.sparkSession.range(0, 1, 1, 1).select(inline(array(*zeros)))
    stats = reduce(DataFrame.union, [*map(compute_stats, dfs_by_type), default_stats])
    column_name = lit([name.lower() for name in df.columns])[col("place")].alias(
        "column_name"
    )
    metrics = stats.columns[1:]
    sums = (F.sum(metric).alias(metric) for metric in metrics)
    return stats.groupBy("place").agg(*sums).select(column_name, *metrics)
