"""Skew-tolerant row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from milepost.sources.scratch import materialize


def with_row_number_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` (1-based row number per group) and ``following`` (next ``order_by[0]``).

    Equivalent to ``row_number`` and ``lead`` over an ascending, nulls-last window, but without
    sending a whole group to one task. A range sort splits the rows into evenly sized partitions, so
    a skewed group spans many of them. Rows are numbered within their partition, then offset by
    their group's row count in earlier partitions. The partitions are checkpointed because both
    reads must see the same sampled bounds. The keys and the first sort column must be non-null.
    """
    sort_cols = [asc_nulls_last(name) for name in order_by]
    sorted_df = df.orderBy(*keys, *sort_cols)
    partitioned = materialize(sorted_df.withColumn("_block", spark_partition_id()))

    window = Window.partitionBy(*keys).orderBy("_block")
    boundaries = (
        partitioned.groupBy(*keys, "_block")
        .agg(count("*").alias("_rows"), F.min(order_by[0]).alias("_first"))
        .select(
            *keys,
            "_block",
            F.sum("_rows")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            lead("_first").over(window).alias("_after"),
        )
        .filter(col("_before").isNotNull() | col("_after").isNotNull())
    )

    local_window = Window.partitionBy(*keys, "_block").orderBy(*sort_cols)
    # Only a partition's first and last groups can cross a boundary, so each broadcasts <= 2 rows.
    return partitioned.join(broadcast(boundaries), [*keys, "_block"], "left").select(
        *df.columns,
        (row_number().over(local_window) + coalesce("_before", lit(0))).alias(
            "position"
        ),
        coalesce(lead(order_by[0]).over(local_window), "_after").alias("following"),
    )
