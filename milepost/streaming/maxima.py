"""Running maxima per key, with their values before and after each micro-batch.

Spark's streaming aggregations emit only a key's new value, but moving a student between two counts
also requires the previous one. A Python stateful function could provide it, at the cost of one call
per key and of shuffling all rows of a hot key to one task. Built-in ``max`` aggregates avoid both.

Each key stores one maximum per bit of the batch ID, over the batches where that bit is 0. Every
smaller ID has a 0 at some bit where the current ID has a 1, so the maxima at those bits cover all
earlier batches and exclude the current one.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit

# Enough for one batch per minute for thirty years. The job fails if the batch ID overflows.
_BATCH_ID_BITS = 24


def track_running_maxima(
    stream_df: DataFrame, key_cols: Sequence[str], value_col: Column
) -> DataFrame:
    """Emit the ``before`` and ``after`` maximum for each key whose maximum a batch increases.

    ``before`` is null for a new key, and null values are ignored. State size is fixed per key, and
    a batch loads state only for its own keys. Requires micro-batch execution in update mode.
    """
    with_batch_id_df = stream_df.select(
        *key_cols, value_col.alias("value"), _current_batch_id().alias("batch")
    )
    bits = range(_BATCH_ID_BITS)
    state_df = with_batch_id_df.groupBy(*key_cols).agg(
        F.max("batch").alias("batch"),
        F.max("value").alias("after"),
        *(
            expr(f"max(if(getbit(batch, {bit}) = 0, value, NULL)) AS clear_{bit}")
            for bit in bits
        ),
    )
    previous_maxima = (
        expr(f"if(getbit(batch, {bit}) = 1, clear_{bit}, NULL)") for bit in bits
    )
    maxima_df = state_df.select(
        *key_cols, greatest(*previous_maxima).alias("before"), "after"
    )
    return maxima_df.filter(~col("before").eqNullSafe(col("after")))


def _current_batch_id() -> Column:
    """Return the current micro-batch ID, which Spark exposes to tasks but not to expressions."""

    def repeat_batch_id(rows: pa.Array) -> pa.Array:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        if batch_id.bit_length() > _BATCH_ID_BITS:
            raise OverflowError(
                f"batch {batch_id} is one too many; start again with a new output"
            )
        return pa.repeat(batch_id, len(rows))

    return arrow_udf(repeat_batch_id, "long")(lit(True))
