"""Helpers for broadcast, salted, effective-dated and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    explode,
    expr,
    last,
    lit,
    pmod,
    struct,
)

_MAX_LOOKUP_ROWS = 50_000
_MAX_LOOKUP_BYTES = 16 * 2**20
_NUM_SALTS = 16


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = _MAX_LOOKUP_ROWS
) -> DataFrame:
    """Broadcast a lookup if its measured size is small; otherwise leave it to a shuffle join.

    Spark greatly overestimates the size of lookups that come from a database or a join. It would
    then shuffle a large table on a low-cardinality column, such as the grade.
    """
    arrow_table = lookup.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > _MAX_LOOKUP_BYTES:
        return lookup
    return broadcast(lookup.sparkSession.createDataFrame(arrow_table).coalesce(1))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    max_rows: int = _MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Inner join with key salting, since Spark does not handle join skew in stateful streams.

    A small lookup is broadcast. A large one is replicated once per salt, and each fact is assigned
    a salt by hashing all of its columns.
    """
    if (broadcast_lookup := broadcast_if_small(lookup, max_rows)) is not lookup:
        return facts.join(broadcast_lookup, list(join_keys))
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), _NUM_SALTS))
    salted_lookup = lookup.withColumn("_salt", explode(lit(list(range(_NUM_SALTS)))))
    return salted_facts.join(salted_lookup.hint("merge"), [*join_keys, "_salt"]).drop(
        "_salt"
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on shared key columns and an additional condition, keeping one copy of the keys."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = (
        expr(" AND ".join(f"{key} = {alias}" for key, alias in right_aliases.items()))
        & condition
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def is_effective_in(term: Column) -> Column:
    """Check whether an effective-dated row covers ``term``.

    An empty ``end_trm`` is open-ended; a null ``end_trm`` never matches.
    """
    return (col("eff_trm") <= term) & (
        (col("end_trm") == "") | (col("end_trm") >= term)
    )


def effective_dated_join(
    facts: DataFrame, versions: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each fact to the versions of its key that are effective in the fact's ``term``."""
    return join_on(
        facts,
        broadcast_if_small(versions),
        join_keys,
        is_effective_in(col("term")),
        how,
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    join_keys: Sequence[str],
    fact_date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Left join each fact to the latest history row for its key on or before its date.

    ``history`` must have one row per key and date. The lookup runs on distinct fact dates, so a
    key's window partition has at most two rows per date, regardless of the number of facts.
    ``facts`` is scanned twice.
    """
    value_cols = [name for name in history.columns if name not in join_keys]
    fact_dates = (
        facts.select(*join_keys, fact_date_col)
        .distinct()
        .withColumn("_asked", lit(True))
    )
    history_rows = history.select(
        *join_keys, history_date_col, struct(*value_cols)
    ).toDF(*join_keys, fact_date_col, "_row")
    running_window = (
        Window.partitionBy(*join_keys)
        .orderBy(fact_date_col, asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values = (
        fact_dates.unionByName(history_rows, allowMissingColumns=True)
        .withColumn("_row", last("_row", ignorenulls=True).over(running_window))
        .filter("_asked")
        .select(*join_keys, fact_date_col, "_row.*")
    )
    return facts.join(as_of_values, [*join_keys, fact_date_col], "left")
