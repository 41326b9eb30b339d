"""Minimum-cost repair of conversation turn structure, with an audit trail of every edit.

A turn's fault is the first of these that applies: ``blank``; ``duplicate`` (same role and text as
an earlier turn); ``truncated`` (does not end in a full stop, question mark or exclamation mark).
Blank and duplicate turns are always deleted. Turns are then kept, assigned another role, deleted or
inserted until the role initials match ``(s?(ua)+)?``.

Sorting and searching use text hashes rather than full texts, and each search covers at most one
page of turns. For longer conversations, pages are summarized in parallel and the summaries are
searched recursively as the steps of a parent page, which determines each page's start and end
states. The result is globally optimal for a conversation of any length.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    expr,
    get,
    isnull,
    left,
    lit,
    md5,
    nvl,
    posexplode,
    right,
    rtrim,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from milepost.errors import InvalidRequestError
from milepost.llm.documents import store_step
from milepost.llm.repair_search import (
    AFTER_USER,
    DELETE,
    DONE,
    END,
    INSERT,
    KEEP,
    REROLE,
    SOUND,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    route,
    summarize,
)
from milepost.operators.ordering import with_row_number_and_lead
from milepost.sources.scratch import scratch_scope, materialize_to_parquet

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_MOVES_TYPE = pa.list_(
    pa.struct(
        {
            "step": pa.int32(),
            "entry": pa.int32(),
            "cost": pa.int64(),
            "edit": pa.string(),
            "goal": pa.int32(),
        }
    )
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
)
_DIGESTS_PER_BATCH = 5_000


class ConversationRepair:
    """Compute the minimum-cost repair for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Ties are broken by choosing the repair whose edit codes sort first in ASCII order.

    Turns are ordered by number (nulls first), then by role, text prefix and text hash. Duplicate
    rows are separate turns and are therefore flagged as duplicates. A null role or text is treated
    as empty, and rows with a null ``conv_id`` form one conversation. Texts can be any length, as
    they are only hashed and copied. Other columns are ignored, and empty input gives empty results.
    ``turns_per_page`` affects performance only, never the result.
    """

    def __init__(
        self,
        conversations: DataFrame,
        costs: EditCosts = EditCosts(),
        turns_per_page: int = 16,
    ):
        if turns_per_page < 2:
            raise InvalidRequestError("a page holds at least two turns")
        self._costs = costs
        self._turns_per_page = turns_per_page
        role, text = (
            nvl(col(name).cast("string"), lit("")) for name in ("role", "text")
        )
        self._rows = conversations.select(
            struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
            col("turn").cast("long"),
            role.alias("role"),
            text.alias("text"),
            unhex(md5(text)).alias("digest"),
        )
        with scratch_scope(conversations.sparkSession):
            self._edits = store_step(
                _moves_to_edits(self._best_moves(_turns_to_steps(self._rows)))
            )

    def edits(self) -> DataFrame:
        """Return each ``edit`` (K, R, D or I), its ``cost`` and the resulting ``role``/``text``.

        ``order`` increases within a conversation. ``turn``, ``old_role`` and ``fault`` describe the
        original row, and are null for insertions.
        """
        texts = self._rows.select("key", "digest", "text").dropDuplicates(
            ["key", "digest"]
        )
        is_retained = col("edit").isin(KEEP, REROLE)
        edit = col("edit")
        inserts_and_deletes = self._edits.where(~is_retained).withColumn(
            "text", when(edit == INSERT, "")
        )
        edits = (
            self._edits.where(is_retained)
            .join(texts, ["key", "digest"])
            .unionByName(inserts_and_deletes)
        )
        output_cols = [
            "order",
            "edit",
            "cost",
            "turn",
            "old_role",
            "fault",
            "role",
            "text",
        ]
        return edits.select("key.conv_id", *output_cols)

    def turns(self) -> DataFrame:
        """Return the repaired turns in the input schema. Turn numbers increase, with gaps."""
        repaired_df = self.edits().where(col("edit") != DELETE)
        return repaired_df.select("conv_id", col("order").alias("turn"), "role", "text")

    def report(self) -> DataFrame:
        """Return the fault counts and total repair ``cost`` for each conversation.

        ``gaps`` counts missing turn numbers, each fault column counts the turns with that fault,
        and ``illegal`` counts invalid role transitions between adjacent turns.
        """
        gaps = F.max("turn") - F.min("turn") + 1 - count_distinct("turn")
        return self._edits.groupBy(col("key.conv_id").alias("conv_id")).agg(
            zeroifnull(gaps).alias("gaps"),
            *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
            count_if("illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
        )

    def digests(self) -> DataFrame:
        """Return each conversation's edit codes (``audit``) and a hash of its ``role:text`` lines.

        SHA-256 cannot be parallelized, so each conversation is streamed through a single task.
        """
        line = concat("role", lit(":"), "text").cast("binary")
        sorted_edits = (
            self.edits().repartition("conv_id").sortWithinPartitions("conv_id", "order")
        )
        lines = sorted_edits.select("conv_id", "edit", line.alias("line"))
        return lines.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))

    def _best_moves(self, steps: DataFrame) -> DataFrame:
        """Find the optimal moves per ``key``. Each step is an ``item`` with a position and code."""
        page = expr(f"item.place div {self._turns_per_page}").alias("page")
        pages = materialize_to_parquet(
            steps.groupBy("key", page).agg(
                sort_array(collect_list("item")).alias("items"),
                bool_or("is_last").alias("is_last"),
            )
        )
        code = array_join("items.code", ";")
        is_single_page = col("is_last") & (col("page") == 0)
        pages_with_states = pages.where(is_single_page).withColumns(
            {"entry": lit(START), "goal": lit(DONE)}
        )
        if not (multi_page_df := pages.where(~is_single_page)).isEmpty():
            summary = _apply_page_solver(
                partial(summarize, costs=self._costs), pa.string(), code
            )
            item = struct(col("page").alias("place"), summary.alias("code")).alias(
                "item"
            )
            # Pages are small but CPU-heavy, so fix the partition count instead of sizing by bytes.
            num_partitions = int(
                steps.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            multi_page_df = multi_page_df.repartition(num_partitions, "key", "page")
            page_states = self._best_moves(
                multi_page_df.select("key", item, "is_last")
            ).select("key", col("item.place").alias("page"), "entry", "goal")
            pages_with_states = pages_with_states.unionByName(
                multi_page_df.join(page_states, ["key", "page"])
            )
        moves = _apply_page_solver(
            partial(route, costs=self._costs), _MOVES_TYPE, code, "entry", "goal"
        )
        return pages_with_states.select(
            "key", "page", "items", posexplode(moves)
        ).select(
            "key",
            (shiftleft("page", 32) + col("pos")).alias("order"),
            when(col("col.edit") != INSERT, get("items", "col.step")).alias("item"),
            "col.*",
        )


def _turns_to_steps(turns_df: DataFrame) -> DataFrame:
    """Convert each turn into a search step with its position, fault and code."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    sort_key = struct("turn", "role", left("text", lit(32)).alias("opening"), "digest")
    # Using the input partition id as the last sort key spreads many identical rows across tasks.
    projected_df = turns_df.select(
        "key", sort_key, last_char, spark_partition_id()
    ).toDF("key", "row", "last", "at")
    numbered_df = with_row_number_and_lead(projected_df, ["key"], ["row", "at"])
    first_occurrences = (
        numbered_df.groupBy("key", "row.role", "row.digest")
        .agg(F.min("position").alias("position"))
        .select("key", "position", lit(True).alias("is_first"))
    )
    fault = (
        when(col("last") == "", "blank")
        .when(isnull("is_first"), "duplicate")
        .when(~col("last").isin(*".!?"), "truncated")
    )
    status_code = when(fault.isNull(), SOUND).when(fault == "truncated", TRUNCATED)
    role_initial, next_initial = (
        left(f"{name}.role", lit(1)) for name in ("row", "following")
    )
    role_code = when(role_initial.isin(*"sua"), role_initial).otherwise("?")
    end_marker = when(isnull("following"), f";{END}").otherwise("")
    item = struct(
        (col("position") - 1).alias("place"),
        concat(role_code, status_code.otherwise(UNUSABLE), end_marker).alias("code"),
        "row.turn",
        col("row.role").alias("old_role"),
        "row.digest",
        fault.alias("fault"),
        (~concat(role_initial, next_initial).isin(*_VALID_ROLE_PAIRS)).alias("illegal"),
    )
    return numbered_df.join(first_occurrences, ["key", "position"], "left").select(
        "key", item.alias("item"), isnull("following").alias("is_last")
    )


def _moves_to_edits(moves: DataFrame) -> DataFrame:
    edit = col("edit")
    new_role = when(col("goal") == AFTER_USER, "user").otherwise("assistant")
    role = when(edit == KEEP, col("item.old_role")).when(edit != DELETE, new_role)
    edits = moves.select("key", "order", "edit", "cost", role.alias("role"), "item.*")
    return edits.drop("place", "code")


def _apply_page_solver(
    solver: Callable, return_type: pa.DataType, *args: Column | str
) -> Column:
    """Apply ``solver`` as an Arrow UDF, memoized per batch as most pages share a few patterns."""

    def solve_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(solver), *(column.to_pylist() for column in columns)), return_type
        )

    return arrow_udf(solve_batch, from_arrow_type(return_type))(*args)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits = (edit for batch in batches for edit in zip(*batch.to_pydict().values()))
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(edits, itemgetter(0))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, edits: Iterator[tuple]) -> dict:
    audit = bytearray()
    lines_hash = hashlib.sha256()
    separator = b""
    for _, edit, line in edits:
        audit.append(ord(edit))
        if line is not None:
            lines_hash.update(separator + line)
            separator = b"\n"
    return {
        "conv_id": conv_id,
        "audit": audit.decode(),
        "repaired_sha256": lines_hash.hexdigest(),
    }
