"""Sequence packing for training: large pieces are paired, and small ones use best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned from a histogram of lengths. The
histogram has at most ``capacity`` rows regardless of corpus size, and the plan is identical to
running the sequential algorithm on a single machine. Spark then ranks the pieces within each
length and joins them to their placements.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from functools import partial
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import select_id_and_text, store_step
from milepost.llm.tokenizing import TextEncoder
from milepost.llm.words import (
    binary_array,
    lengths_to_offsets,
    enumerate_runs,
    iter_text_chunks,
)
from milepost.operators.ordering import with_row_number_and_lead

DEFAULT_CAPACITY = 4096


class Placement(NamedTuple):
    """Assigns ``per_sequence`` adjacent pieces, from ``first_offset``, to consecutive sequences.

    Applies to pieces of the given length with ranks in ``[first_rank, end_rank)``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | PathLike,
    end_id: int,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one piece containing only ``end_id``.
    """
    if capacity < 1:
        raise InvalidRequestError("a sequence must hold at least one token")
    encoder = TextEncoder(docs.sparkSession, tokenizer, end_id)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split, encoder, capacity), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Ties in length are
    broken by document and piece. Duplicate rows and rows with null ids each get their own placement.
    Empty input gives empty output.
    """
    keyed_columns = monotonically_increasing_id().alias("key"), struct("*").alias("row")
    materialized = store_step(
        pieces.drop("sequence_id", "offset").select(*keyed_columns)
    )
    sizes = materialized.select("key", "row.length", "row.doc_id", "row.piece")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(sizes.groupBy(valid_length).count().collect())
    if None in counts:
        raise InvalidRequestError(
            f"{counts[None]} pieces have no length from 1 to {capacity}"
        )

    placements = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )
    tie_break = struct("doc_id", "piece", "key").alias("tie_break")
    ranked = with_row_number_and_lead(
        sizes.select("length", tie_break), ["length"], ["tie_break"]
    )
    relative_rank = col("position") - 1 - col("first_rank")
    assignments = (
        ranked.join(broadcast(plan), "length")
        .filter((relative_rank >= 0) & (col("position") <= col("end_rank")))
        .withColumn("nth", relative_rank)
        .selectExpr(
            "tie_break.key",
            "first_sequence + nth div per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )
    return materialized.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for ``counts[length]`` pieces of each length.

    The plan has O(capacity * log(capacity)) placements regardless of the counts: each length adds
    only a few runs of sequences, and filling a run at least halves its remaining capacity.
    """
    planner = _PackingPlanner(counts, capacity)
    planner.match_large([length for length in sorted(counts) if 3 * length > capacity])
    for length in sorted(counts, reverse=True):
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = counts
        self._capacity = capacity
        self._left = dict(counts)
        self._open: list[_OpenRun] = []
        self._sequences = 0

    def match_large(self, lengths: list[int]) -> None:
        """Pair the longest remaining piece with the longest that fits; at most two fit a sequence."""
        while lengths:
            longest = lengths[-1]
            n_candidates = bisect_right(lengths, self._capacity - longest)
            if n_candidates == len(lengths) and self._left[longest] == 1:
                n_candidates -= 1
            selected = (
                [longest, lengths[n_candidates - 1]] if n_candidates else [longest]
            )
            run = self._new_run(
                min(self._left[size] // selected.count(size) for size in selected)
            )
            for length in selected:
                run = self._fill(run, length, 1)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._open, run)

    def best_fit(self, length: int) -> None:
        """Place each piece of this length in the smallest gap that fits, or in a new sequence."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                run = self._open.pop(best_index)
            else:
                run = self._new_run(-(-remaining // (self._capacity // length)))
            # A gap remains the best fit until it cannot hold another piece of this length.
            per_sequence = min(run.room // length, remaining)
            n_used = min(run.sequences, remaining // per_sequence)
            insort(
                self._open,
                self._fill(run._replace(sequences=n_used), length, per_sequence),
            )
            if n_used < run.sequences:
                insort(
                    self._open,
                    _OpenRun(run.room, run.first + n_used, run.sequences - n_used),
                )

    def _new_run(self, n_sequences: int) -> _OpenRun:
        self._sequences += n_sequences
        return _OpenRun(self._capacity, self._sequences - n_sequences, n_sequences)

    def _fill(self, run: _OpenRun, length: int, per_sequence: int) -> _OpenRun:
        rank = self._counts[length] - self._left[length]
        n_placed = per_sequence * run.sequences
        offset = self._capacity - run.room
        self.placements.append(
            Placement(length, rank, rank + n_placed, run.first, per_sequence, offset)
        )
        self._left[length] -= n_placed
        return run._replace(room=run.room - per_sequence * length)


def _tokenize_and_split(
    encoder: TextEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        ids, bounds = encoder.encode(chunk["text"])
        token_counts = np.diff(bounds)
        doc_index, piece_index = enumerate_runs(-(-token_counts // capacity))
        lengths = np.minimum(token_counts[doc_index] - piece_index * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": lengths,
                "ids": binary_array(ids, lengths_to_offsets(lengths)),
            }
        )
