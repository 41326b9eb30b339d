"""Tests that histogram-based packing matches sequential packing and preserves every token."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from milepost.errors import InvalidRequestError
from milepost.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
)
from milepost.llm.tokenizing import default_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time and return the sorted token counts of the sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if best_fit_length := max(
            (n for n in large_lengths if loads[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(best_fit_length)
            loads[-1] += best_fit_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_sequence_loads(placements):
    """Return sorted sequence loads from (sequence, offset, length) triples, asserting no gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    return sorted(map(sum, sequences.values()))


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_plan_matches_sequential_packing(case):
    capacity = case[0]
    lengths = case[1] * 3 + case[1][::2]
    placements, ranks = [], defaultdict(list)
    for step in plan_packing(Counter(lengths), capacity):
        ranks[step.length] += range(step.first_rank, step.end_rank)
        for i in range(step.end_rank - step.first_rank):
            sequence_index, slot = divmod(i, step.per_sequence)
            offset = step.first_offset + slot * step.length
            placements.append(
                (step.first_sequence + sequence_index, offset, step.length)
            )
    assert ranks == {length: list(range(n)) for length, n in Counter(lengths).items()}
    assert get_sequence_loads(placements) == pack_sequentially(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(2)
    counts = {length: rng.randrange(1, 10**12 // length) for length in range(1, 4097)}
    assert len(plan_packing(counts, 4096)) < 4096 * 12


def test_split_pack_and_assemble_preserve_all_tokens(spark):
    rng, capacity = random.Random(3), 64
    doc_rows = [(n, random_text(rng, rng.randrange(40))) for n in range(200)]
    doc_rows += [*EDGE_CASE_ROWS, (500, random_text(rng, 20_000))]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for doc_id, text in doc_rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            expected[
                doc_id, piece, start, token_ids[start : start + capacity].tobytes()
            ] += 1

    pieces_df = split_into_pieces(
        make_documents(spark, doc_rows), default_tokenizer(), 1, capacity
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"key": lit("kept"), "offset": lit("replaced")}), capacity
    )
    packed_rows = packed_df.collect()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packed_rows
        )
        == expected
    )
    assert {row.key for row in packed_rows} == {"kept"}
    loads = get_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == pack_sequentially([row.length for row in packed_rows], capacity)

    pieces_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = pieces_by_sequence.pop(sequence.sequence_id)
        assert sequence.ids == b"".join(row.ids for row in sequence_pieces)
        assert sequence.doc_ids == [row.doc_id for row in sequence_pieces]
        assert sequence.offsets == [
            0,
            *accumulate(row.length for row in sequence_pieces[:-1]),
        ]
    assert not pieces_by_sequence


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(make_documents(spark, []), default_tokenizer(), 1)
        ).collect()
        == []
    )
    with pytest.raises(InvalidRequestError, match="1 pieces"):
        pack_pieces(
            split_into_pieces(
                make_documents(spark, [(1, "a b c")]), default_tokenizer(), 1
            ),
            capacity=3,
        )
