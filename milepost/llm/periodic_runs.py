"""Detect and collapse periodic word runs (maximal repetitions), such as those in looping text.

A run is a span at least twice as long as its smallest period that cannot be extended either way.
Some rotation of its period is a Lyndon word, and under one of two opposite vocabulary orderings
that root is the longest Lyndon word at its position (Bannai et al., 2017). Each word therefore
yields only two candidate roots, which are extended in both directions while the period holds.

Words are compared exactly, never by hash, and each partition is processed without a shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.errors import InvalidRequestError
from milepost.llm.documents import select_id_and_text
from milepost.llm.lyndon import SEPARATOR, LongestCommonExtension, lyndon_array
from milepost.llm.words import IDENTITY_TABLE, Words, list_array, iter_text_chunks

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed string"
)
# Strings are processed in lockstep, so the longest determines the number of iterations.
_WORDS_PER_STRING = 512


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Find all periodic runs of at least ``min_length`` words in each document.

    Returns ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` per row. Words are split on ASCII
    whitespace, 0-indexed and case-sensitive. Each run has a ``start``, ``length`` and smallest
    ``period``; runs are sorted by start, then period, and may overlap or nest. ``collapsed`` drops
    every word that falls in a run after its first period and joins the rest with single spaces.

    A null or blank text has no words, no runs and an empty ``collapsed``. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input gives empty output. Each text is
    held in memory, at about 400 bytes per word.
    """
    if min_length < 2:
        raise InvalidRequestError("a run has at least two words")
    return select_id_and_text(docs).mapInArrow(
        partial(_find_runs_in_batches, min_length), _RESULT_SCHEMA
    )


def _find_runs_in_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.split(chunk["text"], IDENTITY_TABLE)
        symbols = np.insert(words.codes.astype(np.intp) + 1, words.bounds, SEPARATOR)
        starts, lengths, periods = _compute_runs(symbols, min_length)

        separators = words.bounds + np.arange(len(words.bounds))
        bounds = starts.searchsorted(separators)
        fields = [
            starts - (separators[:-1] + 1).repeat(np.diff(bounds)),
            lengths,
            periods,
        ]
        start_counts, end_counts = (
            np.bincount(starts + n, None, len(symbols)) for n in (periods, lengths)
        )
        retained = np.flatnonzero(
            (np.cumsum(start_counts - end_counts) == 0) & (symbols != SEPARATOR)
        )
        retained_words = words.vocabulary.take(symbols[retained] - 1)
        collapsed = pc.binary_join(
            list_array(retained_words, retained.searchsorted(separators)), b" "
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.lengths,
                "runs": list_array(
                    pa.StructArray.from_arrays(fields, _RUN_FIELDS), bounds
                ),
                "collapsed": collapsed.view(pa.string()),
            }
        )


def _compute_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the starts, lengths and periods of all runs as rows, sorted by start, then period."""
    lce = LongestCommonExtension(symbols)
    # Both halves of a run are repeated, so a word outside every repeated block of half the minimum
    # length is not in any run. Long texts can be split before such words without affecting any run.
    split_candidates = lce.unrepeated(-(-min_length // 2))
    splits = split_candidates[
        np.diff(split_candidates // _WORDS_PER_STRING, prepend=0) > 0
    ]
    ascending = np.insert(symbols, splits, SEPARATOR)
    descending = np.where(
        ascending == SEPARATOR, SEPARATOR, ascending.max() + 1 - ascending
    )
    lyndon_arrays = lyndon_array(np.concatenate([ascending, descending])).reshape(2, -1)

    runs_by_order, roots = [], np.arange(len(symbols))
    for periods in np.delete(lyndon_arrays, splits + np.arange(len(splits)), axis=1):
        left_extensions = lce.lengths(roots, roots + periods, backwards=True)
        lengths = left_extensions + periods + lce.lengths(roots, roots + periods)
        positions = np.flatnonzero(lengths >= np.maximum(2 * periods, min_length))
        runs_by_order.append(
            np.stack(
                [
                    positions - left_extensions[positions],
                    lengths[positions],
                    periods[positions],
                ]
            )
        )
    runs = np.concatenate(runs_by_order, axis=1)
    _, unique_indices = np.unique(runs[0] * len(symbols) + runs[2], return_index=True)
    return np.ascontiguousarray(runs[:, unique_indices])
