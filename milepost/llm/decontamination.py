"""Benchmark contamination detection using a prefix-filtered containment join.

Each window of a benchmark item is a sequence of word shingles. A text that contains ``needed`` of
its ``n`` shingles must contain at least one of any ``n - needed + 1``, so only a prefix of that
size is joined, using the shingles that are rarest in the corpus. Each matching shingle gives a
candidate alignment, which is verified by comparing words if the window fits within the document.

The benchmark stays in Spark and can be of any size. Only a bounded-size bitmap filter is
broadcast, to drop non-matching shingles before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import (
    broadcast_if_small,
    select_id_and_text,
    to_keyed_rows,
    row_key,
    store_step,
)
from milepost.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    Words,
    lengths_to_offsets,
    enumerate_runs,
    list_array,
    shingle_hashes,
    iter_text_chunks,
)

_FILTER_BITS_PER_SHINGLE = 4096
_MAX_FILTER_BITS = 2**28
_ROWS_PER_BATCH = 20_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages against documents.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length that has at least ``percent`` of its shingles at
    the same positions. 100 requires an exact match; lower values tolerate word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.percent <= 100
        ):
            raise InvalidRequestError(
                "sizes must be positive, and the containment 1 to 100 percent"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    ``hit_words`` holds the zero-based positions of words covered by any matching window, and
    ``item_ids`` holds the items those windows come from. Both are sorted and deduplicated.

    The benchmark must have ``item_id`` and ``text`` columns. Null texts have no words, and an item
    without words matches nothing. An item with a null id contributes to ``hit_words`` but not to
    ``item_ids``. Duplicate items count once, while duplicate documents each get a row. An empty
    benchmark gives no matches, and empty ``docs`` gives no rows. Each text is scanned in full,
    using about 100 bytes of memory per word.
    """
    item_windows = store_step(_build_benchmark_windows(benchmark, matching))
    scanned, matches = _search(docs, item_windows, matching)
    matched_items = (
        matches.select("row_key", "words")
        .distinct()
        .join(item_windows.select("words", "item_id"), "words")
    )
    hit_positions = transform(
        "spans", lambda span: sequence(span.start, span.start + span.n - 1)
    )
    hits = (
        matches.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("row_key")
        .agg(
            collect_set("span").alias("spans"), collect_set("item_id").alias("item_ids")
        )
        .select(
            "row_key",
            sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
            sort_array("item_ids").alias("item_ids"),
        )
    )
    return (
        scanned.filter(isnull("shingle"))
        .join(store_step(hits), "row_key", "left")
        .select(
            "row_key.doc_id",
            "n_words",
            *(
                coalesce(name, array()).alias(name)
                for name in ("hit_words", "item_ids")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the input rows that match no benchmark window, preserving all columns."""
    _, matches = _search(docs, _build_benchmark_windows(benchmark, matching), matching)
    contaminated = broadcast_if_small(store_step(matches.select("row_key").distinct()))
    return to_keyed_rows(docs).join(contaminated, "row_key", "anti").select("row.*")


def _search(
    docs: DataFrame, item_windows: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, and the ``words`` and ``span`` of each window match."""
    texts = select_id_and_text(docs).select(row_key(), "text")
    windows = store_step(item_windows.drop("item_id").distinct())
    prefixes = store_step(_select_prefix_shingles(windows, texts, matching))

    key_type = texts.schema["row_key"].dataType.simpleString()
    scanned = store_step(
        texts.mapInArrow(
            partial(_scan, _ShingleFilter(prefixes), matching.window_words),
            f"row_key {key_type}, n_words long, shingle long, position long, context_start long, "
            "context array<binary>",
        )
    )

    start = col("position") - col("place")
    length = size("words")
    aligned_words = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), length
    )
    in_bounds = (start >= col("context_start")) & (start + length <= col("n_words"))
    matches = (
        scanned.join(prefixes, "shingle")
        .filter(
            when(in_bounds, _count_aligned_shingles(aligned_words) >= col("needed"))
        )
        .select(
            "row_key",
            "words",
            struct(start.alias("start"), length.alias("n")).alias("span"),
        )
    )
    return scanned, matches


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build each item's distinct windows, with ``words`` and ``shingles`` of ``width`` words."""
    items = benchmark.select("item_id", col("text").cast("string"))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, words array<binary>, width int, shingles array<long>"
    return items.mapInArrow(partial(_extract_windows, matching), schema).distinct()


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles, enough that any match must contain at least one.

    ``place`` is the shingle's offset within the window.
    """
    shingles = windows.select(
        "words", "width", posexplode("shingles").alias("place", "shingle")
    )
    frequencies = store_step(
        texts.select("text")
        .mapInArrow(
            partial(_count_shingles, _ShingleFilter(shingles)),
            "shingle long, count long",
        )
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "place", "shingle")
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("words", "width")
        .agg(sort_array(collect_list(sort_key)).alias("ordered"))
        .withColumn(
            "needed", ceil(size("ordered") * matching.percent / 100).cast("int")
        )
        .selectExpr(
            "words",
            "width",
            "needed",
            "inline(slice(ordered, 1, size(ordered) - needed + 1))",
        )
        .drop("count")
    )


def _count_aligned_shingles(aligned_words: Column) -> Column:
    """Count the shingles that match by position in the window's ``words`` and ``aligned_words``."""
    width = col("width")
    positions = sequence(lit(1), size("words") - width + 1)
    return size(
        F.filter(
            positions,
            lambda i: F.slice(aligned_words, i, width) == F.slice("words", i, width),
        )
    )


class _ShingleFilter:
    """A single-hash Bloom filter over the shingles in ``wanted``. Uses at most 32 MB."""

    def __init__(self, wanted: DataFrame):
        count, self._widths = wanted.agg(F.count("*"), collect_set("width")).first()
        self._bits = min(
            _FILTER_BITS_PER_SHINGLE << count.bit_length(), _MAX_FILTER_BITS
        )
        cells = (
            wanted.select(
                col("shingle").bitwiseAND(self._bits - 1).cast("int").alias("bit")
            )
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(self._bits // 64, np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._table = wanted.sparkSession.sparkContext.broadcast(bitmap)

    def search(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate shingles as (hashes, text indices, flat word positions)."""
        hashes = words.hashes()
        for width in self._widths:
            shingles = shingle_hashes(hashes, width)
            bit_idx = shingles & (self._bits - 1)
            candidates = np.flatnonzero(
                (self._table.value[bit_idx >> 6] >> (bit_idx & 63)) & 1
            )
            for batch_start in range(0, len(candidates), _ROWS_PER_BATCH):
                positions = candidates[batch_start : batch_start + _ROWS_PER_BATCH]
                text_idx = np.searchsorted(words.bounds, positions, "right") - 1
                in_bounds = positions + width <= words.bounds[text_idx + 1]
                yield shingles[positions[in_bounds]], text_idx[in_bounds], positions[
                    in_bounds
                ]


def _extract_windows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.split(chunk["text"], LOWERCASE_NO_PUNCTUATION_TABLE)
        hashes = words.hashes()
        lengths = np.minimum(words.lengths, matching.window_words)
        widths = np.minimum(lengths, matching.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            item_idx, window_idx = enumerate_runs(
                (words.lengths - lengths + 1) * (widths == width)
            )
            starts = words.bounds[item_idx] + window_idx
            indices, offsets = _expand_ranges(starts, lengths[item_idx] - width + 1)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_idx),
                    "words": _build_word_lists(words, starts, lengths[item_idx]),
                    "width": np.full(len(item_idx), width, np.int32),
                    "shingles": list_array(
                        shingle_hashes(hashes, width)[indices], offsets
                    ),
                }
            )


def _count_shingles(
    wanted: _ShingleFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.split(chunk["text"], LOWERCASE_NO_PUNCTUATION_TABLE)
        for shingles, _, _ in wanted.search(words):
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": unique_shingles, "count": counts})


def _scan(
    wanted: _ShingleFilter, window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text with a null shingle, and one row per candidate with its context."""
    for chunk in iter_text_chunks(batches):
        words = Words.split(chunk["text"], LOWERCASE_NO_PUNCTUATION_TABLE)
        nulls = pa.nulls(len(chunk), pa.int64())
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "n_words": words.lengths,
                **dict.fromkeys(("shingle", "position", "context_start"), nulls),
                "context": pa.nulls(len(chunk), pa.list_(pa.binary())),
            }
        )
        for shingles, text_idx, positions in wanted.search(words):
            context_start = np.maximum(
                positions - window_words + 1, words.bounds[text_idx]
            )
            context_end = np.minimum(
                positions + window_words, words.bounds[text_idx + 1]
            )
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"].take(text_idx),
                    "n_words": words.lengths[text_idx],
                    "shingle": shingles,
                    "position": positions - words.bounds[text_idx],
                    "context_start": context_start - words.bounds[text_idx],
                    "context": _build_word_lists(
                        words, context_start, context_end - context_start
                    ),
                }
            )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    range_idx, positions = enumerate_runs(lengths)
    return starts[range_idx] + positions, lengths_to_offsets(lengths)


def _build_word_lists(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    indices, offsets = _expand_ranges(starts, lengths)
    return list_array(words.vocabulary.take(words.codes[indices]), offsets)
