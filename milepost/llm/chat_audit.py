"""Checksums of formatted chat examples, to verify no turn was lost, changed or trained on twice."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, substr, when
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.chat import parse_turns, unescape

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_targets": pa.int64(),
    }
)
_ROWS_PER_BATCH = 5_000


def digest_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from examples built with ``keep_unanswered``.

    ``turns_sha256`` hashes role, newline, text, newline for each turn parsed from the example that
    contains the entire conversation. ``loss_chars`` and ``loss_sha256`` cover the unescaped
    trainable text of all examples in order, and ``formatted_chars`` is the examples' total length.
    Parts are hashed incrementally, so memory use stays low for conversations of any length.
    """
    loss_start = col("loss_start")
    parts = examples.select(
        col("conv_id").cast("long"),
        "n_turns",
        "part",
        length("text").alias("chars"),
        when(col("is_whole"), col("text")).alias("turns"),
        substr("text", loss_start + 1, col("loss_end") - loss_start).alias("trained"),
    )
    # Context-only parts are very numerous, so pre-aggregate their lengths before the shuffle.
    is_hashed = col("turns").isNotNull() | col("trained").isNotNull()
    context_totals = (
        parts.where(~is_hashed).groupBy("conv_id").agg(F.sum("chars").alias("chars"))
    )
    parts = parts.where(is_hashed).unionByName(context_totals, allowMissingColumns=True)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "part"
    )
    return sorted_parts.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_targets"), 0)
    for part in parts:
        counts["formatted_chars"] += part["chars"]
        for role, text in parse_turns(part["turns"] or ""):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        if part["trained"] is not None:
            reply = unescape(part["trained"])
            loss_hash.update(reply.encode())
            counts["loss_chars"] += len(reply)
            counts["n_targets"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
