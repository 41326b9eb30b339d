"""Curriculum data mixing with time-varying source weights, implemented in Spark SQL.

A source's *schedule* lists its weights at evenly spaced times from the start of training (time 0)
to the end (time 1). Weights are linearly interpolated between these knots.

1. Integrate each source's schedule to get its overall weight, which sets its target word count.
2. Shuffle each source's documents and cycle through them until the target is met. This keeps
   repeats of a document as far apart as possible.
3. Assign each document a time by evaluating the inverse CDF of its source's schedule at the
   document's midpoint, expressed as a fraction of the target.
4. Range-sort by time to get the training order, and compute positions with a prefix sum.

Texts are read once to count words, and only narrow rows are sorted. Per-source data also stays in
Spark, so the number of sources is unbounded, and a large source spans many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    forall,
    format_string,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    raise_error,
    regexp_count,
    regexp_substr,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import select_id_and_text, row_key, store_step
from milepost.sources.scratch import scratch_scope, materialize_to_parquet


def build_schedule_column(
    by_source: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> Column:
    """Build a ``schedule`` from per-source weights. Unlisted sources are excluded by default."""
    cases = (
        when(col("source").eqNullSafe(source), lit(list(weights)))
        for source, weights in by_source.items()
    )
    return coalesce(*cases, lit(list(default)))


class Curriculum:
    """A training order for rows of ``doc_id``, ``text`` and ``source``, with sizes in words.

    A budget of ``percent`` of all words is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed among the other sources.
    Targets are met to the nearest word, so a source's last document may be truncated.

    Null or blank texts have no words and are never sampled. A null source is treated as its own
    source and sorts last. Every input row is a document, including duplicates and rows with null
    ids. The order depends on ``seed`` and the row contents, not on partitioning; ties in time are
    broken by source order. Long texts are only word-counted. Other columns are ignored, and empty
    input gives empty results.

    Args:
        schedule: An array of non-negative weights, as an expression over ``source`` and
            ``source_no``, the zero-based index of the source in code point order.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedule: Column,
        percent: float = 100,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if percent < 0 or max_epochs < 1:
            raise InvalidRequestError(
                "a mix takes no negative share, and allows at least one epoch"
            )
        self._docs = docs
        source, text = (col(name).cast("string") for name in ("source", "text"))
        word_counts = docs.select(
            row_key(),
            struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
                "key"
            ),
            regexp_count(nvl(text, lit("")), lit(r"\S+")).cast("long").alias("size"),
            monotonically_increasing_id().alias("row"),
        )
        with scratch_scope(docs.sparkSession):
            doc_sizes = materialize_to_parquet(
                word_counts.withColumn("draw", xxhash64(lit(seed), "row_key"))
            )
            sources = _with_word_targets(
                _compute_source_weights(doc_sizes, schedule), percent, max_epochs
            )
            self._sources = store_step(sources)
            doc_offsets = _with_prefix_sums(
                doc_sizes, ["key"], ["draw", "row"], offset="size"
            )
            # Include the block in the join key so that a large source does not cause skew.
            blocks = (
                doc_offsets.select("key", "block").distinct().join(self._sources, "key")
            )
            self._laid = store_step(
                doc_offsets.join(blocks, ["key", "block"]).drop("block", "draw")
            )
            copies = _schedule_document_copies(self._laid, max_epochs)
            samples = _with_prefix_sums(
                copies, [], ["time", "key", "start"], position="words"
            )
            self._placed = store_step(samples)

    def sources(self) -> DataFrame:
        """Return the ``source_size``, integrated ``weight`` and ``target`` of each ``source``."""
        return self._sources.select("key.source", "source_size", "weight", "target")

    def order(self) -> DataFrame:
        """Return one row per document sample, sorted by ``position``, its word offset in training.

        Each sample has a zero-based ``epoch``, a scheduled ``time`` and a length in ``words``.
        """
        return _order_by_position(self._placed)

    def texts(self) -> DataFrame:
        """Return ``order`` with each sample's ``text``, truncated to ``words`` words if needed."""
        texts = (
            select_id_and_text(self._docs)
            .select(row_key(), "text")
            .dropDuplicates(["row_key"])
        )
        prefix_pattern = format_string(r"\A(?:\s*+\S++){%d}+", "words")
        truncated = when(
            col("words") < col("size"), regexp_substr("text", prefix_pattern)
        )
        samples = self._placed.join(texts, "row_key")
        return _order_by_position(
            samples, truncated.otherwise(col("text")).alias("text")
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and its sampling stats.

        ``uses`` is the number of times the row is sampled, ``taken`` is the total word count of
        those samples, and ``first_position`` is the position of the earliest one.
        """
        usage_stats = self._placed.groupBy("row").agg(
            F.sum("words").alias("taken"),
            count("*").alias("uses"),
            F.min("position").alias("first_position"),
        )
        counts = (zeroifnull(name).alias(name) for name in ("taken", "uses"))
        return self._laid.join(usage_stats, "row", "left").select(
            "row_key.doc_id", "size", "source_size", "target", *counts, "first_position"
        )


def _order_by_position(samples: DataFrame, *extra_cols: Column) -> DataFrame:
    output_cols = ["position", "row_key.doc_id", "key.source", "epoch", "time", "words"]
    return samples.select(*output_cols, *extra_cols).orderBy("position")


def _compute_source_weights(doc_sizes: DataFrame, schedule: Column) -> DataFrame:
    """Compute each source's schedule ``knots``, cumulative ``areas`` and overall weight."""
    sizes = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), lit(1).alias("one")
    )
    numbered = _with_prefix_sums(sizes, [], ["key"], source_no="one").select(
        "*", "key.source"
    )

    weights, knots = col("given"), col("knots")
    is_valid = (size(weights) > 0) & forall(
        weights, lambda weight: weight.between(0, 1e100)
    )
    validation_error = raise_error(
        "a schedule needs weights, all finite and none negative"
    )
    padded_weights = when(size(weights) == 1, concat(weights, weights)).otherwise(
        weights
    )

    def add_segment(areas: Column, end: Column) -> Column:
        return array_append(
            areas, element_at(areas, -1) + (knots[end - 1] + knots[end]) / 2
        )

    num_segments = size(knots) - 1
    areas = aggregate(sequence(lit(1), num_segments), array(lit(0.0)), add_segment)
    return (
        numbered.withColumn("given", schedule.cast("array<double>"))
        .withColumn("knots", when(is_valid, padded_weights).otherwise(validation_error))
        .select("key", "source_size", "knots", areas.alias("areas"))
        .withColumn("weight", element_at("areas", -1) / num_segments)
    )


def _with_word_targets(
    sources: DataFrame, percent: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a shared level, up to a cap.

    Sources saturate in order of cap / weight. Fixing the first k at their caps and allocating the
    remaining budget by weight gives a lower bound on the level, which is exact for the right k. The
    level is therefore the maximum over all k, so no iterative redistribution is needed.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    sources = materialize_to_parquet(sources.withColumn("ceiling", cap))
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    active_sources = sources.filter(weight > 0).withColumn("reach", cap / weight)
    ranked = _with_prefix_sums(
        active_sources, [], ["reach", "key"], held="ceiling", spent="weight"
    )
    remaining = (total_words or 0) * percent / 100 - col("held")
    (level,) = ranked.agg(
        F.max(remaining / greatest((total_weight or 0) - col("spent"), weight))
    ).first()
    return sources.withColumn("target", least(weight * (level or 0), cap)).drop(
        "ceiling"
    )


def _schedule_document_copies(doc_offsets: DataFrame, max_epochs: int) -> DataFrame:
    """Explode documents into samples with a per-source ``start`` offset, ``words`` and ``time``."""
    target_words = F.round("target").cast("long")
    start = col("start")
    words = col("words")
    area = (start + words / 2) / target_words * element_at("areas", -1)
    knots, segment = col("knots"), col("segment")
    # Solve for x within the segment: residual = w0 * x + (w1 - w0) * x * x / 2.
    w0 = knots[segment]
    w1 = knots[segment + 1]
    residual = col("area") - col("areas")[segment]
    weight_at_x = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * residual, lit(0.0)))
    time = (segment + 2 * residual / (w0 + weight_at_x)) / (size(knots) - 1)
    return (
        doc_offsets.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("start", col("epoch") * col("source_size") + col("offset"))
        .withColumn("words", least("size", target_words - start))
        .filter(words > 0)
        .withColumn("area", area)
        .withColumn(
            "segment",
            size(F.filter("areas", lambda cum_area: cum_area < col("area"))) - 1,
        )
        .select(
            "row",
            "row_key",
            "key",
            "size",
            "epoch",
            "start",
            "words",
            time.alias("time"),
        )
    )


def _with_prefix_sums(
    df: DataFrame, keys: list[str], order_by: list[str], **sum_cols: str
) -> DataFrame:
    """Add exclusive prefix sums within each group, along with each row's ``block``.

    A range sort splits the rows into evenly sized blocks, which are materialized so that both reads
    see the same partitioning. Sums are computed within each block, then offset by the group's total
    from earlier blocks.
    """
    blocks = materialize_to_parquet(
        df.orderBy(*keys, *order_by).withColumn("block", spark_partition_id())
    )
    preceding_blocks, preceding_rows = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (
            Window.partitionBy(*keys).orderBy("block"),
            Window.partitionBy(*keys, "block").orderBy(*order_by),
        )
    )
    carry_cols = {name: f"carried_{name}" for name in sum_cols}
    block_offsets = (
        blocks.groupBy(*keys, "block")
        .agg(
            *(
                F.sum(column).alias(carry_cols[name])
                for name, column in sum_cols.items()
            )
        )
        .withColumns(
            {
                carry: F.sum(carry).over(preceding_blocks)
                for carry in carry_cols.values()
            }
        )
        .dropna()
    )
    prefix_sums = (
        (
            zeroifnull(F.sum(column).over(preceding_rows))
            + zeroifnull(carry_cols[name])
        ).alias(name)
        for name, column in sum_cols.items()
    )
    # Only a block's first group can start earlier, so this broadcasts at most one row per partition.
    joined = blocks.join(broadcast(block_offsets), [*keys, "block"], "left")
    return joined.select(*blocks.columns, *prefix_sums)
