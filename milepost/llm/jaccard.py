"""Exact Jaccard similarity self-join over word shingles, using adaptive prefix filtering.

Given a global shingle ordering, two sets that must overlap in ``o`` shingles share at least ``m``
of their first ``size - o + m``. Each document uses the ``m`` with the lowest estimated cost: a
longer prefix means more postings to join, but fewer candidates to verify (Wang, Li and Feng, 2012).

1. Group documents with identical sets into equivalence classes, so duplicates are never compared.
2. Prune classes that have too many unique shingles to reach the threshold with any other class.
3. Sort each remaining set by exact shingle frequency, rarest first, and choose its prefix length.
4. Join on prefix shingles, then verify pairs with enough matches against their full sets.

Texts generated from one template have no rare shingles, so their prefixes match nearly all others.
Where it is cheaper, these *skewed* posting lists are replaced by signatures over partitions of each
set, which match only when many shingles match at once (Arasu, Ganti and Kaushik, 2006).

Shingles are compared by 64-bit hash: for two documents of 10,000 words, the probability that a
collision miscounts a shingle is below 1e-11.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import (
    Store,
    broadcast_if_small,
    select_id_and_text,
    to_keyed_rows,
    passing_steps,
    row_key,
    store_step,
)
from milepost.llm.expressions import count
from milepost.llm.words import (
    LOWERCASE_TABLE,
    Words,
    mix64,
    shingle_hashes,
    iter_text_chunks,
)
from milepost.operators.graphs import connected_components

_LONG_ARRAY_TYPE = pa.list_(pa.int64())
_SIGNATURE_LONGS = 4
_CELLS_PER_PARTITION = 4
_PASSTHROUGH_COLUMNS = ["node", "size", "shared", "signature", "star"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. The other settings only affect performance:
    ``max_matches`` caps the number of prefix matches a document can require, and each posting list
    is joined in tiles of about ``tile_postings`` rows. A list is considered skewed if it has more
    than ``tile_postings / 2`` probe-side postings.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 6
    tile_postings: int = 512

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise InvalidRequestError("the similarity must be from 1 to 100 percent")
        if min(self.shingle_words, self.max_matches, self.tile_postings) < 1:
            raise InvalidRequestError(
                "shingle size, matches and tile size must be positive"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the overlap meets the threshold for these set sizes, using integer math."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent


class JaccardJoin:
    """Similarity self-join over a table of documents. The index is built on construction.

    A null or blank text has no shingles and matches nothing. Each input row is a document, so
    duplicate rows match each other, while sharing an id does not make different texts match. A
    component's id is null only if all its members have null ids. Empty input gives empty results.
    Each text is processed as a single row, which takes about 100 bytes of memory per word.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._docs = docs
        self._similarity = similarity
        texts = select_id_and_text(docs).select(row_key(), "text")
        with passing_steps(docs.sparkSession) as hold:
            summaries = hold(self._describe(texts))
            self._members = store_step(summaries.drop("probes"))
            # One class per distinct non-empty shingle set, with a node id and its minimum row key.
            self._classes = store_step(
                summaries.filter("size > 0")
                .groupBy("digest", "size")
                .agg(F.min("row_key").alias("first"))
                .withColumn("node", monotonically_increasing_id())
            )
            linkable = store_step(self._linkable_classes(summaries))
        self._sets = self._ordered_sets(
            texts.join(broadcast_if_small(linkable), "row_key")
        )

    def membership(self) -> DataFrame:
        """Return ``n_shingles`` and ``class_id`` (minimum id among duplicates) per document."""
        return self._name_members(self._classes).select(
            "doc_id", "n_shingles", col("first.doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of classes with its ``similarity``.

        A near-duplicate cluster has quadratically many pairs; ``components`` needs only a subset.
        """
        edges = self._links_between(
            self._postings.withColumn("star", col("node")), store_step
        )
        labels = self._classes.select("node", "first")
        return (
            edges.join(labels.toDF("node", "one"), "node")
            .join(labels.toDF("partner", "other"), "partner")
            .select(
                least("one", "other")["doc_id"].alias("class_id"),
                greatest("one", "other")["doc_id"].alias("other_class_id"),
                "similarity",
            )
        )

    def components(self) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` (minimum connected id) per document."""
        return self._name_members(self._component_firsts).select(
            "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
        )

    def representatives(self) -> DataFrame:
        """Return one representative input row per component, with all its columns."""
        # Only retained rows that have duplicates need their text shuffled for deduplication.
        dropped_or_duplicated = store_step(
            self._name_members(self._component_firsts)
            .groupBy("row_key", (col("row_key") == col("first")).alias("stays"))
            .count()
            .filter("NOT stays OR count > 1")
        )
        rows = to_keyed_rows(self._docs)
        dup_keys = dropped_or_duplicated.filter("stays")
        deduped = rows.join(
            broadcast_if_small(dropped_or_duplicated.select("row_key")),
            "row_key",
            "anti",
        )
        if not dup_keys.isEmpty():
            dup_rows = rows.join(
                broadcast_if_small(dup_keys.select("row_key")), "row_key", "semi"
            )
            deduped = deduped.union(dup_rows.dropDuplicates(["row_key"]))
        return deduped.select("row.*")

    def _name_members(self, names: DataFrame) -> DataFrame:
        return self._members.join(
            names.select("digest", "first"), "digest", "left"
        ).select(
            "row_key",
            "row_key.doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "row_key").alias("first"),
        )

    def _describe(self, texts: DataFrame) -> DataFrame:
        """Compute each document's set ``size``, 128-bit ``digest`` and sampled probe shingles."""
        key_type = texts.schema["row_key"].dataType.simpleString()
        schema = (
            f"row_key {key_type}, size long, owner long, rest long, probes array<long>"
        )
        summaries = texts.mapInArrow(
            partial(_summarize_shingle_sets, self._similarity), schema
        )
        digest = struct("owner", "rest").alias("digest")
        return summaries.select("row_key", "size", digest, "probes")

    def _linkable_classes(self, summaries: DataFrame) -> DataFrame:
        """Filter out classes whose prefix provably contains only shingles unique to that class.

        Probes cover every shingle in a fixed hash range, so a probe seen in only one class occurs
        in no other. Sampling may fail to prune an isolated class, but never loses a match.
        """
        unique_counts = (
            summaries.select("digest.owner", explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .filter("owner = last_owner")
            .groupBy("owner")
            .agg(F.count("*").alias("own"))
        )
        classes = self._classes.select("digest.owner", "node", "size", "first")
        # The owner column is half of the digest. If two classes collide on it, neither is pruned.
        isolated = (
            classes.groupBy("owner")
            .agg(F.count("*").alias("classes"), F.max("size").alias("size"))
            .join(unique_counts, "owner")
            .filter(col("classes") == 1)
            .filter(
                (col("size") - col("own")) * 100
                < col("size") * self._similarity.percent
            )
        )
        return classes.join(isolated, "owner", "anti").select(
            "node", col("first").alias("row_key")
        )

    def _ordered_sets(self, texts: DataFrame) -> DataFrame:
        """Compute each candidate class's shared ``shingles``, rarest first, and its prefix."""
        with passing_steps(texts.sparkSession) as hold:
            map_args = (
                partial(_emit_shingle_sets, self._similarity),
                "node long, shingles array<long>",
            )
            sets = hold(
                texts.select("node", "text")
                .dropDuplicates(["node"])
                .mapInArrow(*map_args)
            )
            exploded = sets.select(
                "node",
                count("shingles").alias("size"),
                explode("shingles").alias("shingle"),
            )
            shared_counts = hold(
                exploded.groupBy("shingle").count().filter("count > 1")
            )
            schema = (
                "node long, size long, shingles array<long>, matches long, centrality long, "
                "signature array<long>"
            )
            return store_step(
                exploded.join(shared_counts, "shingle")
                .repartition("node")
                .groupBy("node", "size")
                .agg(collect_list(struct("shingle", "count")).alias("shared"))
                .filter(count("shared") * 100 >= col("size") * self._similarity.percent)
                .mapInArrow(partial(_choose_prefixes, self._similarity), schema)
            )

    @property
    def _postings(self) -> DataFrame:
        """Inverted index with one row per prefix shingle. For a pair's first matches, ``reach`` is
        an upper bound on their overlap, combining the length and positional filters."""
        num_shared = count("shingles")
        min_overlap = expr(f"(size * {self._similarity.percent} + 99) div 100")
        prefix = F.slice(
            "shingles", 1, (num_shared - min_overlap + col("matches")).cast("int")
        )
        base_cols = ["node", "size", "matches", "centrality", "signature"]
        skipped = greatest(col("place") + 1 - col("matches"), lit(0))
        return self._sets.select(
            *base_cols,
            num_shared.alias("shared"),
            posexplode(prefix).alias("place", "shingle"),
        ).select(
            *base_cols, "shared", "shingle", (col("shared") - skipped).alias("reach")
        )

    def _candidates(self, matches: DataFrame, **pair_cols: Column) -> DataFrame:
        """Return pairs, keyed by ``pair_cols``, whose postings ``a`` and ``b`` match often enough."""
        max_overlap = least("a.reach", "b.reach")
        return (
            matches.filter(
                self._similarity.is_reached(max_overlap, col("a.size"), col("b.size"))
            )
            .groupBy(
                *(column.alias(name) for name, column in pair_cols.items()),
                least("a.matches", "b.matches").alias("required"),
            )
            .count()
            .filter("count >= required")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        sets = self._sets.select("node", "size", "shingles")
        size = col("size")
        other_size = col("other_size")
        overlap = col("overlap")
        return (
            candidates.select("node", "partner")
            .join(sets, "node")
            .join(sets.toDF("partner", "other_size", "others"), "partner")
            .withColumn("overlap", count(array_intersect("shingles", "others")))
            .filter(self._similarity.is_reached(overlap, size, other_size))
            .selectExpr(
                "node",
                "partner",
                "overlap / (size + other_size - overlap) AS similarity",
            )
        )

    def _stars(self, hold: Store) -> DataFrame:
        """Link each class to the most central class in its prefix's postings, if they are similar.

        This costs one verification per class and groups most near-duplicates into star clusters.
        """
        posting = struct("centrality", "node", "size", "matches", "reach")
        centers = hold(self._postings.groupBy("shingle").agg(F.max(posting).alias("b")))
        matches = self._postings.select("shingle", posting.alias("a")).join(
            centers, "shingle"
        )
        center = struct("b.centrality", "b.node")
        best_centers = (
            self._candidates(
                matches.filter("a.node != b.node"), node=col("a.node"), centre=center
            )
            .groupBy("node")
            .agg(F.max("centre")["node"].alias("partner"))
        )
        return hold(
            self._verified(best_centers).select("node", col("partner").alias("star"))
        )

    def _links_between(self, postings: DataFrame, hold: Store) -> DataFrame:
        """Find all edges between classes in different ``star`` clusters.

        If a pair shares a skewed posting list, both classes get partition signatures, which also
        match. Any other pair has all its matches in the non-skewed lists.
        """
        eligible = self._hopeful(postings, hold)
        is_skewed = 2 * col("seekers") > self._similarity.tile_postings
        skewed = eligible.filter(is_skewed)
        if skewed_cost := _comparisons(skewed):
            part_postings = self._hopeful(hold(self._part_postings(skewed)), hold)
            if _comparisons(part_postings) < skewed_cost:
                pairs = self._matched(eligible.filter(~is_skewed)).union(
                    self._matched(part_postings)
                )
                return self._verified(pairs.select("node", "partner").distinct())
        return self._verified(self._matched(eligible))

    def _hopeful(self, postings: DataFrame, hold: Store) -> DataFrame:
        """Keep postings that can still match, adding their list's ``seekers`` and ``tiles`` counts.

        For each shingle, only postings outside its largest star are on the probe side of the join,
        so pairs within that star are never generated. Long lists are tiled across tasks.
        """
        list_stats = hold(
            postings.groupBy("shingle", "star")
            .agg(F.count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                (F.sum("count") - F.max("count")).alias("seekers"),
                max_by("star", "count").alias("largest"),
                F.min("size").alias("least_size"),
                ceil(F.sum("count") / self._similarity.tile_postings).alias("tiles"),
            )
            .filter("seekers > 0")
        )
        is_probe_side = (col("star") != col("largest")).alias("outside")
        posting = struct(
            *_PASSTHROUGH_COLUMNS, "matches", "reach", is_probe_side
        ).alias("posting")
        return hold(
            postings.join(list_stats, "shingle")
            .filter(
                self._similarity.is_reached(
                    col("reach"), col("size"), col("least_size")
                )
            )
            .select("shingle", "seekers", "tiles", posting)
        )

    def _part_postings(self, skewed: DataFrame) -> DataFrame:
        """Build postings keyed by partition signature for each class in a skewed posting list."""
        signature_fn = partial(part_signatures, percent=self._similarity.percent)

        def compute_signatures(sets: pa.Array, sizes: pa.Array) -> pa.Array:
            shingles = (shingle_set.values.to_numpy() for shingle_set in sets)
            return pa.array(
                map(signature_fn, shingles, sizes.to_pylist()), _LONG_ARRAY_TYPE
            )

        signature = explode(
            arrow_udf(compute_signatures, "array<long>")("shingles", "size")
        )
        return (
            skewed.groupBy("posting.node", "posting.star", "posting.shared")
            .agg(F.max("posting.reach").alias("reach"))
            .join(self._sets, "node")
            .repartition(_num_partitions(skewed), "node")
            .select(
                *_PASSTHROUGH_COLUMNS,
                lit(1).alias("matches"),
                "reach",
                signature.alias("shingle"),
            )
        )

    def _matched(self, hopeful: DataFrame) -> DataFrame:
        """Self-join the eligible postings to generate candidate pairs."""
        probe = hopeful.filter("posting.outside").selectExpr(
            "shingle", "explode(sequence(0, tiles - 1)) AS tile", "posting AS a"
        )
        index = hopeful.selectExpr(
            "shingle", "pmod(xxhash64(posting.node), tiles) AS tile", "posting AS b"
        )
        join_keys = ["shingle", "tile"]
        probe, index = (
            df.repartition(_num_partitions(df), *join_keys) for df in (probe, index)
        )
        matches = (
            probe.join(index, join_keys)
            .filter("NOT b.outside OR a.star < b.star")
            .filter(
                self._similarity.is_reached(
                    _overlap_upper_bound(), col("a.size"), col("b.size")
                )
            )
        )
        # Normalize the pair order, since the class on the probe side varies by shingle.
        pair_cols = {
            "node": least("a.node", "b.node"),
            "partner": greatest("a.node", "b.node"),
        }
        return self._candidates(matches, **pair_cols)

    @cached_property
    def _component_firsts(self) -> DataFrame:
        """Mapping from each class's ``digest`` to the ``first`` document of its component."""
        with passing_steps(self._docs.sparkSession) as hold:
            stars = self._stars(hold)
            edges = self._links_between(
                hold(_with_star_center(self._postings, stars)), hold
            )
            star_edges = _with_star_center(
                _with_star_center(edges, stars, "node", "a"), stars, "partner", "b"
            )
            nested = stars.join(
                stars.select(col("star").alias("node")).distinct(), "node"
            )
            components = connected_components(
                hold(star_edges.select("a", "b").union(nested).distinct())
            )

            isolated_star = when(isnull("component"), col("star")).alias("star")
            grouped = hold(
                _with_star_center(self._classes, stars)
                .join(hold(components).toDF("star", "component"), "star", "left")
                .select(
                    "digest", "first", struct("component", isolated_star).alias("group")
                )
            )
            # Spark only splits a skewed join partition if neither side comes from an aggregate.
            labels = hold(grouped.groupBy("group").agg(F.min("first").alias("first")))
            return store_step(
                grouped.drop("first").join(labels, "group").select("digest", "first")
            )


def _with_star_center(
    df: DataFrame, stars: DataFrame, node: str = "node", output_col: str = "star"
) -> DataFrame:
    """Add each node's star center, defaulting to the node itself if it is not in a star."""
    joined = df.join(stars.toDF(node, output_col), node, "left")
    return joined.withColumn(output_col, coalesce(output_col, node))


def _num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count, since Spark sizes tasks by input rather than compute cost."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _comparisons(hopeful: DataFrame) -> float:
    return hopeful.agg(zeroifnull(F.sum(col("seekers").cast("double")))).first()[0]


def part_signatures(shingles: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Hash partitions of a set so that two sets meeting the threshold share at least one signature.

    Matching sets differ in at most ``d`` shingles, so hashing shingles into ``d // 2 + 1``
    partitions leaves one with at most one difference. That difference falls in a single cell, so
    the partitions are equal once that cell is excluded. ``d`` is derived from a size bucket.
    Matching sets are in the same or adjacent buckets, so each set gets signatures for its own
    bucket and the one below.
    """
    limits = [1, 100 // percent + 1]
    while limits[-1] <= size:
        limits.append(limits[-1] * 100 // percent + 1)
    hashes = mix64(shingles.view(np.uint64))
    signatures = []
    for limit in limits[-2:]:
        num_parts = limit * (100 - percent) // percent // 2 + 1
        cells = np.zeros(num_parts * _CELLS_PER_PARTITION, np.uint64)
        np.add.at(cells, shingles % len(cells), hashes)
        part_sums = cells.reshape(num_parts, -1).sum(1).repeat(_CELLS_PER_PARTITION)
        salts = mix64(np.arange(len(cells), dtype=np.uint64) + np.uint64(limit << 32))
        signatures.append(part_sums - cells + salts)
    return np.concatenate(signatures).view(np.int64)


def choose_prefix_match_count(counts: np.ndarray, needed: int, limit: int) -> int:
    """Return the prefix match count that minimizes the estimated join and verification cost.

    ``counts`` are the frequencies of a set's shared shingles in ascending order, and ``needed`` is
    the minimum overlap for a match. Each prefix shingle joins with one posting per other set that
    contains it. Each candidate consumes ``m`` postings and costs one step per shingle to verify.
    """
    matches = np.arange(1, min(limit, needed) + 1)
    postings = np.cumsum(counts - 1)[len(counts) - needed + matches - 1]
    return int(matches[np.argmin(postings + postings / matches * len(counts))])


def _bitmap_signature(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap with one bit per hash bucket, set if the bucket's shingle count is odd."""
    num_bits = 64 * _SIGNATURE_LONGS
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )


def _overlap_upper_bound() -> Column:
    """Bound the overlap of ``a`` and ``b``: each differing signature bit is an unshared shingle."""
    bit_diffs = (
        f"bit_count(a.signature[{n}] ^ b.signature[{n}])"
        for n in range(_SIGNATURE_LONGS)
    )
    return expr(f"(a.shared + b.shared - ({' + '.join(bit_diffs)})) div 2")


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = Words.split(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    shingles = shingle_hashes(hashes, size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < size:
            sets.append(shingle_hashes(hashes[start:end], max(end - start, 1)))
        else:
            ordered = np.sort(shingles[start : end - size + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
    return sets


def _summarize_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Sample twice the prefix fraction of each set, so that most isolated classes are detected.
    probe_percent = min(2 * (100 - similarity.percent) + 1, 100)
    max_probe_hash = (2**64 - 1) * probe_percent // 100 - 2**63
    for chunk in iter_text_chunks(batches):
        sets = _shingle_sets(chunk["text"], similarity.shingle_words)
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "size": pa.array(map(len, sets), pa.int64()),
                "owner": digests[0::2],
                "rest": digests[1::2],
                "probes": pa.array(
                    [s[s <= max_probe_hash] for s in sets], _LONG_ARRAY_TYPE
                ),
            }
        )


def _emit_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = _shingle_sets(chunk["text"], similarity.shingle_words)
        yield pa.record_batch(
            {"node": chunk["node"], "shingles": pa.array(sets, _LONG_ARRAY_TYPE)}
        )


def _choose_prefixes(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_sets, matches, centralities = [], [], []
        for size, shared in zip(batch["size"].to_pylist(), batch["shared"]):
            shingles, counts = (field.to_numpy() for field in shared.values.flatten())
            order = np.lexsort((shingles, counts))
            min_overlap = -(-size * similarity.percent // 100)
            sorted_sets.append(shingles[order])
            matches.append(
                choose_prefix_match_count(
                    counts[order], min_overlap, similarity.max_matches
                )
            )
            centralities.append(_centrality(counts[order], size))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": batch["size"].cast(pa.int64()),
                "shingles": pa.array(sorted_sets, _LONG_ARRAY_TYPE),
                "matches": pa.array(matches, pa.int64()),
                "centrality": pa.array(centralities, pa.int64()),
                "signature": pa.array(
                    map(_bitmap_signature, sorted_sets), _LONG_ARRAY_TYPE
                ),
            }
        )


def _centrality(counts: np.ndarray, size: int) -> int:
    """Return the number of shingles near the set's median frequency minus the number of others.

    Among near-duplicates the original scores highest: it contains all the common text, without the
    rare shingles introduced by edits or the very frequent ones from added boilerplate.
    """
    median = counts[len(counts) // 2]
    return (
        2 * int(np.count_nonzero((2 * counts > median) & (counts <= 2 * median))) - size
    )
