"""Tests that the Jaccard join's edges and connected components match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from milepost.errors import InvalidRequestError
from milepost.llm import jaccard
from milepost.llm.jaccard import (
    JaccardJoin,
    SimilarityConfig,
    choose_prefix_match_count,
    part_signatures,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    words,
)
from tests.results import to_row_counts, rows


def get_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - size, 0) + 1) if tokens else ()
    return frozenset(tuple(tokens[start : start + size]) for start in starts)


def brute_force_similarity_graph(texts, similarity):
    """Return shingle sets, edges between the first documents with each set, and component IDs."""
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    component_ids, edges = list(range(len(shingle_sets))), {}
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
            if (a, b) == (shingle_sets.index(left), shingle_sets.index(right)):
                edges[a, b] = round(len(left & right) / len(left | right), 9)
    return shingle_sets, edges, component_ids


def make_near_duplicate_texts(seed):
    """Generate near-duplicates via edits, truncation and boilerplate, many near the threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = words(rng, 12)
    cluster_specs = [(70, 90, 5000), (40, 30, 5000), (40, 40, 4)] + [(4, 60, 50)] * 15
    for cluster_size, length, vocab_size in cluster_specs:
        cluster = [words(rng, length, vocab_size)]
        while len(cluster) < cluster_size:
            tokens = list(rng.choice([cluster[0], cluster[-1], rng.choice(cluster)]))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(tokens))
                tokens[pos : pos + rng.randrange(2)] = words(
                    rng, rng.randrange(2), vocab_size
                )
            truncated = tokens[: max(len(tokens) - rng.randrange(8), 5)]
            cluster.append(
                rng.choice(
                    [
                        tokens,
                        tokens,
                        truncated,
                        tokens + boilerplate[: rng.randrange(13)],
                    ]
                )
            )
        texts += [" ".join(tokens) for tokens in cluster[rng.randrange(2) :]]
    texts += ["a", "A ", "a b", "a  B", "b a", "a b c", "a " * 7, "a " * 9, "", ""]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80, tile_postings=7),
        SimilarityConfig(1, 55, max_matches=30),
        SimilarityConfig(2, 100, max_matches=1),
    ],
    ids=str,
)
def test_edges_and_components_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts(similarity.percent)
    shingle_sets, edges, component_ids = brute_force_similarity_graph(texts, similarity)
    join = JaccardJoin(make_documents(spark, list(enumerate(texts))), similarity)
    assert rows(join.components()) == to_row_counts(
        *zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids)
    )
    assert rows(join.pairs()) == to_row_counts(
        *((*pair, score) for pair, score in edges.items())
    )
    classes = (
        (n, shingle_sets.index(shingles) if shingles else n)
        for n, shingles in enumerate(shingle_sets)
    )
    assert rows(join.membership(), "doc_id", "class_id") == to_row_counts(*classes)


def test_handles_edge_cases_long_texts_and_threshold_boundary(spark):
    rng = random.Random(4)
    long_tokens = words(rng, 150_000)
    base_tokens = words(rng, 14)
    extra_rows = [
        (1, " ".join(long_tokens)),
        (2, " ".join(long_tokens[9000:])),
        (None, " ".join(long_tokens[:-50])),
    ]
    # A shingle overlap of 8/10 meets the threshold; 7/9 does not.
    other_tokens = words(rng, 13)
    extra_rows += [
        (n, " ".join(tokens))
        for n, tokens in enumerate(
            [base_tokens, base_tokens[:12], other_tokens, other_tokens[:11]], 3
        )
    ]
    join = JaccardJoin(make_documents(spark, EDGE_CASE_ROWS + extra_rows))
    extra_components = [(1, 1), (2, 1), (None, 1), (3, 3), (4, 3), (5, 5), (6, 6)]
    expected = to_row_counts(
        *((doc_id, doc_id) for doc_id, _ in EDGE_CASE_ROWS), *extra_components
    )
    assert rows(join.components(), "doc_id", "component_id") == expected

    representatives = {
        *EDGE_CASE_ROWS,
        *(row for row in extra_rows if row[0] in (1, 3, 5, 6)),
    }
    assert rows(join.representatives()) == Counter(
        row + ("extra",) * len(CONFLICTING_COLUMNS) for row in representatives
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng, candidate_counts = random.Random(5), []
    base_tokens = words(rng, 200)
    near_duplicates = [
        " ".join([*base_tokens[: n % 200], f"edit{n}", *base_tokens[n % 200 + 1 :]])
        for n in range(1500)
    ]
    original_verify = JaccardJoin._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    docs_df = make_documents(
        spark, list(enumerate([*near_duplicates, random_text(rng, 200)]))
    )
    assert rows(JaccardJoin(docs_df).components(), "component_id") == {
        (0,): 1500,
        (1500,): 1,
    }
    assert sum(candidate_counts) < 2 * len(near_duplicates)


def test_extends_prefix_only_when_it_reduces_candidates():
    assert choose_prefix_match_count(np.full(100, 3), needed=90, limit=6) == 6
    assert (
        choose_prefix_match_count(np.array([2] * 12 + [5000] * 88), needed=90, limit=6)
        == 2
    )
    assert choose_prefix_match_count(np.array([2, 2, 2]), needed=2, limit=6) <= 2


def test_handles_empty_input_and_rejects_invalid_config(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert join.components().isEmpty() and join.representatives().isEmpty()
    with pytest.raises(InvalidRequestError):
        SimilarityConfig(percent=0)


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_threshold_share_part_signature(percent):
    rng = np.random.default_rng(percent)
    for size in range(1, 400):
        union = rng.integers(-(2**63), 2**63, size)
        num_differing = size * (100 - percent) // 100
        for num_missing in (0, num_differing // 2):
            pair = union[num_missing:], union[: size - num_differing + num_missing]
            assert len(
                np.intersect1d(*(part_signatures(s, len(s), percent) for s in pair))
            )


def test_templated_texts_are_matched_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    comparison_counts = []
    count_comparisons = jaccard._comparisons
    monkeypatch.setattr(
        jaccard,
        "_comparisons",
        lambda postings: comparison_counts.append(count_comparisons(postings))
        or count_comparisons(postings),
    )
    bitmasks = [rng.getrandbits(40) for _ in range(500)]
    for num_flips in (1, 2, 3, 3, 4) * 20:
        bitmasks.append(
            rng.choice(bitmasks)
            ^ sum(1 << bit for bit in rng.sample(range(40), num_flips))
        )
    texts = [
        " ".join(
            f"w{i}" + "x" * (i % 5 == 2 and mask >> i // 5 & 1) for i in range(200)
        )
        for mask in bitmasks
    ]
    similarity = SimilarityConfig(3, 90, tile_postings=64)
    _, edges, _ = brute_force_similarity_graph(texts, similarity)
    pairs_df = JaccardJoin(
        make_documents(spark, list(enumerate(texts))), similarity
    ).pairs()
    assert len(edges) >= 70
    assert rows(pairs_df) == to_row_counts(
        *((*pair, score) for pair, score in edges.items())
    )
    prefix_comparisons, signature_comparisons = comparison_counts
    assert signature_comparisons < prefix_comparisons / 40
