"""Tests for language model normalisation, context sensitivity and exact token counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.bilinear import LogBilinear
from milepost.llm.language_model import (
    END,
    FIRST_WORD,
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tests.results import to_row_counts, rows

SMALL_TRAINING_CONFIG = TrainingConfig(
    network_words=30, head_words=40, learning_rate=0.3, group_tokens=80_000, waves=2
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def make_sequential_text(rng, length):
    """Generate text where each word usually determines the next, plus a few rare words."""
    word_ids = [rng.randrange(20)]
    while len(word_ids) < length:
        word_ids.append(
            (word_ids[-1] + 1) % 20 if rng.random() < 0.9 else rng.randrange(20)
        )
    return (
        " ".join(f"W{word_id}" for word_id in word_ids) + " " + random_text(rng, 3, 200)
    )


RNG = random.Random(8)
TRAINING_ROWS = [
    *((n, make_sequential_text(RNG, 300)) for n in range(1500)),
    *EDGE_CASE_ROWS,
]
LONG_WORD = "long" * 50
TRAINING_ROWS += [(n, f"{LONG_WORD} qu{n}ly " * 5) for n in range(2000, 2600)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents(spark, TRAINING_ROWS), SMALL_TRAINING_CONFIG
    )


def test_scores_match_per_token_reference(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    ranked_words = sorted(counts.keys() - {b""}, key=lambda word: (-counts[word], word))
    vocab = {
        word: rank
        for rank, word in enumerate(
            [b"", *ranked_words[: SMALL_TRAINING_CONFIG.network_words]]
        )
    }
    assert LONG_WORD.encode() in vocab

    def encode_token(token):
        spelling_class = model.symbols.of(pa.array([token]), np.array([len(counts)]))[0]
        return vocab.get(token, spelling_class)

    class_counts = Counter()
    for word in counts.keys() - vocab.keys():
        class_counts[encode_token(word)] += counts[word] + 1

    doc_rows = [
        *EDGE_CASE_ROWS,
        (1, make_sequential_text(RNG, 50) + " never-seen"),
        (2, random_text(RNG, 300, 400)),
    ]
    doc_rows.append((3, f"{LONG_WORD} qu2001ly {LONG_WORD}long"))
    expected = []
    for doc_id, text in doc_rows:
        doc_tokens, context, score = (
            tokens(text),
            [END] * SMALL_TRAINING_CONFIG.context_words,
            0.0,
        )
        for token in doc_tokens:
            symbol = encode_token(token)
            score += model.network.log_probabilities(
                np.array([context]), np.array([symbol])
            )[0]
            if token not in vocab:
                score += math.log((counts[token] + 1) / (class_counts[symbol] + 1))
            context = [symbol, *context[:-1]]
        base_score = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in doc_tokens
        )
        num_known = sum(token in counts for token in doc_tokens)
        expected.append(
            (doc_id, len(doc_tokens), num_known, base_score, score / math.log(10))
        )

    actual = score_texts(make_documents(spark, doc_rows), model).collect()
    assert len(actual) == len(expected)
    sorted_results = (
        sorted(result, key=lambda row: str(row[:3])) for result in (actual, expected)
    )
    for row, expected_row in zip(*sorted_results):
        assert row[:3] == expected_row[:3]
        assert row.base_score == pytest.approx(expected_row[3], rel=1e-12)
        assert row.score == pytest.approx(expected_row[4], rel=1e-5)


def test_conditional_probabilities_sum_to_one(model):
    all_symbols = np.arange(FIRST_WORD + model.symbols.words + model.symbols.classes)
    for context in np.random.default_rng(0).integers(len(all_symbols), size=(20, 3)):
        contexts = np.tile(context, (len(all_symbols), 1))
        total = np.exp(model.network.log_probabilities(contexts, all_symbols)).sum()
        assert total == pytest.approx(1, abs=1e-5)


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    ordered = make_sequential_text(RNG, 600_000).split()
    shuffled = RNG.sample(ordered, len(ordered))
    docs_df = make_documents(spark, [(1, " ".join(ordered)), (2, " ".join(shuffled))])
    ordered_row, shuffled_row = score_texts(docs_df, model).sort("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 2 * ordered_row.score


def test_context_distinguishes_equally_rare_words(spark, model):
    texts = [f"{LONG_WORD} {word} " * 5 for word in ("qu-unseen-ly", "ba-unseen-ba")]
    likely_row, unlikely_row = sorted(
        score_texts(make_documents(spark, [*enumerate(texts)]), model).collect()
    )
    assert likely_row.base_score == unlikely_row.base_score
    assert likely_row.score > unlikely_row.score + 1


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_language_model(
        make_documents(spark, TRAINING_ROWS).repartition(64), SMALL_TRAINING_CONFIG
    )
    assert repartitioned_model.network.rows == pytest.approx(
        model.network.rows, abs=1e-4
    )


def test_untrained_network_matches_unigram_model():
    unigram = np.array([0.4, 0.3, 0.15, 0.1, 0.05])
    network = LogBilinear.untrained(unigram, context_words=2, dimensions=4, seed=0)
    log_probs = network.log_probabilities(np.ones((5, 2), int), np.arange(5))
    assert np.exp(log_probs) == pytest.approx(unigram)


@pytest.mark.parametrize("spread", [0.1, 1.5, 30])
def test_probabilities_stay_normalised_with_large_weights(spread):
    network = LogBilinear.untrained(
        np.full(25, 0.04), context_words=2, dimensions=4, seed=0
    )
    network.rows[:] = np.random.default_rng(0).normal(0, spread, network.rows.shape)
    log_probs = network.log_probabilities(np.ones((25, 2), int), np.arange(25))
    assert np.isfinite(log_probs).all()
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("dimensions", [7, 8])
def test_learns_short_word_cycle_without_diverging(dimensions):
    network = LogBilinear.untrained(np.full(4, 0.25), 1, dimensions, seed=0)
    context_ids = np.arange(200_000) % 4
    network.train(
        context_ids[:, None], (context_ids + 1) % 4, 0.3, np.random.default_rng(0)
    )
    assert (
        np.exp(network.log_probabilities(context_ids[:4, None], context_ids[1:5])).min()
        > 0.5
    )


def test_fits_and_scores_empty_corpus(spark):
    empty_df = make_documents(spark, [])
    model = fit_language_model(empty_df)
    assert score_texts(empty_df, model).isEmpty()
    assert rows(
        score_texts(make_documents(spark, [(1, "a b")]), model)
    ) == to_row_counts((1, 3, 0, 0.0, 0.0))
