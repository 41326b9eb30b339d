"""Test the recurrent network's gradients and insult detection at any position in unseen text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import toxicity
from milepost.llm.recurrent import ForwardPass, init_weights
from milepost.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, words
from tests.results import to_row_counts, rows

FAST_TRAINING_CONFIG = TrainingConfig(steps=80)
RNG = random.Random(9)


def insulting(length, endings=("o", "er", "ish", "head")):
    """Generate random text containing two synthetic insults."""
    tokens = words(RNG, length)
    for _ in range(2):
        tokens.insert(
            RNG.randrange(length), RNG.choice(["grulch", "xyphq"]) + RNG.choice(endings)
        )
    return " ".join(tokens)


def create_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    return spark.createDataFrame(table)


TEXTS = [
    (n, random_text(RNG, RNG.randrange(1, 200)) if n % 4 else insulting(90))
    for n in range(600)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (9001, 1),
        (9003, 1),
        (9004, None),
        (9006, 0),
        (9006, 0),
        (None, 1),
        (777_777, 1),
    ]
    docs_df = make_documents(spark, TEXTS + EDGE_CASE_ROWS)
    return fit_toxicity(
        docs_df,
        create_labels_df(spark, LABELS + edge_case_labels),
        FAST_TRAINING_CONFIG,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *zip(weights.values(), weight_grads.values()),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, inputs, mask).logits @ logit_grads - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def compute_reference_score(model, text):
    """Score text with a reference forward pass that processes one window and word at a time."""
    inputs = toxicity._ModelInputs(pa.array([text]))
    weights = model.weights
    vectors = list(model._vectors(inputs, inputs.words.codes))
    padding, logits = vectors.pop(), []

    def iter_hidden_states(window, direction):
        input_weights, recurrent_weights, bias = (
            weights[n][direction] for n in ("input", "recurrent", "gate_bias")
        )
        state = np.zeros(recurrent_weights.shape[1])
        for vector in window:
            input_proj, hidden_proj = np.split(
                input_weights @ vector + bias[:, 0], 3
            ), np.split(recurrent_weights @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    for start in range(0, len(vectors), toxicity.WINDOW_STRIDE):
        unpadded = vectors[start : start + toxicity.WINDOW_WORDS]
        window = unpadded + [padding] * (toxicity.WINDOW_WORDS - len(unpadded))
        hidden_states = np.hstack(
            [
                list(iter_hidden_states(window, 0)),
                list(iter_hidden_states(window[::-1], 1))[::-1],
            ]
        )[: len(unpadded)]
        attention = np.exp(hidden_states @ weights["attention"])
        logits.append(attention / attention.sum() @ hidden_states @ weights["output"])
        if start + toxicity.WINDOW_WORDS >= len(vectors):
            return 1 / (1 + np.exp(-max(logits) - weights["output_bias"][0]))
    return 0


def test_scores_match_reference_implementation(model):
    texts = [
        *(random_text(RNG, length) for length in range(70)),
        *map(insulting, range(1, 70, 4)),
    ]
    expected = [compute_reference_score(model, text) for text in texts]
    assert model.scores(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_generalizes_to_unseen_insult_variants(spark, model):
    texts = [
        insulting(150, ["ling", "ed"]) if n % 2 else random_text(RNG, 150)
        for n in range(300)
    ]
    scores = score_toxicity(
        make_documents(spark, list(enumerate(texts))), model
    ).collect()
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in scores) >= 0.98 * len(
        texts
    )


def test_detects_single_insult_at_any_position_and_at_end_of_long_text(model):
    clean_words = words(RNG, 81)
    long_text = random_text(RNG, 300_000)
    toxic_texts = [
        " ".join([*clean_words[:i], "Grulcher!", *clean_words[i:]])
        for i in range(len(clean_words) + 1)
    ]
    assert model.scores(pa.array([*toxic_texts, f"{long_text} grulcher"])).min() >= 0.5
    assert model.scores(pa.array([" ".join(clean_words), long_text])).max() < 0.5


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (1, insulting(40))])
    scores_df = score_toxicity(docs_df, model)
    assert rows(scores_df.filter("score = 0"), "doc_id") == to_row_counts(
        (9001,), (9002,), (9003,), (None,)
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == to_row_counts(*EDGE_CASE_ROWS)
    assert model.scores(pa.array([None, ""], pa.string())).tolist() == [0, 0]


def test_sample_respects_document_and_byte_limits_without_truncation(spark):
    config = TrainingConfig(sample_documents=20, sample_bytes=10_000)
    sample = toxicity._sample_training_data(
        make_documents(spark, TEXTS), create_labels_df(spark, LABELS), config
    ).to_pylist()
    for label in (0, 1):
        texts = [row["text"] for row in sample if row["toxic"] == label]
        assert 5 < len(texts) <= 20 and sum(map(len, texts)) <= 10_000
        assert set(texts) <= {text for _, text in TEXTS}


@pytest.mark.parametrize("texts, known", [([], []), (TEXTS[:4], LABELS[1:4])])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, texts, known):
    docs_df = make_documents(spark, texts)
    scores_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, create_labels_df(spark, known), FAST_TRAINING_CONFIG),
    )
    assert rows(scores_df) == to_row_counts(*((doc_id, 0.0) for doc_id, _ in texts))
