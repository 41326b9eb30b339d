"""A log-bilinear language model over word ids, trained with noise-contrastive estimation (NCE).

Each context word's embedding is multiplied by a position-specific matrix, and the results are
summed into a predicted vector. Its dot product with a word's output embedding scores how much more
likely the word is in this context than under the unigram prior (Mnih and Hinton, 2007; Mnih and
Teh, 2012). The softmax is class-factored: a word's probability is its class probability times its
probability within the class. Exact normalisation then takes two small matrix multiplications
instead of one over the whole vocabulary (Baltescu and Blunsom, 2015).
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from math import isqrt
from typing import Self

import numpy as np

from milepost.llm.recurrent import sigmoid
from milepost.llm.words import lengths_to_offsets, enumerate_runs, iter_equal_runs

# A group is a set of same-class tokens that share noise samples. Each SGD step uses several groups.
_GROUP_SIZE = 32
_NUM_NOISE_SAMPLES = 8
_GROUPS_PER_STEP = 64
_TOKENS_PER_MATMUL = 768

# Scale gradients down above this mean squared norm, or highly repetitive text can cause divergence.
_GRADIENT_CLIP_THRESHOLD = 4
# Caps a row's update at this fraction of its mean gradient, however often it occurs in a step.
_MAX_UPDATE_NORM = 0.5


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model with fixed unigram ``priors`` and one matrix of learned weights, ``rows``.

    ``priors`` is indexed by (class, word within class). The last component of a predicted vector is
    always 1, so the last component of an output embedding acts as its bias.
    """

    priors: np.ndarray
    rows: np.ndarray
    context_words: int

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context_words: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that gives word ``i`` probability ``unigram[i]`` in any context."""
        class_size = isqrt(len(unigram) - 1) + 1
        priors = np.pad(unigram, (0, -len(unigram) % class_size)).reshape(
            -1, class_size
        )
        weights = [
            np.random.default_rng(seed).normal(0, 0.1, (priors.size, dimensions)),
            np.zeros((priors.size + len(priors), dimensions)),
            np.tile(np.eye(dimensions), (context_words, 1)) / np.sqrt(context_words),
        ]
        return cls(priors, np.concatenate(weights, dtype=np.float32), context_words)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural log-probability of each target given its context words."""
        _, word_emb, class_emb, _ = self._tables()
        class_priors = self.priors.sum(1)
        class_size = self.priors.shape[1]
        target_classes = (targets // class_size).astype(np.uint16)
        order = np.argsort(target_classes, kind="stable")
        log_probs = np.empty(len(targets))
        for start, end in iter_equal_runs(target_classes[order]):
            class_id = int(target_classes[order[start]])
            member_emb = word_emb[class_id * class_size : (class_id + 1) * class_size]
            member_priors = self.priors[class_id] / class_priors[class_id]
            for batch_start in range(start, end, _TOKENS_PER_MATMUL):
                idx = order[batch_start : min(batch_start + _TOKENS_PER_MATMUL, end)]
                _, predicted = self._predict(contexts.take(idx, 0))
                class_logp = _log_softmax(
                    predicted, class_emb, class_priors, target_classes[idx]
                )
                word_logp = _log_softmax(
                    predicted, member_emb, member_priors, targets[idx] % class_size
                )
                log_probs[idx] = class_logp + word_logp
        return log_probs

    def train(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        lr: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one epoch of stochastic gradient descent, updating the weights in place."""
        input_emb, word_emb, class_emb, position_weights = self._tables()
        class_size = self.priors.shape[1]
        groups = rng.permutation(_group_by_class(targets // class_size, rng))
        class_noise, word_noise = self._noise(targets[groups[:, 0]] // class_size, rng)
        for batch_start in range(0, len(groups), _GROUPS_PER_STEP):
            batch = slice(batch_start, batch_start + _GROUPS_PER_STEP)
            idx = groups[batch]
            mask = (idx >= 0).astype(np.float32)
            batch_contexts = contexts.take(idx.ravel(), 0)
            labels = targets.take(idx)
            context_emb, predicted = self._predict(batch_contexts)
            predicted = predicted.reshape(*idx.shape, -1)
            grad = _contrastive_step(
                predicted, mask, class_emb, labels // class_size, class_noise[batch], lr
            )
            grad += _contrastive_step(
                predicted, mask, word_emb, labels, word_noise[batch], lr
            )
            grad = grad.reshape(idx.size, -1)
            grad[:, -1] = 0
            grad /= max(1, np.vdot(grad, grad) / idx.size / _GRADIENT_CLIP_THRESHOLD)
            _apply_gradients(input_emb, batch_contexts, grad @ position_weights.T, lr)
            position_weights += lr / idx.size * (context_emb.T @ grad)

    def combine(
        self, mean_model: Self, num_replicas: int, num_tokens: float, lr: float
    ) -> Self:
        """Merge the updates of replicas that split ``num_tokens`` and averaged to ``mean_model``.

        Averaging is correct for a frequent token, on which every replica has converged. Each
        replica sees few examples of a rare token, so those small updates must be summed instead.
        In between, the sum is damped much like repeated occurrences of a token within one step.
        """
        scaled_counts = lr * num_tokens * np.tile(self.priors.ravel(), 2)
        scale = np.ones((len(self.rows), 1), np.float32)
        scale[: len(scaled_counts), 0] = (scaled_counts + num_replicas) / (
            scaled_counts + 1
        )
        return replace(self, rows=self.rows + scale * (mean_model.rows - self.rows))

    def _tables(self) -> list[np.ndarray]:
        """Return views of the input, word output and class embeddings and the position matrices."""
        vocab_size = self.priors.size
        num_classes = len(self.priors)
        offsets = (
            0,
            vocab_size,
            2 * vocab_size,
            2 * vocab_size + num_classes,
            len(self.rows),
        )
        return [self.rows[start:end] for start, end in pairwise(offsets)]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        input_emb, _, _, position_weights = self._tables()
        context_emb = input_emb.take(contexts, 0).reshape(len(contexts), -1)
        predicted = context_emb @ position_weights
        predicted[:, -1] = 1
        return context_emb, predicted

    def _noise(
        self, class_ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each group, sample noise classes from the priors and noise words from its class."""
        class_size = self.priors.shape[1]
        cdf = np.append(0, np.cumsum(self.priors))
        low = cdf[class_ids * class_size, None]
        high = cdf[(class_ids + 1) * class_size, None]
        class_draws, word_draws = rng.random((2, len(class_ids), _NUM_NOISE_SAMPLES))
        quantiles = np.stack([class_draws * cdf[-1], low + word_draws * (high - low)])
        samples = np.searchsorted(cdf[1:-1], quantiles, "right")
        return samples[0] // class_size, samples[1]


def _log_softmax(
    predicted: np.ndarray,
    output_emb: np.ndarray,
    priors: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    logits = output_emb @ predicted.T
    logits -= logits.max(0)
    label_logits = logits[labels, np.arange(len(labels))] + np.log(priors[labels])
    return label_logits - np.log(priors.astype(np.float32) @ np.exp(logits, out=logits))


def _scale_rows(vectors: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each vector by its factor. For short vectors this is faster than broadcasting."""
    return np.einsum("...d,...->...d", vectors, factors)


def _group_by_class(class_ids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Shuffle token indices into fixed-size rows of one class each, padded with -1."""
    shuffled = rng.permutation(len(class_ids))
    counts = np.bincount(class_ids)
    offsets = lengths_to_offsets(counts + -counts % _GROUP_SIZE)
    class_idx, idx_in_class = enumerate_runs(counts)
    groups = np.full(offsets[-1], -1)
    class_order = np.argsort(class_ids.astype(np.uint16)[shuffled], kind="stable")
    groups[offsets[class_idx] + idx_in_class] = shuffled[class_order]
    return groups.reshape(-1, _GROUP_SIZE)


def _contrastive_step(
    predicted: np.ndarray,
    mask: np.ndarray,
    output_emb: np.ndarray,
    labels: np.ndarray,
    noise: np.ndarray,
    lr: float,
) -> np.ndarray:
    """Apply one NCE update to ``output_emb`` and return the ascent gradient for ``predicted``.

    Noise is sampled from the priors, so the priors cancel out of the data-versus-noise odds.
    """
    logit_offset = np.float32(-np.log(_NUM_NOISE_SAMPLES))
    pos_emb = output_emb.take(labels, 0)
    neg_emb = output_emb.take(noise, 0)
    pos_error = mask * (
        1 - sigmoid(np.einsum("gtd,gtd->gt", predicted, pos_emb) + logit_offset)
    )
    neg_error = _scale_rows(
        sigmoid(predicted @ np.ascontiguousarray(neg_emb.mT) + logit_offset), mask
    )
    grads = np.concatenate(
        [_scale_rows(predicted, pos_error), -(neg_error.mT @ predicted)], 1
    )
    _apply_gradients(output_emb, np.concatenate([labels, noise], 1), grads, lr)
    return _scale_rows(pos_emb, pos_error) - neg_error @ neg_emb


def _apply_gradients(
    weights: np.ndarray, row_ids: np.ndarray, grads: np.ndarray, lr: float
) -> None:
    """Scatter-add gradients, damping rows that occur often in a step to prevent overshooting."""
    row_ids = row_ids.ravel()
    row_lrs = (lr / (1 + lr / _MAX_UPDATE_NORM * np.bincount(row_ids)[row_ids])).astype(
        np.float32
    )
    updates = _scale_rows(grads.reshape(len(row_ids), -1), row_lrs)
    # np.add.at is only fast in one dimension, and not with the dtype of an unpickled array.
    # Viewing two adjacent floats as one complex number halves the number of scatter operations.
    view_dtype = np.float32 if weights.shape[1] % 2 else np.complex64
    for column, values in zip(weights.view(view_dtype).T, updates.view(view_dtype).T):
        np.add.at(column, row_ids, values)
