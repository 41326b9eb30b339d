"""Toxicity scoring with a bidirectional recurrent network with attention.

Each word is represented by a word embedding concatenated with its pooled character n-gram
embeddings, so that unseen variants of an insult are recognised. The network scores all overlapping
windows of a text, and the text's score is the maximum window score. Labels are per document, so
training backpropagates through the window that currently scores highest.

The network is fitted on a bounded sample and then broadcast. It has a fixed size of about 34 MB.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from milepost.llm.documents import select_id_and_text, row_key, store_step
from milepost.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from milepost.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    Words,
    lengths_to_offsets,
    enumerate_runs,
    flatten_bytes,
    shingle_hashes,
    iter_text_chunks,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

# N-grams are taken over UTF-8 bytes, with a space marking each word boundary.
_NGRAM_MASKS = np.array([2 ** (8 * length) - 1 for length in range(4, 9)], np.uint64)
_TABLE_BITS = 20
_EMBEDDING_DIM = 8
_HIDDEN_DIM = 12
_WORD_DROPOUT = 0.5
_MIN_SPELLING_WEIGHT = 0.3
_WINDOWS_PER_BATCH = 512
_SKETCH_SHINGLES = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    For each label, at most ``sample_documents`` whole texts totalling at most ``sample_bytes`` are
    collected to the driver, selected by text hash.
    """

    sample_documents: int = 2_500
    sample_bytes: int = 6 * 2**20
    steps: int = 240
    toxic_per_step: int = 8
    clean_per_step: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.02
    seed: int = 0


class _ModelInputs:
    """Tokenized texts: sliding windows of words, and embedding indices for each distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = Words.split(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
        self.word_rows = _hash_to_buckets(self.words.vocabulary_hashes())
        # Zero-pad each word so that an n-gram running past its end does not read the next word.
        padded = pc.binary_join_element_wise(
            b" ", self.words.vocabulary, b" \0\0\0\0\0\0", b""
        )
        data, self._starts = flatten_bytes(padded)
        self._eight_bytes = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
        # Number of start positions for the shortest n-gram, including the two boundary spaces.
        self._places = np.maximum(
            pc.binary_length(self.words.vocabulary).to_numpy() - 1, 1
        )

    def ngrams(self, codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the embedding indices for each n-gram length, and the position count per word."""
        counts = self._places[codes]
        word_idx, position = enumerate_runs(counts)
        packed_bytes = self._eight_bytes[self._starts[codes][word_idx] + position]
        return [_hash_to_buckets(packed_bytes & mask) for mask in _NGRAM_MASKS], counts

    def windows(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes shaped (step, window), padded with -1, and each window's text index."""
        lengths = self.words.lengths[text_ids]
        extra_windows = -(-np.maximum(lengths - WINDOW_WORDS, 0) // WINDOW_STRIDE)
        text_idx, window_idx = enumerate_runs((lengths > 0) + extra_windows)
        position = window_idx * WINDOW_STRIDE + np.arange(WINDOW_WORDS)[:, None]
        codes = self.words.codes.take(
            self.words.bounds[text_ids][text_idx] + position, mode="clip"
        )
        return np.where(position < lengths[text_idx], codes, -1), text_idx


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``embeddings`` of words and character n-grams, and the network's ``weights``."""

    embeddings: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        inputs = _ModelInputs(texts)
        vectors = self._vectors(inputs, np.arange(len(inputs.word_rows)))
        windows, text_idx = inputs.windows(np.arange(len(texts)))
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, text_idx, self._logits(vectors, windows))
        return np.exp(-np.logaddexp(0, -max_logits))

    def learn(
        self,
        inputs: _ModelInputs,
        text_ids: np.ndarray,
        is_toxic: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> Weights:
        """Update the embeddings in place from one mini-batch and return the weight gradients."""
        codes, text_idx = inputs.windows(text_ids)
        unique_codes, windows = _reindex_codes(codes)
        logits = self._logits(self._vectors(inputs, unique_codes), windows)
        top_idx = np.lexsort((-logits, text_idx))[
            np.searchsorted(text_idx, np.arange(len(text_ids)))
        ]

        unique_codes, windows = _reindex_codes(codes[:, top_idx])
        # Word dropout: some words must be recognised from down-weighted character n-grams alone.
        mask = np.ones((len(unique_codes) + 1, 2 * _EMBEDDING_DIM), np.float32)
        dropped = np.flatnonzero(rng.random(len(mask)) < _WORD_DROPOUT)
        mask[dropped, :_EMBEDDING_DIM] = 0
        mask[dropped, _EMBEDDING_DIM:] = rng.uniform(
            _MIN_SPELLING_WEIGHT, 1, (len(dropped), 1)
        )
        forward = self._pass(self._vectors(inputs, unique_codes) * mask, windows)
        errors = (sigmoid(forward.logits) - is_toxic).astype(np.float32)
        weight_grads, input_grads = forward.gradients(errors / len(text_ids))

        deltas = np.zeros((len(unique_codes) + 1, 2 * _EMBEDDING_DIM), np.float32)
        np.add.at(deltas, windows, -learning_rate * input_grads.mT)
        deltas *= mask
        ngram_indices, counts = inputs.ngrams(unique_codes)
        ngram_deltas = np.repeat(
            deltas[:-1, _EMBEDDING_DIM:] * _pooling_weights(counts), counts, 0
        )
        for indices in ngram_indices:
            np.add.at(self.embeddings, indices, ngram_deltas)
        np.add.at(
            self.embeddings,
            inputs.word_rows[unique_codes],
            deltas[:-1, :_EMBEDDING_DIM],
        )
        return weight_grads

    def _vectors(self, inputs: _ModelInputs, codes: np.ndarray) -> np.ndarray:
        """Return an input vector for each word code, followed by a zero vector for padding."""
        ngram_indices, counts = inputs.ngrams(codes)
        position_sums = sum(
            self.embeddings.take(indices, 0) for indices in ngram_indices
        )
        vectors = np.zeros((len(codes) + 1, 2 * _EMBEDDING_DIM), np.float32)
        vectors[:-1, :_EMBEDDING_DIM] = self.embeddings.take(inputs.word_rows[codes], 0)
        ngram_sums = np.add.reduceat(position_sums, lengths_to_offsets(counts)[:-1])
        vectors[:-1, _EMBEDDING_DIM:] = ngram_sums * _pooling_weights(counts)
        return vectors

    def _pass(self, vectors: np.ndarray, windows: np.ndarray) -> ForwardPass:
        return ForwardPass(
            self.weights,
            np.ascontiguousarray(vectors.take(windows, 0).mT),
            windows >= 0,
        )

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = self._pass(vectors, windows[:, batch]).logits
        return logits


def _pooling_weights(counts: np.ndarray) -> np.ndarray:
    return (1 / np.sqrt(counts, dtype=np.float32))[:, None]


def _reindex_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word codes and the windows as indices into them. Padding stays -1."""
    unique_codes, inverse = np.unique(np.append(codes, -1), return_inverse=True)
    return unique_codes[1:], inverse[:-1].reshape(codes.shape) - 1


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network to ``labels`` (``doc_id``, ``toxic``) using only the document text.

    Labels other than 0 and 1, labels without a document and texts without words are ignored.
    An id with conflicting labels counts as toxic. If either class has no examples, training is
    skipped and the model scores every text 0.
    """
    rng = np.random.default_rng(config.seed)
    texts, is_toxic = _deduplicate_sample(_sample_training_data(docs, labels, config))
    weights = init_weights(2 * _EMBEDDING_DIM, _HIDDEN_DIM, rng)
    model = ToxicityModel(
        np.zeros((2**_TABLE_BITS, _EMBEDDING_DIM), np.float32), weights
    )
    if is_toxic.all() or not is_toxic.any():
        weights["output_bias"][:] = -np.inf
        return model

    inputs = _ModelInputs(texts)
    # Tokenizing the sample allocates several times its size, which Arrow would otherwise retain.
    pa.default_memory_pool().release_unused()
    model.embeddings[:, 0] = _compute_log_count_ratios(inputs, is_toxic)
    optimiser = Adam(weights)
    strata = [(is_toxic, config.toxic_per_step), (~is_toxic, config.clean_per_step)]
    for step in range(config.steps):
        batch_ids = np.concatenate(
            [rng.choice(np.flatnonzero(mask), n) for mask, n in strata]
        )
        decay = 1 - step / config.steps
        embedding_rate = config.embedding_rate * decay
        gradients = model.learn(
            inputs, batch_ids, is_toxic[batch_ids], embedding_rate, rng
        )
        optimiser.step(gradients, config.learning_rate * decay)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per input row. Null or wordless texts score 0.

    Duplicate rows are preserved, and empty input gives empty output. Every window is scored.
    """
    score_fn = partial(_score_batches, _shared(docs, model))
    return select_id_and_text(docs).mapInArrow(score_fn, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    # Python workers cannot handle every column name, so rename all but ``text`` by position.
    names = (
        "text" if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
    )
    renamed = docs.toDF(*names)
    filter_fn = partial(_filter_below_threshold, threshold, _shared(docs, model))
    return renamed.mapInArrow(filter_fn, renamed.schema).toDF(*docs.columns)


def _shared(docs: DataFrame, model: ToxicityModel) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(vars(model))


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = ToxicityModel(**shared.value)
    for chunk in iter_text_chunks(batches):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])}
        )


def _filter_below_threshold(
    threshold: float, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = ToxicityModel(**shared.value)
    for chunk in iter_text_chunks(batches):
        yield chunk.filter(model.scores(chunk["text"]) < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a sample selected by key and size, so no unsampled text is shuffled or collected."""
    texts = select_id_and_text(docs).select(row_key(), "text")
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labelled = (
        texts.select("row_key", "row_key.doc_id", octet_length("text").alias("bytes"))
        .filter(col("bytes").between(1, config.sample_bytes))
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
        )
        .groupBy("toxic", "row_key.text_hash", "bytes")
        .agg(F.min("row_key").alias("row_key"))
    )
    labelled = store_step(labelled)
    clean, toxic = (
        labelled.filter(col("toxic") == label)
        .sort("text_hash")
        .limit(config.sample_documents)
        for label in (0, 1)
    )
    sampled_keys = (
        clean.union(toxic)
        .withColumn(
            "so_far",
            F.sum("bytes").over(Window.partitionBy("toxic").orderBy("text_hash")),
        )
        .filter(col("so_far") <= config.sample_bytes)
    )
    sample = texts.join(broadcast(sampled_keys), "row_key").select(
        "text_hash", "toxic", "text"
    )
    return (
        sample.distinct()
        .toArrow()
        .sort_by([("text_hash", "ascending"), ("toxic", "ascending")])
    )


def _deduplicate_sample(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return texts and labels without near-duplicates, which make neutral words look predictive."""
    seen, keep_mask = {0: set(), 1: set()}, []
    for chunk in iter_text_chunks(sample.to_batches()):
        words = Words.split(chunk["text"], LOWERCASE_NO_PUNCTUATION_TABLE)
        hashes = words.hashes()
        for label, (start, end) in zip(
            chunk["toxic"].to_pylist(), pairwise(words.bounds)
        ):
            shingles = shingle_hashes(hashes[start:end], np.clip(end - start, 1, 5))
            sketch = set(np.sort(shingles)[:_SKETCH_SHINGLES].tolist())
            keep_mask.append(2 * len(sketch & seen[label]) < len(sketch))
            seen[label] |= sketch
    deduplicated = sample.take(np.flatnonzero(keep_mask))
    return deduplicated["text"].combine_chunks(), deduplicated["toxic"].to_numpy() == 1


def _compute_log_count_ratios(inputs: _ModelInputs, is_toxic: np.ndarray) -> np.ndarray:
    """Compute a smoothed log ratio of toxic to clean document frequency for each hash bucket.

    With this initialisation, the network finds a long text's few predictive words in a few steps.
    """
    doc_freq = np.zeros((2, 2**_TABLE_BITS), np.float32)
    for label, (start, end) in zip(is_toxic.tolist(), pairwise(inputs.words.bounds)):
        codes = inputs.words.codes[start:end]
        doc_freq[
            int(label), np.append(inputs.word_rows[codes], inputs.ngrams(codes)[0])
        ] += 1
    # Add a pseudocount of 2 to the class-balanced counts so rare buckets do not get extreme ratios.
    ratio = (doc_freq[1] + 2) / (doc_freq[0] * (is_toxic.sum() / (~is_toxic).sum()) + 2)
    return np.maximum(np.log(ratio / 2), 0)
