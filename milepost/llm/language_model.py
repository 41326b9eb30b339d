"""Score texts with a log-bilinear language model trained on the full corpus.

A text is tokenized into words (split on ASCII whitespace, A-Z lowercased) followed by an end token.
The network sees every token as both context and target. The most frequent words get their own
symbols. Every other word is hashed by its prefix and suffix into one of thousands of *spelling
classes*. The network predicts the class, and its probability is divided among its words by exact
add-one smoothed counts, with all unseen words treated as one extra word. The probabilities for any
context therefore sum to one.

Word counts stay in Spark. A bounded head of frequent words is broadcast, and the tail is joined.

Training makes a single pass over the corpus. Rows are hash-partitioned into shards, and the shard
count depends only on the token count, so the model is independent of the input partitioning.
Shards are processed in a few rounds (waves): each shard trains a replica of the network, and the
replicas' updates are merged before the next round.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    length,
    log10,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.llm.bilinear import LogBilinear
from milepost.llm.documents import select_id_and_text, passing_steps, store_step
from milepost.llm.words import (
    LOWERCASE_TABLE,
    Words,
    binary_array,
    enumerate_runs,
    flatten_bytes,
    list_array,
    mix64,
    iter_text_chunks,
)

END, FIRST_WORD = 0, 1

# Number of bytes at each end of a word that determine its spelling class.
_SPELLING_BYTES = 2
_WORDS_PER_CLASS = 16
# Longer words are keyed by their prefix, digest and suffix to keep the key size bounded.
_MAX_PLAIN_WORD_LENGTH = 64
_NUM_AVERAGING_BLOCKS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training schedule.

    The network has embeddings for the ``network_words`` most frequent words and for up to
    ``spelling_classes`` classes covering the rest. Counts for the top ``head_words`` are broadcast
    to avoid shuffling their tokens. Shards of about ``group_tokens`` tokens are trained in up to
    ``waves`` rounds with a decaying learning rate. A round has at most ``widest_wave`` shards;
    beyond that, the shard size grows instead.
    """

    network_words: int = 16_383
    spelling_classes: int = 8_192
    head_words: int = 2**17
    context_words: int = 3
    dimensions: int = 16
    learning_rate: float = 0.1
    group_tokens: int = 2**20
    waves: int = 8
    widest_wave: int = 2**15
    seed: int = 0


@dataclass(frozen=True)
class SymbolTable:
    """Maps words to symbol ids: the end token, the frequent ``words``, then spelling ``classes``.

    ``head`` holds the most frequent words and their counts, in descending order of count.
    """

    head: pa.Table
    words: int
    classes: int

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``head``, or ``len(head)`` if it is not there."""
        return (
            pc.index_in(words, self.head["word"]).fill_null(len(self.head)).to_numpy()
        )

    def of(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return the symbol id of each word, given its rank."""
        data, offsets = flatten_bytes(words)
        first = offsets[:-1]
        last = offsets[1:] - 1
        affix_keys = np.zeros(len(words), np.uint64)
        prefix_indices = (np.minimum(first + n, last) for n in range(_SPELLING_BYTES))
        suffix_indices = (np.maximum(last - n, first) for n in range(_SPELLING_BYTES))
        padded = np.append(data, np.uint8(0))
        for indices in (*prefix_indices, *suffix_indices):
            affix_keys = affix_keys << np.uint64(8) | padded[indices]
        classes = (mix64(affix_keys) % np.uint64(self.classes)).astype(np.intp)
        symbols = FIRST_WORD + np.where(ranks < self.words, ranks, self.words + classes)
        return np.where(last < first, END, symbols)


@dataclass(frozen=True)
class LanguageModel:
    """Exact ``counts`` (``word``, ``count``), the symbol table built from them, and the network.

    ``tokens`` and ``distinct_tokens`` include end tokens, which are counted in ``ends``.
    """

    counts: DataFrame
    symbols: SymbolTable
    ends: int
    tokens: int
    distinct_tokens: int
    network: LogBilinear

    def broadcast(self) -> Broadcast:
        """Broadcast the symbol table and network: a few MB, bounded by the training config."""
        sc = self.counts.sparkSession.sparkContext
        return sc.broadcast((vars(self.symbols), vars(self.network)))


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train on every row, including duplicates. A null text is just an end token.

    With empty input, every token is unseen and has probability one.
    """
    texts = select_id_and_text(docs)
    # Words are never empty, so the empty string can represent the end token.
    counts = store_step(
        texts.select("text")
        .mapInArrow(_count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    is_end = length("word") == 0
    totals = counts.agg(F.sum(when(is_end, col("count"))), F.sum("count"), count("*"))
    num_ends, num_tokens, num_distinct = (value or 0 for value in totals.first())

    head = _top_k_words(
        counts.filter(~is_end), max(training.head_words, training.network_words)
    )
    num_words = min(len(head), training.network_words)
    num_classes = min(
        (num_distinct - num_words) // _WORDS_PER_CLASS + 1, training.spelling_classes
    )
    symbols = SymbolTable(head, num_words, num_classes)
    masses = _compute_symbol_masses(counts, symbols)
    network = LogBilinear.untrained(
        masses / masses.sum(),
        training.context_words,
        training.dimensions,
        training.seed,
    )
    model = LanguageModel(counts, symbols, num_ends, num_tokens, num_distinct, network)
    return _train_model(model, texts, training) if num_tokens else model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each input row.

    ``base_score`` comes from the add-one unigram model and ``score`` from the network. ``n_known``
    counts the tokens seen in training. A null or blank text is scored as a single end token, and
    empty input gives an empty result. Each text is scored whole, using about 200 bytes per word.
    """
    scored = store_step(
        select_id_and_text(docs)
        .mapInArrow(
            partial(_score_batches, model.broadcast()),
            "doc_id long, n_words long, head_sum double, gain double, tail array<binary>",
        )
        .withColumn("key", monotonically_increasing_id())
    )
    tail_stats = (
        scored.select("key", explode("tail").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("key")
        .agg(
            count_if(isnull("count")).alias("unseen"),
            F.sum(log10(col("count") + 1)).alias("tail_sum"),
        )
    )
    n_tokens = col("n_words") + 1
    seen_mass = model.tokens + model.distinct_tokens
    numerators = col("head_sum") + zeroifnull("tail_sum") + math.log10(model.ends + 1)
    prior_score = numerators - n_tokens * math.log10(seen_mass + model.symbols.classes)
    return scored.join(tail_stats, "key", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_words") - zeroifnull("unseen") + int(model.ends > 0)).alias("n_known"),
        (numerators - n_tokens * math.log10(seen_mass + 1)).alias("base_score"),
        (prior_score + col("gain")).alias("score"),
    )


def _split(texts: pa.Array) -> Words:
    words = Words.split(texts, LOWERCASE_TABLE)
    is_long = pc.greater(pc.binary_length(words.vocabulary), _MAX_PLAIN_WORD_LENGTH)
    # These keys contain a space, so they cannot collide with a real word.
    keys = [
        b"%s %s%s" % (word[:8], hashlib.sha256(word).digest(), word[-8:])
        for word in words.vocabulary.filter(is_long).to_pylist()
    ]
    if not keys:
        return words
    vocabulary = pc.replace_with_mask(words.vocabulary, is_long, pa.array(keys))
    return replace(words, vocabulary=vocabulary)


class _TokenBatch:
    """A chunk of texts encoded as target symbols, each with its preceding context in that text."""

    def __init__(self, texts: pa.Array, symbols: SymbolTable, context_words: int):
        self.words = words = _split(texts)
        ranks = symbols.ranks(words.vocabulary)
        self.ranks = ranks[words.codes]
        symbol_ids = symbols.of(words.vocabulary, ranks)[words.codes]
        self.targets = np.insert(symbol_ids, words.bounds[1:], END)
        self.owners, positions = enumerate_runs(words.lengths + 1)
        lagged_targets = [
            np.where(positions >= lag, np.roll(self.targets, lag), END)
            for lag in range(1, context_words + 1)
        ]
        self.contexts = np.stack(lagged_targets, 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = _split(chunk["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
            counts > 0
        )
        yield pa.record_batch({"word": [b""], "count": [len(chunk)]})


def _top_k_words(counts: DataFrame, k: int) -> pa.Table:
    """Return the ``k`` most frequent words, finding the cutoff count first to keep the sort small.

    A corpus of n tokens has fewer than sqrt(2n) distinct counts.
    """
    num_more_frequent = F.sum("words").over(Window.orderBy(desc("count"))) - col(
        "words"
    )
    histogram = counts.groupBy("count").agg(count("*").alias("words"))
    top_counts = histogram.withColumn("before", num_more_frequent).filter(
        col("before") < k
    )
    (min_count,) = top_counts.agg(F.min("count")).first()
    frequent = counts.filter(col("count") >= (min_count or 0))
    return frequent.orderBy(desc("count"), "word").limit(k).toArrow()


def _compute_symbol_masses(counts: DataFrame, symbols: SymbolTable) -> np.ndarray:
    """Sum the add-one smoothed word counts per symbol, including one unseen word per class."""
    symbols_bc = counts.sparkSession.sparkContext.broadcast(vars(symbols))
    partial_sums = counts.mapInArrow(
        partial(_sum_masses, symbols_bc), "symbol long, mass double"
    )
    totals = partial_sums.groupBy("symbol").agg(F.sum("mass").alias("mass")).toArrow()
    masses = np.repeat([0.0, 1.0], [FIRST_WORD + symbols.words, symbols.classes])
    masses[totals["symbol"].to_numpy()] += totals["mass"].to_numpy()
    return np.maximum(masses, 1)


def _sum_masses(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    symbols = SymbolTable(**shared.value)
    symbols = replace(symbols, head=symbols.head[: symbols.words])
    masses = np.zeros(FIRST_WORD + symbols.words + symbols.classes)
    for batch in batches:
        symbol_ids = symbols.of(batch["word"], symbols.ranks(batch["word"]))
        masses += np.bincount(symbol_ids, batch["count"].to_numpy() + 1, len(masses))
    yield pa.record_batch({"symbol": np.arange(len(masses)), "mass": masses}).filter(
        masses > 0
    )


def _train_model(
    model: LanguageModel, texts: DataFrame, training: TrainingConfig
) -> LanguageModel:
    num_shards = math.ceil(model.tokens / training.group_tokens)
    num_rounds = min(num_shards, training.waves)
    num_replicas = min(math.ceil(num_shards / num_rounds), training.widest_wave)
    row_hash = xxhash64("doc_id", "text").alias("draw")
    with passing_steps(texts.sparkSession) as hold:
        assigned = texts.select(row_hash, "text").withColumn(
            "wave", pmod("draw", num_rounds)
        )
        stored = hold(assigned, partition_by=["wave"])
        for round_idx in range(num_rounds):
            shards = (
                stored.filter(col("wave") == round_idx)
                .repartitionById(
                    num_replicas, pmod(shiftright("draw", 32), num_replicas).cast("int")
                )
                .sortWithinPartitions("draw")
            )
            lr = training.learning_rate * (1 - round_idx / num_rounds)
            averaged = _train_round(
                shards, model, replace(training, learning_rate=lr), round_idx
            )
            combined = model.network.combine(
                averaged, num_replicas, model.tokens / num_rounds, lr
            )
            model = replace(model, network=combined)
    return model


def _train_round(
    texts: DataFrame, model: LanguageModel, training: TrainingConfig, wave: int
) -> LogBilinear:
    """Train replicas and average them blockwise on the executors, collecting only the mean."""
    train_fn = partial(_train_replica, model.broadcast(), training, wave)
    replicas = texts.select("text").mapInArrow(
        train_fn, "block long, tokens long, values binary"
    )
    means = (
        replicas.repartition("block")
        .mapInArrow(_average_weights, "block long, values binary")
        .toArrow()
    )
    if not len(means):
        return model.network
    data, _ = flatten_bytes(means.sort_by("block")["values"].combine_chunks())
    return replace(
        model.network, rows=data.view(np.float32).reshape(model.network.rows.shape)
    )


def _train_replica(
    shared: Broadcast,
    training: TrainingConfig,
    wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    symbols = SymbolTable(**shared.value[0])
    network = LogBilinear(**shared.value[1])
    network = replace(network, rows=network.rows.copy())
    symbols = replace(symbols, head=symbols.head[: symbols.words])
    rng = np.random.default_rng([training.seed, wave, TaskContext.get().partitionId()])
    num_tokens = 0
    for chunk in iter_text_chunks(batches):
        tokens = _TokenBatch(chunk["text"], symbols, network.context_words)
        network.train(tokens.contexts, tokens.targets, training.learning_rate, rng)
        num_tokens += len(tokens.targets)
    if num_tokens:
        offsets = np.linspace(0, network.rows.size, _NUM_AVERAGING_BLOCKS + 1).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "block": np.arange(_NUM_AVERAGING_BLOCKS),
                "tokens": np.full(_NUM_AVERAGING_BLOCKS, num_tokens),
                "values": binary_array(network.rows.ravel(), offsets),
            }
        )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    token_counts: dict[int, int] = {}
    for batch in batches:
        for block, num_tokens, values in zip(*batch.to_pydict().values()):
            weighted = np.frombuffer(values, np.float32).astype(np.float64) * num_tokens
            sums[block] = sums.get(block, 0) + weighted
            token_counts[block] = token_counts.get(block, 0) + num_tokens
    if sums:
        means = [
            (sums[block] / token_counts[block]).astype(np.float32).tobytes()
            for block in sums
        ]
        yield pa.record_batch({"block": list(sums), "values": means})


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's summed head-word log counts, tail words and score gain from context."""
    symbols = SymbolTable(**shared.value[0])
    network = LogBilinear(**shared.value[1])
    log_counts = np.append(np.log10(symbols.head["count"].to_numpy() + 1), 0)
    for chunk in iter_text_chunks(batches):
        tokens = _TokenBatch(chunk["text"], symbols, network.context_words)
        words = tokens.words
        tail_indices = np.flatnonzero(tokens.ranks == len(symbols.head))
        gains = network.log_probabilities(tokens.contexts, tokens.targets)
        gains -= np.log(network.priors.ravel()[tokens.targets])
        doc_indices, _ = enumerate_runs(words.lengths)
        head_sums = np.bincount(doc_indices, log_counts[tokens.ranks], len(chunk))
        tail_words = words.vocabulary.take(words.codes[tail_indices])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.lengths,
                "head_sum": head_sums.astype(np.float64),
                "gain": np.bincount(tokens.owners, gains) / np.log(10),
                "tail": list_array(
                    tail_words, np.searchsorted(tail_indices, words.bounds)
                ),
            }
        )
