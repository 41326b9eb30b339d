"""Encode texts as token ids on the executors."""

import os
import re
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from milepost.llm.words import IDENTITY_TABLE, Words, binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Word cache limit: about 70 MB per Python worker.
_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" ~ "
_SPACING_PROBE = (
    " It's 12  34,\tand,\n\n(then) - é ́x\r\n's\x0b字\x0ce.g. end... ".encode()
)


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Loads a ``tokenizers`` file on the driver and broadcasts it for use in tasks.

    If the tokenizer drops whitespace and splits off punctuation, a text's ids are the concatenated
    ids of its words. Each worker then encodes a word once and caches it, which is several times
    faster. A probe string detects whether whitespace matters; if it does, texts are encoded whole.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike, end_id: int):
        tokenizer = Tokenizer.from_file(os.fspath(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.by_word = _ignores_whitespace(tokenizer)
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text boundaries."""
        # Workers reuse broadcast values across tasks, so an encoder cached here is reused too.
        worker_state = self._shared.value
        if "memory" not in worker_state:
            worker_state["memory"] = _CachedWordEncoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        if self.by_word:
            data, bounds = worker_state["memory"].encode(texts)
        else:
            data, bounds = flatten_bytes(
                _encode_texts(worker_state["memory"].tokenizer, texts)
            )
        bounds = bounds // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_ID_DTYPE), bounds[1:], self.end_id)
        return ids, bounds + np.arange(len(bounds))


class _CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._mark = _encode_text(tokenizer, _WORD_SEPARATOR)
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids as bytes, and the text boundaries as byte offsets."""
        words = Words.split(_separate_punctuation(texts), IDENTITY_TABLE)
        data, word_bounds = flatten_bytes(
            self._look_up(words.vocabulary).take(words.codes)
        )
        return data, word_bounds[words.bounds]

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], vocabulary)
        hits = indices.drop_null().to_numpy()
        cached = self._known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(vocabulary)), hits)
        new_words = vocabulary.take(misses)
        batch_starts = range(0, len(misses), _WORDS_PER_CALL)
        encoded = [
            self._ask(new_words.slice(start, _WORDS_PER_CALL)) for start in batch_starts
        ]

        # Frequent words tend to be cached early, so evict the newest entries.
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = self._known.slice(0, _REMEMBERED_WORDS * 3 // 4)
        entries = pa.table(
            {"word": new_words, "ids": pa.chunked_array(encoded, pa.binary())}
        )
        self._known = pa.concat_tables([self._known, entries.combine_chunks()])
        ids = pa.chunked_array([*cached.chunks, *encoded], pa.binary()).combine_chunks()
        return ids.take(np.argsort(np.append(hits, misses)))

    def _ask(self, words: pa.Array) -> pa.Array:
        """Encode separator-joined words in one call, as call overhead costs as much as a word."""
        ids = _encode_text(
            self.tokenizer, _WORD_SEPARATOR.join(words.to_numpy(zero_copy_only=False))
        )
        sep_pos = (
            np.flatnonzero(ids == self._mark[0])
            if len(self._mark) == 1
            else np.arange(0)
        )
        if len(sep_pos) != len(words) - 1:
            # A word contains the separator token, so fall back to encoding each word separately.
            return _encode_texts(self.tokenizer, words)
        bounds = np.concatenate(
            [[0], sep_pos - np.arange(len(sep_pos)), [len(ids) - len(sep_pos)]]
        )
        return binary_array(np.delete(ids, sep_pos), bounds)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lower-case letter and a period or comma to increase cache hits."""
    data, bounds = flatten_bytes(texts)
    pos = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    pos = pos[(data[pos - 1] >= ord("a")) & (data[pos - 1] <= ord("z"))]
    return binary_array(
        np.insert(data, pos, ord(" ")), bounds + np.searchsorted(pos, bounds)
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(re.search(r"[\s.,]", content) for content in added_tokens):
        return False
    by_word, _ = _CachedWordEncoder(tokenizer).encode(pa.array([_SPACING_PROBE]))
    return np.array_equal(
        by_word.view(TOKEN_ID_DTYPE), _encode_text(tokenizer, _SPACING_PROBE)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return pa.array(
        [_encode_text(tokenizer, text).tobytes() for text in raw_texts], pa.binary()
    )


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    # Spark allocates one core per task, so the tokenizer must not start a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    decoded = text.decode(errors="replace")
    (encoding,) = tokenizer.encode_batch_fast([decoded], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE)
