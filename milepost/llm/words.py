"""Tokenize Arrow batches of text into words and shingles, without a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20

# Byte translation tables applied before splitting on ASCII whitespace. Non-ASCII is unchanged.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
LOWERCASE_NO_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with a few megabytes of ``text``, to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_by_size(batch, sizes)


def split_by_size(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks whose size, excluding the last row, is below ``CHUNK_BYTES``."""
    for start, end in iter_equal_runs(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES):
        yield batch.slice(start, end - start)


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each run of equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from pairwise([0, *boundaries.tolist(), len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Translate the bytes of each text, then split it on ASCII whitespace."""
        data, offsets = flatten_bytes(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(translation)),
        ]
        translated = pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        token_lists = pc.ascii_split_whitespace(translated)
        tokens = token_lists.flatten().cast(pa.binary())
        offsets = token_lists.offsets.to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_idx = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
        encoded = tokens.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_idx)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_idx, offsets)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each distinct word."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word occurrence, in order."""
        return self.vocabulary_hashes()[self.codes]


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a signed 64-bit hash of each shingle of ``size`` words, indexed by start position."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count]
    for shift in range(1, size):
        hashes = mix64(hashes) + word_hashes[shift : shift + count]
    return hashes.view(np.int64)
