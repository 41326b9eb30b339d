"""Length-delimited records with masked CRC-32C checksums, in the TFRecord format.

    length (uint64) | checksum of length (uint32) | payload | checksum of payload (uint32)

All numbers are little-endian.
"""

import struct
from collections.abc import Sequence

import numpy as np

from milepost.errors import StorageError

RECORD_OVERHEAD_BYTES = 16

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
# These four bytes advance the CRC register from zero to the standard initial value, 0xFFFFFFFF.
_PREAMBLE = bytes.fromhex("54641f64")
_BLOCK_BYTES = 128


def _build_zero_shift_table(num_bytes: int) -> np.ndarray:
    """Build a 4x256 lookup table that advances the CRC register by ``num_bytes`` zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8 * num_bytes):
        table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
    return table


_WORD_SHIFT_TABLE = _build_zero_shift_table(4)
_BLOCK_SHIFT_TABLE = _build_zero_shift_table(_BLOCK_BYTES)


def _advance_crc(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    b0, b1, b2, b3 = registers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return table[0].take(b0) ^ table[1].take(b1) ^ table[2].take(b2) ^ table[3].take(b3)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A zero-initialized CRC is linear and ignores leading zeros, so messages are left-padded to whole
    blocks. The CRCs of all blocks are computed in a vectorized pass, then combined per message.
    """
    block_counts = np.array(
        [-(-(len(message) + 4) // _BLOCK_BYTES) for message in messages], np.int64
    )
    padded = b"".join(
        (_PREAMBLE + message).rjust(count * _BLOCK_BYTES, b"\0")
        for message, count in zip(messages, block_counts.tolist())
    )
    block_crcs = np.zeros(block_counts.sum(), np.uint32)
    for column in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        block_crcs = _advance_crc(block_crcs ^ column, _WORD_SHIFT_TABLE)

    crcs = np.zeros(len(block_counts), np.uint32)
    offsets = np.cumsum(block_counts) - block_counts
    rows = np.arange(len(block_counts))
    for i in range(block_counts.max(initial=0)):
        rows = rows[block_counts[rows] > i]
        crcs[rows] = (
            _advance_crc(crcs[rows], _BLOCK_SHIFT_TABLE) ^ block_crcs[offsets[rows] + i]
        )
    return ~crcs


def masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    """Return each message's CRC-32C, masked (rotated and offset) to protect data that embeds CRCs."""
    crcs = crc32c(messages)
    masked = ((crcs >> 15) | (crcs << 17)) + _MASK_DELTA
    return [struct.pack("<I", value) for value in masked.tolist()]


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a record in the TFRecord format."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    fields = zip(
        lengths, masked_checksums(lengths), payloads, masked_checksums(payloads)
    )
    return [b"".join(record) for record in fields]


def unframe_records(records: Sequence[bytes], source: str) -> list[bytes]:
    """Extract each record's payload, raising ``StorageError`` on a length or checksum mismatch."""
    payloads = [record[12:-4] for record in records]
    if frame_records(payloads) != list(records):
        raise StorageError(f"{source} holds a record whose length or checksum is wrong")
    return payloads
