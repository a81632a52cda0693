"""Elias-Fano coding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

The low bits of each value are bit-packed. The high bits are unary-coded: value i sets bit ``high + i`` of a
bit vector, so finding the i-th set bit ("select") recovers them. A rank directory with one 32-bit count per
512-bit block locates that bit without a full scan.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, number of bit vector blocks, and low bits per value.
_HEADER_FORMAT = "<IIB"
_BLOCK_BYTES = 64
# Lookup table from each byte value to the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    == 0,
    axis=1,
    kind="stable",
)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the numbers must not decrease")
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0, 0)
    low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    all_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    low_bits = np.packbits(all_bits[:, :low_width], bitorder="little")

    positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
        len(values)
    )
    high_bits = np.zeros(
        (positions[-1] // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), bool
    )
    high_bits.ravel()[positions] = True
    block_popcounts = high_bits.sum(axis=1)
    directory = (np.cumsum(block_popcounts) - block_popcounts).astype("<u4")
    sections = (directory, np.packbits(high_bits, bitorder="little"), low_bits)
    return struct.pack(
        _HEADER_FORMAT, len(values), len(high_bits), low_width
    ) + b"".join(section.tobytes() for section in sections)


class EliasFano:
    """Random-access reader for an encoded sequence stored in a buffer from ``start`` to :attr:`end`."""

    def __init__(self, buffer: bytes, start: int = 0):
        self._count, n_blocks, self._width = struct.unpack_from(
            _HEADER_FORMAT, buffer, start
        )
        directory_start = start + struct.calcsize(_HEADER_FORMAT)
        high_start = directory_start + 4 * n_blocks
        low_start = high_start + _BLOCK_BYTES * n_blocks
        self.end = low_start + (self._count * self._width + 7) // 8
        data = np.frombuffer(buffer, np.uint8)
        self._directory = data[directory_start:high_start].view("<u4")
        self._high = data[high_start:low_start].reshape(n_blocks, _BLOCK_BYTES)
        self._low = data[low_start : self.end]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"there are only {self._count} numbers")
        values = (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self._width
        )
        for bit in range(self._width):
            bit_offsets = indices * self._width + bit
            values |= ((self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit at each zero-based rank, locating its block and then its byte."""
        block_idx = np.searchsorted(self._directory, ranks, "right") - 1
        rank_in_block = ranks - self._directory[block_idx]
        byte_popcounts = np.bitwise_count(self._high[block_idx])
        is_preceding_byte = (
            np.cumsum(byte_popcounts, axis=1, dtype=np.uint16) <= rank_in_block[:, None]
        )
        byte_idx = is_preceding_byte.sum(axis=1)
        bit_idx = _SET_BIT_POSITIONS[
            self._high[block_idx, byte_idx],
            rank_in_block
            - (byte_popcounts * is_preceding_byte).sum(axis=1, dtype=np.int64),
        ]
        return (block_idx * _BLOCK_BYTES + byte_idx) * 8 + bit_idx
