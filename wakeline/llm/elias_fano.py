"""Elias-Fano coding of non-decreasing integers, with random access (see Vigna, Quasi-succinct indices, WSDM 2013).

Each value is split into high and low bits. The low bits are bit-packed. The high bits are unary-coded: value i sets bit
`high + i` of a bit vector, so its high bits equal the position of the i-th set bit minus i. For n values up to u this
takes under log2(u / n) + 3 bits per value, including a 32-bit rank per block used to locate the i-th set bit.
"""

import struct
from typing import NamedTuple, Self

import numpy as np

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_BYTES = 32
# Header fields: value count, high-bit block count, and low bits per value.
_HEADER = "<IIB"


class EliasFano(NamedTuple):
    """A non-decreasing sequence of fewer than 2^32 unsigned 64-bit integers."""

    size: int
    low_width: int
    ones_before: np.ndarray
    high_blocks: np.ndarray
    low_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs non-decreasing values.")
        low_width = (
            max((int(values[-1]) // len(values)).bit_length() - 1, 0)
            if len(values)
            else 0
        )
        set_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(
            (set_positions.max(initial=-1) // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES),
            np.uint8,
        )
        high.flat[set_positions] = 1
        ones_before = np.searchsorted(
            set_positions, np.arange(len(high)) * 8 * _BLOCK_BYTES
        ).astype("<u4")
        low = (values[:, None] >> np.arange(low_width, dtype=np.uint64)).astype(
            np.uint8
        ) & 1
        packed_high = np.packbits(high, axis=1, bitorder="little")
        return cls(
            len(values),
            low_width,
            ones_before,
            packed_high,
            np.packbits(low, bitorder="little"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        size, n_blocks, low_width = struct.unpack_from(_HEADER, data)
        body = np.frombuffer(data, np.uint8)[struct.calcsize(_HEADER) :]
        ones_before, high, low = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            size,
            low_width,
            ones_before.view("<u4"),
            high.reshape(n_blocks, _BLOCK_BYTES),
            low,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.size, len(self.high_blocks), self.low_width)
        return (
            header
            + self.ones_before.tobytes()
            + self.high_blocks.tobytes()
            + self.low_bits.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`. Each lookup is a binary search over the blocks plus a scan of one block."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"The sequence has {self.size} values.")
        block = (
            np.searchsorted(self.ones_before, indices.astype("<u4"), side="right") - 1
        )
        ranks = np.unpackbits(
            self.high_blocks[block], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        offset_in_block = (ranks <= (indices - self.ones_before[block])[:, None]).sum(
            axis=1
        )
        high = (block * 8 * _BLOCK_BYTES + offset_in_block - indices).astype(np.uint64)
        bit_positions = indices[:, None] * self.low_width + np.arange(self.low_width)
        low = (
            (self.low_bits[bit_positions >> 3] >> (bit_positions & 7)) & 1
        ) << np.arange(self.low_width)
        return high << np.uint64(self.low_width) | low.sum(axis=1).astype(np.uint64)
