"""Elias-Fano encoding of sorted integers: ``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each.

The low bits of all values are packed contiguously. The high bits of value ``i``, plus ``i``, give the position of
the ``i``-th set bit in a bit vector. Reading a value is therefore a *select* query on that vector, which a small
rank directory answers without decoding any other value.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_WORD = np.dtype("<u8")
_BLOCK_WORDS = 8


class EliasFano(NamedTuple):
    """A non-decreasing sequence of up to 2 ** 32 unsigned 64-bit integers."""

    shape: np.ndarray  # Number of values, first value, and number of low bits per value
    low: np.ndarray
    high: np.ndarray  # Bit vector, in blocks of 512 bits
    ones_before: np.ndarray  # 32-bit count of the set bits before each block

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode values that are already sorted."""
        values = np.asarray(values, _WORD)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano code holds only ascending values.")
        count = len(values)
        first = int(values[0]) if len(values) else 0
        values = values - first
        width = max((int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
        low = np.unpackbits(
            values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )[:, :width]
        set_bit_positions = (values >> width).astype(np.int64) + np.arange(count)
        high = _pack_bits(
            np.bincount(set_bit_positions).astype(np.uint8), _BLOCK_WORDS
        ).reshape(-1, _BLOCK_WORDS)
        block_popcounts = np.bitwise_count(high).sum(axis=1)
        ones_before = (np.cumsum(block_popcounts) - block_popcounts).astype("<u4")
        return cls(
            np.array([count, first, width], _WORD),
            _pack_bits(low.ravel(), 1),
            high,
            ones_before,
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray], prefix: str) -> "EliasFano":
        """Load the sequence that ``to_arrays`` serialized under ``prefix``."""
        return cls(*(arrays[f"{prefix}.{field}"] for field in cls._fields))

    def to_arrays(self, prefix: str) -> dict[str, np.ndarray]:
        """Return the arrays to serialize, keyed by ``<prefix>.<field>``."""
        return {f"{prefix}.{field}": array for field, array in zip(self._fields, self)}

    @property
    def size(self) -> int:
        """The number of values."""
        return int(self.shape[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"The sequence has {self.size} values.")
        first = int(self.shape[1])
        width = int(self.shape[2])
        high = (self._position_of_one(indices) - indices).astype(_WORD)
        return (high << width | self._low_bits(indices, width)) + first

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        blocks = (
            np.searchsorted(
                self.ones_before, ranks.astype(self.ones_before.dtype), side="right"
            )
            - 1
        )
        words = self.high[blocks]
        word_offsets, ranks = _locate_ranks(
            np.bitwise_count(words), ranks - self.ones_before[blocks]
        )
        word_bytes = (
            words[np.arange(len(words)), word_offsets].view(np.uint8).reshape(-1, 8)
        )
        bit_offsets, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), ranks
        )
        return (blocks * _BLOCK_WORDS + word_offsets) * 64 + bit_offsets

    def _low_bits(self, indices: np.ndarray, width: int) -> np.ndarray:
        word_indices, shifts = np.divmod(indices * width, 64)
        shifts = shifts.astype(_WORD)
        next_word_bits = (self.low.take(word_indices + 1, mode="clip") << 1) << (
            63 - shifts
        )
        return (self.low[word_indices] >> shifts | next_word_bits) & ((1 << width) - 1)


def _pack_bits(bits: np.ndarray, block_words: int) -> np.ndarray:
    """Pack bits into 64-bit words, padding with at least one zero bit to a multiple of ``block_words`` words."""
    return np.packbits(
        np.pad(bits, (0, 64 * block_words - len(bits) % (64 * block_words))),
        bitorder="little",
    ).view(_WORD)


def _locate_ranks(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column containing the set bit of the given rank, and its rank within that column."""
    is_before_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before_target.sum(axis=1), ranks - (popcounts * is_before_target).sum(
        axis=1, dtype=np.int64
    )
