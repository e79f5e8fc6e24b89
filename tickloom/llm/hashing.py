"""64-bit hashing of words and word sequences."""

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CHUNK_ROWS = 1 << 14  # small enough for a chunk to stay in the CPU cache between steps


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from equal-length columns of 64-bit integers."""
    first, *rest = columns
    hashes = np.empty(len(first), np.uint64)
    for start in range(0, len(first), _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        chunk = mix64(first[rows])
        for column in rest:
            chunk = mix64(chunk + column[rows].view(np.uint64))
        hashes[rows] = chunk
    return hashes


def windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all sliding windows of size ``width``, as ``width`` columns."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(width)]


def hash_words(texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the word count of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, lengths.sum()
        ),
        lengths,
    )


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)
