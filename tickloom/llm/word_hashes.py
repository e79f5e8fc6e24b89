"""Split texts on ASCII whitespace and hash the words without allocating a Python object per word.

The hashes are 64-bit XXH3 and match ``hashing.hash_words``. For words of up to 16 bytes, XXH3 takes a few integer
operations on the first and last bytes, which are vectorized here. Longer words fall back to the xxhash library.
"""

from collections.abc import Sequence

import numpy as np

from tickloom.llm.batches import split_ranges_by_size
from tickloom.llm.hashing import hash_words

_CHUNK_BYTES = 256 << 10  # Small enough for a chunk's arrays to fit in the CPU cache
_LOW_32_MASK = 0xFFFFFFFF


def split_and_hash(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts. Equivalent to ``hash_words([text.split() for text in texts])``."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    hashes = [np.empty(0, np.uint64)]
    word_counts = np.empty_like(sizes)
    for first, stop in split_ranges_by_size(sizes, _CHUNK_BYTES):
        content = b" ".join([b"", *texts[first:stop], b" " * 8])
        characters = np.frombuffer(content, np.uint8)
        is_space = (characters == ord(" ")) | (characters >= ord("\t")) & (
            characters <= ord("\r")
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[::2] + 1
        hashes.append(_hash_spans(content, starts, boundaries[1::2] - boundaries[::2]))
        word_counts[first:stop] = np.diff(
            np.searchsorted(starts, np.cumsum(sizes[first:stop])), prepend=0
        )
    return np.concatenate(hashes), word_counts


def _hash_spans(content: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    eights = np.ndarray(
        len(content) - 7, "<u8", content, strides=1
    )  # Sliding 8-byte window at every byte offset
    hashes = np.empty(len(starts), np.uint64)
    for min_size, max_size, hash_fn in (
        (1, 3, _hash_1_to_3),
        (4, 8, _hash_4_to_8),
        (9, 16, _hash_9_to_16),
    ):
        indices = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        hashes[indices] = hash_fn(
            eights, starts.take(indices), sizes.take(indices).view(np.uint64)
        )
    long_indices = np.flatnonzero(sizes > 16)
    spans = zip(starts[long_indices].tolist(), sizes[long_indices].tolist())
    hashes[long_indices] = hash_words(
        [[content[start : start + size] for start, size in spans]]
    )[0]
    return hashes


def _hash_1_to_3(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = eights[starts]
    first = head & 0xFF
    middle = head >> (sizes >> 1 << 3) & 0xFF
    last = head >> (sizes - 1 << 3) & 0xFF
    state = (
        (middle << 24 | first << 16 | sizes << 8 | last) ^ 0x87275A9B
    ) * 0xC2B2AE3D27D4EB4F
    state = (state ^ state >> 29) * 0x165667B19E3779F9
    return state ^ state >> 32


def _hash_4_to_8(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = eights[starts]
    state = (head << 32 | head >> (sizes - 4 << 3) & _LOW_32_MASK) ^ 0xC73AB174C5ECD5A2
    state = (
        state ^ (state << 49 | state >> 15) ^ (state << 24 | state >> 40)
    ) * 0x9FB21C651E98DF25
    state = (state ^ (state >> 35) + sizes) * 0x9FB21C651E98DF25
    return state ^ state >> 28


def _hash_9_to_16(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = eights[starts] ^ 0x6782737BEA4239B9
    tail = eights[starts + sizes.view(np.int64) - 8] ^ 0xAF56BC3B0996523A
    state = (
        sizes + head.byteswap() + tail + (head * tail ^ _multiply_high_64(head, tail))
    )
    state = (state ^ state >> 37) * 0x165667919E3779F9
    return state ^ state >> 32


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    left_high = left >> 32
    left_low = left & _LOW_32_MASK
    right_high = right >> 32
    right_low = right & _LOW_32_MASK
    middle = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (middle >> 32)
        + (left_low * right_high + (middle & _LOW_32_MASK) >> 32)
    )
