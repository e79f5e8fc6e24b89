"""A read-only lookup table from 64-bit hashes to count rows, stored as sorted arrays with eight bytes per entry.

The table is sharded by the top bits of the hash, with one file per shard. Each entry stores the remaining hash
bits, and its low bits index the shard's small set of distinct count rows (value ranks; Pauls and Klein, 2011).
A single search in a memory-mapped array therefore finds both key and value. The false positive rate is below
one in a billion lookups.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.array_files import load_arrays, write_arrays
from tickloom.llm.hashing import hash_columns

ENTRY_BYTES = 8

_MAX_MAPPED_SHARDS = 8192
_MAX_FETCHED_BYTES = 256 << 20
_FEW_KEYS, _FEW_ENTRIES = (
    128,
    1 << 16,
)  # plain binary search is faster below either threshold
_SEARCH_RADIUS = 8  # number of entries searched on each side of an estimated position


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the indices that sort the input, and each group's offset in that order.

    Each hash's index is packed into its low bits, because sorting values is several times faster than ``argsort``.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~position_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= position_mask
    order = keys.view(np.int64)
    hashes = hashes.take(order)
    if (
        hashes[1:] < hashes[:-1]
    ).any():  # some hashes differ only in the overwritten low bits
        exact_order = np.argsort(hashes, kind="stable")
        hashes = hashes.take(exact_order)
        order = order.take(exact_order)
    group_starts = _run_starts(hashes)
    return hashes.take(group_starts), order, group_starts


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices that reconstruct the input."""
    distinct, order, group_starts = group_hashes(hashes)
    ranks = np.zeros_like(order)
    inverse = np.empty_like(order)
    ranks[group_starts[1:]] = 1
    inverse[order] = np.cumsum(ranks, out=ranks)
    return distinct, inverse


def shard_ranges(hashes: np.ndarray, shard_bits: int) -> Iterator[tuple[int, slice]]:
    """Yield a ``(shard, slice)`` pair for each shard present in the sorted hashes."""
    shards = (hashes >> 64 - shard_bits).view(np.int64)
    for start, stop in pairwise([*_run_starts(shards).tolist(), len(shards)]):
        yield int(shards[start]), slice(start, stop)


def entry_ids(positions: np.ndarray, shard: int, shard_bits: int) -> np.ndarray:
    """Return compact entry IDs that are unique across all shards."""
    return positions << shard_bits | shard


def write_shard(
    folder: str, shard: int, shard_bits: int, hashes: np.ndarray, counts: np.ndarray
) -> str:
    """Write a shard's sorted distinct hashes and ``counts`` (one column per hash), and return the file name."""
    encoded = pa.array(hash_columns(counts)).dictionary_encode()
    ranks = encoded.indices.to_numpy()
    source_indices = np.empty(len(encoded.dictionary), np.int64)
    source_indices[ranks] = np.arange(len(ranks))
    rows = counts.take(source_indices, axis=1).T
    entries = _stored_bits(hashes, shard_bits, len(rows).bit_length()) | ranks.astype(
        np.uint64
    )
    return write_arrays(folder, f"{shard:06d}", {"entries": entries, "rows": rows})


class HashArrays:
    """A hash lookup table backed by the shard ``files`` in a folder, which are opened lazily."""

    def __init__(
        self, folder: str, files: Mapping[int, str], shard_bits: int, width: int
    ):
        self._folder = folder
        self._files = dict(files)
        self.shard_bits = shard_bits
        self.width = width
        self._open: dict[int, dict[str, np.ndarray]] = {}
        self._open_bytes = 0

    def __reduce__(self) -> tuple:
        """Exclude the cache of open shards when pickling."""
        return type(self), (self._folder, self._files, self.shard_bits, self.width)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry ID and count row for each hash, or -1 and zeros if it is not in the table."""
        distinct, inverse = distinct_hashes(hashes)
        ids, counts = self.find_sorted(distinct)
        return ids.take(inverse), counts.take(inverse, axis=0)

    def find_sorted(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``find``, but for hashes already sorted in ascending order."""
        ids = np.full(len(hashes), -1)
        counts = np.zeros((len(hashes), self.width), np.int64)
        for shard, shard_slice in shard_ranges(hashes, self.shard_bits):
            if shard in self._files:
                entries, rows = self._arrays(shard).values()
                rank_bits = len(rows).bit_length()
                keys = _stored_bits(hashes[shard_slice], self.shard_bits, rank_bits)
                positions = _interpolation_search(entries, keys)
                ranks = entries.take(positions, mode="clip") ^ keys
                ids[shard_slice] = entry_ids(positions, shard, self.shard_bits)
                rows.take(
                    ranks.view(np.int64), axis=0, out=counts[shard_slice], mode="clip"
                )
                missing = shard_slice.start + np.flatnonzero(ranks >= len(rows))
                ids[missing], counts[missing] = -1, 0
        return ids, counts

    def can_keep_open(self, num_shards: int, num_bytes: int) -> bool:
        """Return whether a worker can keep this many shards and bytes open.

        Memory-mapped shards use address space, while fetched shards use memory.
        """
        return num_shards <= _MAX_MAPPED_SHARDS and (
            self._folder.startswith("file:") or num_bytes <= _MAX_FETCHED_BYTES
        )

    def _arrays(self, shard: int) -> dict[str, np.ndarray]:
        """Load and cache a shard's arrays. If the cache is full, the most recently loaded shard is evicted first."""
        if shard not in self._open:
            if not self.can_keep_open(len(self._open), self._open_bytes):
                self._open_bytes -= self._open.popitem()[1]["entries"].nbytes
            self._open[shard] = load_arrays(self._folder, self._files[shard])
            self._open_bytes += self._open[shard]["entries"].nbytes
        return self._open[shard]


def _interpolation_search(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the same result as ``np.searchsorted`` with far fewer cache misses.

    Hashes are uniformly distributed, so the difference between two estimates how many entries lie between them.
    Keys outside the search radius of their estimated position fall back to a full binary search.
    """
    if len(keys) < _FEW_KEYS or len(entries) < _FEW_ENTRIES:
        return np.searchsorted(entries, keys)
    mean_gap = np.uint64((2**64 - 1) // len(entries))
    positions = target = (keys // mean_gap).view(np.int64)
    for _ in range(3):
        positions = positions + (
            target - (entries.take(positions, mode="clip") // mean_gap).view(np.int64)
        )
    low = positions - _SEARCH_RADIUS
    step = _SEARCH_RADIUS
    while step:
        low += (entries.take(low + step, mode="clip") < keys) * step
        step //= 2
    positions = low + 1
    needs_fallback = (entries.take(low, mode="clip") >= keys) | (
        entries.take(positions, mode="clip") < keys
    )
    positions[needs_fallback] = np.searchsorted(entries, keys[needs_fallback])
    return positions


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def _stored_bits(hashes: np.ndarray, shard_bits: int, rank_bits: int) -> np.ndarray:
    return hashes << shard_bits >> rank_bits << rank_bits
