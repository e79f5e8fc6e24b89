"""A keyed permutation of the integers below an arbitrary bound (Black and Rogaway, 2002).

A Feistel network permutes bit strings just long enough to hold the bound. It is reapplied until the result is
below the bound, a technique known as cycle walking.
"""

import math
from collections.abc import Sequence
from hashlib import blake2b

_ROUNDS = 10


class FeistelCipher:
    """Permutes values under a secret key. Set ``backward`` to apply the inverse permutation for the same key.

    Each value is encrypted, incremented modulo the bound, and decrypted, so there are no fixed points unless the
    domain has a single value. ``tweak`` provides domain separation: each kind of value is permuted independently.
    """

    def __init__(self, key: bytes, backward: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = blake2b(key).digest()
        self._step = -1 if backward else 1

    def permute(self, value: int, bound: int, tweak: str) -> int:
        """Permute ``value`` within the range ``[0, bound)``."""
        if not 0 <= value < bound:
            raise ValueError("The value is outside the range that is permuted.")
        keyed_hash = blake2b(f"{tweak}/{bound}/".encode(), key=self._key)
        encrypted = _cycle_walk(keyed_hash, value, bound, range(_ROUNDS))
        return _cycle_walk(
            keyed_hash, (encrypted + self._step) % bound, bound, range(_ROUNDS)[::-1]
        )

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a tuple of field values within the Cartesian product of their ``domains``."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            fields.append(domain[index])
        return fields[::-1]


def _cycle_walk(keyed_hash: blake2b, value: int, bound: int, rounds: range) -> int:
    """Apply the Feistel network until the value is below ``bound``. Reversing ``rounds`` gives the inverse."""
    half_bits = (bound.bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            round_hash = keyed_hash.copy()
            round_hash.update(b"%d/%d" % (round_index, right))
            left, right = right, left ^ (int.from_bytes(round_hash.digest()) & mask)
        value = right << half_bits | left
        if value < bound:
            return value
