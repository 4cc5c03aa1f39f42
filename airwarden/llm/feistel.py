"""A keyed permutation of 0 to n - 1 that can be evaluated independently for each index.

A Feistel network permutes the smallest enclosing domain of size 4^k. Out-of-range results are
encrypted again, following the cycle-walking method of Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (2002). It is suitable for shuffling, but is not cryptographically secure.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

_NUM_ROUNDS = 6

# The shifts and multipliers of the SplitMix64 finaliser.
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of `range(size)`, determined by `key`."""

    size: int
    key: str

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        positions = np.array(indices).astype(np.uint64)
        if (positions >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} have a place")
        pending = np.arange(len(positions))
        while len(pending):
            positions[pending] = self._encipher(positions[pending])
            pending = pending[positions[pending] >= self.size]
        return positions.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        digest = hashlib.blake2b(
            self.key.encode(), digest_size=8 * _NUM_ROUNDS
        ).digest()
        for round_key in np.frombuffer(digest, "<u8"):
            mixed = right + round_key
            for shift, multiplier in _SPLITMIX64_STEPS:
                mixed = (mixed ^ (mixed >> shift)) * multiplier
            left, right = right, left ^ (mixed & mask)
        return (left << half_bits) | right
