"""A keyed permutation of `range(size)` that tasks can evaluate independently for any element.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). Intended for shuffling data,
not for cryptographic use.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

ROUNDS = 8
# Multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network whose domain size is the smallest power of four >= `size`.

    Out-of-range outputs are passed through the network again (cycle-walking), which takes fewer
    than four passes on average.
    """

    size: int
    key: str

    def __call__(self, values: np.ndarray) -> np.ndarray:
        if len(values) and not 0 <= np.min(values) <= np.max(values) < self.size:
            raise ValueError(f"only values from 0 to {self.size - 1} can be permuted")
        result = self._network(np.asarray(values, np.uint64))
        while (out_of_range := np.flatnonzero(result >= self.size)).size:
            result[out_of_range] = self._network(result[out_of_range])
        return result.astype(np.int64)

    def _network(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        left = values >> half_bits
        right = values & ((1 << half_bits) - 1)
        round_keys = hashlib.shake_128(self.key.encode()).digest(8 * ROUNDS)
        for round_key in np.frombuffer(round_keys, "<u8"):
            mixed = (right + round_key) * _MIX_MULTIPLIERS[0]
            mixed = (mixed ^ (mixed >> 29)) * _MIX_MULTIPLIERS[1]
            left, right = right, left ^ (mixed >> (64 - half_bits))
        return left << half_bits | right
