"""Shingling, MinHash LSH banding and odd sketches.

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel when the sketches
are XORed, so the remaining bits give a near-exact count of differing samples at a fraction of the
signature size. See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using
Odd Sketches" (2014).
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

NUM_HASHES = 256
SKETCH_BITS = 1024
# Probability of missing a pair exactly at the threshold, for banding and the sketch separately.
FALSE_NEGATIVE_RATE = 1e-6

_SHINGLE_BATCH_SIZE = 512
_ODD_NUMBERS = (
    np.frombuffer(hashlib.shake_128(b"minhash").digest(8 * NUM_HASHES), "<u8") | 1
)
_MULTIPLIERS = _ODD_NUMBERS.astype(np.uint32)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity on `shingle_words`-word shingles, with a match threshold of `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and odd sketches a threshold of 50 to 100"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and size, using the largest size that meets `FALSE_NEGATIVE_RATE`."""
        return next(
            (n_bands, band_size)
            for band_size in range(NUM_HASHES, 0, -1)
            for n_bands in range(1, NUM_HASHES // band_size + 1)
            if (1 - (self.percent / 100) ** band_size) ** n_bands <= FALSE_NEGATIVE_RATE
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum sketch similarity estimate for a candidate pair.

        A matching pair falls below it with probability at most `FALSE_NEGATIVE_RATE`. The number
        of differing samples is binomially distributed, and each sets at most two bits.
        """
        threshold = self.percent / 100
        tail_probability = 0.0
        for n_differing in range(NUM_HASHES, -1, -1):
            probability = (
                threshold ** (NUM_HASHES - n_differing) * (1 - threshold) ** n_differing
            )
            tail_probability += math.comb(NUM_HASHES, n_differing) * probability
            if tail_probability > FALSE_NEGATIVE_RATE:
                break
        return float(estimate_jaccard_from_bits(2 * n_differing + 0.5))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles.

        Words are split on ASCII whitespace, and only A-Z is lowercased. If there are fewer than
        `shingle_words` words, they form a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes * _GOLDEN_RATIO + word_hashes[offset : offset + n_shingles]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the per-band LSH buckets and the odd sketch of a non-empty shingle set."""
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * _MULTIPLIERS
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        samples = (min_hashes + _GOLDEN_RATIO) * _ODD_NUMBERS
        samples = (samples ^ (samples >> 32)) * _GOLDEN_RATIO

        n_bands, band_size = self.banding
        buckets = (
            samples[: n_bands * band_size]
            .reshape(n_bands, band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        flip_counts = np.bincount(
            ((samples >> 32) % SKETCH_BITS).astype(np.intp), minlength=SKETCH_BITS
        )
        return buckets, np.packbits(flip_counts & 1).tobytes()

    def alike(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check which candidates meet the exact Jaccard threshold against a full, non-empty set."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(shingles.searchsorted(flattened), mode="clip") == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )


def estimate_jaccard_from_bits(hamming_distance: np.ndarray | float) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity given two sketches' Hamming distance."""
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_HASHES) * np.log(parity_bias), 0)


def estimate_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity row by row; each row holds one sketch as 64-bit words."""
    return estimate_jaccard_from_bits(np.bitwise_count(left ^ right).sum(axis=-1))
