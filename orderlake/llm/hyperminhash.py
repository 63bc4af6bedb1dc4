"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with 16 bits per bucket.

The high bits of an element's hash select one of 256 buckets, and the low bits are read as a
fraction. Each bucket's register stores its minimum fraction in a compact floating-point format:
6 bits for the leading-zero count and 10 for the mantissa. An empty bucket's register is 0.
"""

from collections.abc import Sequence

import numpy as np

from orderlake.llm.words import mix64

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
MANTISSA_BITS = 10
_FRACTION_BITS = 53
# Maximum probability that two sets exactly at the similarity threshold share no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def build_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one sketch (a row of registers) for each set of 64-bit hashes."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *hash_sets])
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    flat_indices = rows * BUCKETS + (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    minima = np.ones(len(hash_sets) * BUCKETS)
    np.minimum.at(
        minima,
        flat_indices,
        (hashes & ((1 << _FRACTION_BITS) - 1) | 1) / 2.0**_FRACTION_BITS,
    )
    significand, exponent = np.frexp(minima)
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((1 - exponent) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def choose_band_width(threshold: float) -> int:
    """Return the largest LSH band width, in registers, within ``MAX_FALSE_NEGATIVE_RATE``.

    Wider bands produce fewer false positives.
    """
    widths = range(1, BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit key for every band of ``width`` registers in each sketch."""
    num_bands = BUCKETS // width
    multipliers = mix64(np.arange(1, num_bands * width + 1, dtype=np.uint64)) | 1
    terms = _filled(sketches)[:, : num_bands * width] * multipliers
    return terms.reshape(-1, num_bands, width).sum(axis=2).view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each other set, correcting for random collisions."""
    matches = ((other_sketches == sketch) & (sketch > 0)).sum(axis=1)
    num_non_empty = ((other_sketches | sketch) > 0).sum(axis=1)
    return (matches - expected_collisions(size, other_sizes)) / num_non_empty


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    A bucket's minimum fraction is exponentially distributed, with a rate equal to the number of
    elements per bucket. Two minima collide if they fall in the same mantissa step, and near x a
    step is about x / (2 ln 2) / 1024 wide.
    """
    rate = (size + other_sizes) / BUCKETS
    size_balance = (size / BUCKETS) * (other_sizes / BUCKETS) / rate**2
    prob_below_one = 1 - np.exp(-rate) * (1 + rate)
    return (
        BUCKETS * size_balance * prob_below_one / (2 * np.log(2) * (1 << MANTISSA_BITS))
    )


def min_jaccard_estimate(threshold: float) -> float:
    """Return the cutoff for pruning candidates: six standard deviations below ``threshold``."""
    return threshold - 6 * np.sqrt(max(threshold * (1 - threshold), 0.1) / BUCKETS)


def _filled(sketches: np.ndarray) -> np.ndarray:
    """Densify sketches: each empty bucket copies the first non-empty one in its fixed probe order.

    Otherwise all short texts would collide on their empty bands (Shrivastava, 2017).
    """
    ranks = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    densified = sketches.copy()
    rows, buckets = np.nonzero((sketches == 0) & sketches.any(axis=1, keepdims=True))
    for source_buckets in np.argsort(ranks, axis=1).T:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = sketches[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified
