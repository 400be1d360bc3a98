"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with floating-point encoded registers.

A set's hashes are assigned to buckets by their leading bits. Each bucket has a 16-bit register that
encodes its minimum hash as the position of the first set bit plus the next ten bits. A register
value of 0 marks an empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from buyerscope.llm.arrays import mix64

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 2**BUCKET_BITS
SKETCH_DTYPE = np.dtype([("size", "<i8"), ("registers", "<u2", NUM_BUCKETS)])
# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_BAND_MISS_RATE = 1e-5
# A pair is pruned if its estimated similarity is this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 5


def sketch_sets(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one sketch per set. Each set must be a sorted array of distinct uint64 hashes."""
    min_hashes = np.zeros((len(hash_sets), NUM_BUCKETS), np.uint64)
    for row, hashes in zip(min_hashes, hash_sets):
        # The last write to an index wins, so assigning in reverse keeps each bucket's minimum.
        row[hashes[::-1] >> 64 - BUCKET_BITS] = hashes[::-1] << BUCKET_BITS >> 11 | 1
    fraction, exponent = np.frexp(min_hashes * 2.0**-53)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    sketches = np.empty(len(hash_sets), SKETCH_DTYPE)
    sketches["size"] = [len(hashes) for hashes in hash_sets]
    sketches["registers"] = np.where(
        min_hashes > 0, (1 - exponent) << MANTISSA_BITS | mantissa, 0
    )
    return sketches


def choose_band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that meets ``MAX_BAND_MISS_RATE``, or else 1."""
    widths = range(1, 17)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= MAX_BAND_MISS_RATE
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each sketch. The sets must be non-empty.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first non-empty
    bucket in a fixed random probe order. Otherwise all short texts would collide on empty bands.
    """
    probes = (
        mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
        .reshape(NUM_BUCKETS, -1)
        .argsort(axis=0)
    )
    source_buckets = np.tile(np.arange(NUM_BUCKETS), (len(registers), 1))
    rows, buckets = np.nonzero(registers == 0)
    for probe in probes:
        source_buckets[rows, buckets] = probe[buckets]
        is_empty = registers[rows, probe[buckets]] == 0
        rows, buckets = rows[is_empty], buckets[is_empty]
    densified = (
        source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
    ).view(np.uint64)
    num_bands = NUM_BUCKETS // width
    keys = np.arange(num_bands, dtype=np.uint64) << 32
    for start in range(0, num_bands * width, num_bands):
        keys = mix64(keys + densified[:, start : start + num_bands])
    return keys.view(np.int64)


def _expected_collisions(sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions between disjoint sets, for each pair of sizes.

    A bucket's minimum is approximately exponentially distributed, and every power-of-two interval
    of its range has the same number of register values.
    """
    rates = sizes / NUM_BUCKETS
    pair_rates = rates[:, None] + rates
    rate_grid = np.geomspace(pair_rates.min(), pair_rates.max(), 32)
    lower_bounds = 0.5 ** np.arange(1, 41)
    survival = np.exp(-np.outer(rate_grid, lower_bounds))
    same_interval = np.interp(
        pair_rates, rate_grid, (survival - survival**2) @ lower_bounds
    )
    return (
        NUM_BUCKETS
        * np.outer(rates, rates)
        / pair_rates
        * same_interval
        / 2**MANTISSA_BITS
    )


def _count_register_matches(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of sketches, count matching non-empty buckets and buckets filled in either."""
    empty_mask = (registers == 0).astype(np.float32)
    n_both_empty = empty_mask @ empty_mask.T
    n_equal = np.array(
        [(registers == row).sum(axis=1, dtype=np.int16) for row in registers]
    )
    return n_equal - n_both_empty, NUM_BUCKETS - n_both_empty


def estimate_jaccard(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise collision-corrected Jaccard estimates and the bucket count used for each."""
    n_matching, n_filled = _count_register_matches(sketches["registers"])
    return (n_matching - _expected_collisions(sketches["size"])) / n_filled, n_filled


def may_be_similar(sketches: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the sketch pairs whose Jaccard similarity could reach ``threshold``."""
    sizes = sketches["size"]
    estimate, n_filled = estimate_jaccard(sketches)
    # Finite population correction: buckets sample the union without replacement, and cover most
    # of a small union.
    union_sizes = (sizes[:, None] + sizes) / (1 + threshold)
    unsampled_fraction = np.clip(1 - n_filled / union_sizes, 0, 1)
    margin = (
        MARGIN_STANDARD_ERRORS
        * np.sqrt(threshold * (1 - threshold) * unsampled_fraction / n_filled)
        + 2 / n_filled
    )
    size_ratios = np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
    return (estimate >= threshold - margin) & (size_ratios >= threshold)
