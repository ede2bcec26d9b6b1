"""Shingle sets and their HyperMinHash sketches.

The top byte of a shingle's 64-bit hash selects one of 256 buckets. Each bucket stores its minimum
hash in a 16-bit floating-point register: the leading-zero count plus one, followed by the ten bits
after the first set bit. A register value of 0 marks an empty bucket.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from paylens.llm.arrays import (
    to_bytes_list,
    hash_rows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
    row_sums,
)
from paylens.llm.words import split_words

NUM_BUCKETS = 256
REGISTER_TYPE = "<u2"

_MANTISSA_BITS = 10
_VALUE_BITS = 52
# A fixed pseudo-random probe order over all buckets, one for each bucket.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort()
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.T.astype(np.uint8, order="C")


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, with offsets.

    A text with fewer than ``size`` words produces a single shingle, or none if it has no words.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    dictionary_hashes = map(xxhash.xxh3_64_intdigest, to_bytes_list(encoded.dictionary))
    word_hashes = np.fromiter(dictionary_hashes, np.uint64)[encoded.indices.to_numpy()]

    n_words = np.diff(offsets)
    pad_lengths = np.where(n_words > 0, np.maximum(size - n_words, 0), 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
    n_shingles = np.maximum(n_words + pad_lengths - size + 1, 0)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(padded, (0, size)), size)
    hashes = hash_rows(windows)[
        concat_ranges(lengths_to_offsets(n_words + pad_lengths)[:-1], n_shingles)
    ]

    shingle_offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(shingle_offsets.tolist()):
        hashes[start:stop].sort()
    unique_indices = np.flatnonzero(_first_occurrence_mask(hashes, shingle_offsets))
    return hashes[unique_indices], np.searchsorted(unique_indices, shingle_offsets)


def _first_occurrence_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-bit fingerprint per set, used to detect identical sets."""
    return np.column_stack(
        [row_sums(hashes, offsets), row_sums(mix64(hashes), offsets)]
    )


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per hash set. Each set must be sorted in ascending order."""
    buckets = hashes >> 56
    min_indices = np.flatnonzero(_first_occurrence_mask(buckets, offsets))
    values = np.maximum(hashes[min_indices] << 8 >> (64 - _VALUE_BITS), 1)
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, NUM_BUCKETS), REGISTER_TYPE)
    rows = element_row_indices(np.diff(np.searchsorted(min_indices, offsets)))
    exponents = _VALUE_BITS - bit_lengths + 1
    registers[rows, buckets[min_indices]] = exponents << _MANTISSA_BITS | mantissas
    return registers


def band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key per band of ``rows_per_band`` registers.

    Sketches are densified first: each empty bucket copies the first non-empty one in its probe
    order. This makes two small sets match in a register at a rate equal to their similarity,
    rather than because both have empty buckets.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        fill_values = densified[rows, buckets] = registers[rows, probe_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    n_bands = NUM_BUCKETS // rows_per_band
    banded = densified[:, : n_bands * rows_per_band].reshape(
        len(densified), n_bands, rows_per_band
    )
    return hash_rows(banded, seed=np.arange(1, n_bands + 1)).view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they have
    the same exponent and mantissa; this sums that probability over all exponents.
    """
    left_rate = left_sizes[:, None] / NUM_BUCKETS
    right_rate = right_sizes[:, None] / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    interval_probs = np.exp(-(left_rate + right_rate) * lower_bounds) - np.exp(
        -(left_rate + right_rate) * 2 * lower_bounds
    )
    step_sizes = lower_bounds / (1 << _MANTISSA_BITS)
    return NUM_BUCKETS * (
        left_rate * right_rate / (left_rate + right_rate) * interval_probs * step_sizes
    ).sum(axis=1)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates and occupied bucket counts for pairs of sets.

    The sets must be non-empty.
    """
    matches = ((left == right) & (left != 0)).sum(axis=1)
    occupied = ((left | right) != 0).sum(axis=1)
    corrected = np.maximum(matches - expected_collisions(left_sizes, right_sizes), 0)
    return corrected / occupied, occupied
