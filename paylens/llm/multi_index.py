"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is a row of 16-bit segments, with one hash table per segment position. After probing the
first j of m tables at radius r and the rest at r - 1, any unseen code has a Hamming distance of at
least ``r * m + j``. The search stops when the k-th best distance is below this lower bound.
"""

import numpy as np

from paylens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
    slices,
)

SEGMENT_TYPE = "<u2"
SEGMENT_BITS = 16

_QUERIES_PER_BATCH = 128
_CANDIDATES_PER_BATCH = 1 << 19
_ROW_BITS = 32


def _first_k_per_group_mask(group_ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first ``k`` occurrences of each value in an ascending array."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids) < k


class MultiIndex:
    """Index for finding the ``k`` nearest codes. Ties are broken by lowest row index."""

    def __init__(self, codes: np.ndarray, k: int):
        # Index only the first k duplicates of each code, since later ones can never be returned.
        code_ids = np.unique(codes, axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(code_ids, kind="stable")
        rows = order[_first_k_per_group_mask(code_ids[order], k)]
        self._codes, self._k = codes, min(k, len(codes))
        self._tables = [
            (
                rows[np.argsort(values)],
                lengths_to_offsets(np.bincount(values, minlength=1 << SEGMENT_BITS)),
            )
            for values in codes[rows].T
        ]
        popcounts = np.bitwise_count(np.arange(1 << SEGMENT_BITS))
        self._flips = [
            np.flatnonzero(popcounts == radius) for radius in range(SEGMENT_BITS + 1)
        ]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's nearest codes, nearest first."""
        starts = range(0, len(queries), _QUERIES_PER_BATCH)
        top_k = np.vstack(
            [
                self._search(queries[start : start + _QUERIES_PER_BATCH])
                for start in starts
            ]
        )
        return np.divmod(top_k, 1 << _ROW_BITS)

    def _search(self, queries: np.ndarray) -> np.ndarray:
        """Return the top-k matches, each packed as distance (high bits) and row index (low bits)."""
        top_k = np.full((len(queries), self._k), np.iinfo(np.int64).max)
        pending = np.arange(len(queries))
        searched_distance = -1
        while len(
            pending := pending[top_k[pending, -1] >> _ROW_BITS > searched_distance]
        ):
            searched_distance += 1
            radius, segment = divmod(searched_distance, len(self._tables))
            for query_indices, rows in self._probe(queries, pending, segment, radius):
                segment_distances = np.bitwise_count(
                    self._codes[rows] ^ queries[query_indices]
                )
                matches = (
                    segment_distances.sum(axis=1, dtype=np.int64) << _ROW_BITS | rows
                )
                closer = np.flatnonzero(matches < top_k[query_indices, -1])
                # Skip duplicates: a code is first found in its earliest minimum-distance segment.
                unseen = closer[segment_distances[closer].argmin(axis=1) == segment]
                top_k = self._merge(top_k, query_indices[unseen], matches[unseen])
        return top_k

    def _probe(
        self, queries: np.ndarray, pending: np.ndarray, segment: int, radius: int
    ):
        """Yield bounded batches of (query, row) pairs that differ by ``radius`` bits in a segment."""
        rows, offsets = self._tables[segment]
        probes = queries[pending, segment, None] ^ self._flips[radius]
        starts = offsets[probes]
        sizes = offsets[probes + 1] - starts
        candidate_counts = sizes.sum(axis=1)
        for batch in slices(
            lengths_to_offsets(candidate_counts), _CANDIDATES_PER_BATCH
        ):
            non_empty = sizes[batch] > 0
            candidate_rows = rows[
                concat_ranges(starts[batch][non_empty], sizes[batch][non_empty])
            ]
            yield pending[batch][
                element_row_indices(candidate_counts[batch])
            ], candidate_rows

    def _merge(
        self, top_k: np.ndarray, query_indices: np.ndarray, matches: np.ndarray
    ) -> np.ndarray:
        query_indices = np.concatenate(
            [np.repeat(np.arange(len(top_k)), self._k), query_indices]
        )
        matches = np.concatenate([top_k.ravel(), matches])
        order = np.lexsort([matches, query_indices])
        return matches[order][
            _first_k_per_group_mask(query_indices[order], self._k)
        ].reshape(top_k.shape)
