"""Wu-Manber search for multiple equal-length patterns in a sequence of integer symbols."""

import numpy as np

from paylens.llm.arrays import hash_rows, concat_ranges

_BLOCK_SIZE = 3
_STRIPE_SIZE = 128
_PREFIX_BITS = 32


class WuManber:
    """Finds every occurrence of the rows of ``patterns``.

    The hash of a window's trailing block indexes a shift table, which gives how far the window can
    advance without skipping a match. When the shift is 0, the same hash selects a bucket of
    candidate patterns. These are filtered by prefix hash and verified by direct comparison.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.width = patterns.shape[1]
        self._block = min(_BLOCK_SIZE, (self.width + 1) // 2)
        self._table_bits = min(max(patterns.size.bit_length() + 1, 12), 24)
        max_shift = self.width - self._block + 1
        self._shifts = np.full(1 << self._table_bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._suffix_hashes(patterns[:, : self.width - shift])] = shift
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(symbols) < self.width:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(symbols, self.width)
        starts = self._stops(windows)
        keys = self._bucket_keys(windows[starts])
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        candidates = self._by_key[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[starts] == self.patterns[candidates]).all(axis=1)
        return starts[is_match], candidates[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of zero-shift windows. Each step advances one cursor per stripe."""
        cursors = np.arange(0, len(windows), _STRIPE_SIZE)
        stripe_ends = np.minimum(cursors + _STRIPE_SIZE, len(windows))
        blocks = windows[:, -self._block :]
        candidate_starts = []
        while len(cursors):
            shifts = self._shifts[self._suffix_hashes(blocks[cursors])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stripe_ends
            cursors = cursors[is_active]
            stripe_ends = stripe_ends[is_active]
        return np.concatenate(candidate_starts)

    def _suffix_hashes(self, rows: np.ndarray) -> np.ndarray:
        return hash_rows(rows[:, -self._block :]) >> (64 - self._table_bits)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        prefix_hashes = hash_rows(rows[:, : -self._block]) >> (64 - _PREFIX_BITS)
        return self._suffix_hashes(rows) << _PREFIX_BITS | prefix_hashes
