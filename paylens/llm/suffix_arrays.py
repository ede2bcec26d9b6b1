"""Sparse suffix arrays of bounded depth, and longest previous factors derived from them."""

import numpy as np


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. Returns the sort order, as indices into
    ``starts``, and the longest common prefix (LCP) length of each suffix and its predecessor.
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return order, np.append(
        0,
        np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        ),
    )


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray, min_length: int):
    """Return each sorted suffix's LCP with the nearest preceding suffix at a smaller position.

    The search is vectorized with pointer jumping: each suffix skips the candidates that its
    neighbor has already ruled out.
    """
    pointers = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
):
    """Return the length of each sorted suffix's longest prefix that occurs at an earlier position.

    The best match is the nearest preceding or following suffix in sort order with a smaller
    position. Factors shorter than ``min_length`` (at least 1) are pruned and reported as 0.
    """
    backward = _lcp_with_previous_smaller(positions, lcp, min_length)
    forward = _lcp_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(backward, forward[::-1])
