"""Content-defined runs of windows, used to shuffle identical passages to the same partition.

A window's anchor is its minimizer: the smallest hash among its n-grams, where n is about a third
of the window size. Identical windows have the same anchor regardless of position, and adjacent
windows usually share one, so a text has only about three runs per window length.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash

from paylens.llm.arrays import chunk_rows, flatten_values, lengths_to_offsets, slices

_WINDOWS_PER_BATCH = 1 << 15
_DISCRIMINATING_BYTES = 8
# An odd 64-bit constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _gram_size(window: int) -> int:
    return 1 << max((window // 3).bit_length() - 1, 0)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-byte n-gram at each position. ``size`` must be a power of two."""
    width = min(size, 8)
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    hashes = words * _HASH_MULTIPLIER
    while width < size:
        head = hashes[:-width]
        hashes = (head ^ (head >> 29)) * _HASH_MULTIPLIER + hashes[width:]
        width *= 2
    return hashes


def _sliding_minima(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _find_runs_in_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, window: int
):
    """Return the runs of windows that start in the given ranges, each with its range index."""
    gram_size = _gram_size(window)
    span = window - gram_size + 1
    hashes = _gram_hashes(data, gram_size)
    anchors = _sliding_minima(hashes, span)
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds = np.sort(np.concatenate([changes, starts, stops]))
    range_idx = np.searchsorted(starts, bounds[:-1], "right") - 1
    segment_idx, offsets, n_windows = chunk_rows(
        np.diff(bounds) * (bounds[:-1] < stops[range_idx]), span
    )
    first = bounds[segment_idx] + offsets
    last = first + n_windows - 1
    grams = np.lib.stride_tricks.sliding_window_view(hashes, span)
    anchor = anchors[first]
    leftmost = first + grams[first].argmin(axis=1)
    rightmost = (
        last + span - 1 - (grams[last] == anchor[:, None])[:, ::-1].argmax(axis=1)
    )
    return (
        range_idx[segment_idx],
        first,
        n_windows,
        anchor.view(np.int64),
        leftmost != rightmost,
    )


def find_anchored_runs(texts: pa.Array, window: int) -> list[np.ndarray]:
    """Split the windows of each text into runs that share an anchor.

    Returns each run's text index, starting byte offset, window count, anchor, and whether the
    anchor repeats within the run. If it does not, the run has no duplicate windows. Long texts
    are chunked at fixed offsets, so a text's runs do not depend on the rest of the batch.
    """
    data, offsets = flatten_values(texts)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    chunk_text_idx, chunk_offsets, sizes = chunk_rows(window_counts, _WINDOWS_PER_BATCH)
    starts = offsets[chunk_text_idx] + chunk_offsets
    parts = [[np.empty(0, np.int64)] * 4 + [np.empty(0, bool)]]
    for batch in slices(lengths_to_offsets(sizes), _WINDOWS_PER_BATCH):
        batch_start = starts[batch.start]
        local_starts = starts[batch] - batch_start
        local_stops = local_starts + sizes[batch]
        block = data[batch_start : batch_start + local_stops[-1] + window - 1]
        chunk_idx, run_starts, *rest = _find_runs_in_ranges(
            block, local_starts, local_stops, window
        )
        text_idx = chunk_text_idx[batch][chunk_idx]
        parts.append([text_idx, batch_start + run_starts - offsets[text_idx], *rest])
    return [np.concatenate(column) for column in zip(*parts)]


def _find_nearest_mismatches(
    run: np.ndarray, pos: int, pivot: np.ndarray, pivot_pos: int
) -> tuple[int, int]:
    """Return the nearest mismatches with the aligned pivot before ``pos`` and at or after it."""
    pivot_idx = np.arange(len(run)) + pivot_pos - pos
    differs = (
        (pivot_idx < 0)
        | (pivot_idx >= len(pivot))
        | (run != pivot.take(pivot_idx, mode="clip"))
    )
    diffs = np.flatnonzero(differs)
    return int(diffs[diffs < pos].max(initial=-1)), int(
        diffs[diffs >= pos].min(initial=len(run))
    )


def split_run_by_pivot(
    run: bytes, anchor: int, pivot: bytes, window: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Split a run by where its windows differ from ``pivot``, a fixed run with the same anchor.

    A window's refined anchor also hashes the position of the nearest mismatch on each side and up
    to eight bytes outward from it. It still depends only on the window's content, but reduces skew
    by separating the contexts of a common passage. Yields each part's start, window count, refined
    anchor, and whether that anchor is final, meaning it determines every byte of the windows.
    """
    data = np.frombuffer(run, np.uint8)
    pivot_data = np.frombuffer(pivot, np.uint8)
    gram_size = _gram_size(window)
    pivot_pos = int(_gram_hashes(pivot_data, gram_size).argmin())
    grams = np.lib.stride_tricks.sliding_window_view(
        _gram_hashes(data, gram_size), window - gram_size + 1
    )
    anchor_positions = np.arange(len(grams)) + grams.argmin(axis=1)
    for pos in dict.fromkeys(anchor_positions.tolist()):
        left, right = _find_nearest_mismatches(data, pos, pivot_data, pivot_pos)
        starts = np.flatnonzero(anchor_positions == pos)
        context_sizes = np.clip(
            [left + 1 - starts, starts + window - right], 0, _DISCRIMINATING_BYTES
        )
        start = int(starts[0])
        for (n_left, n_right), windows in groupby(context_sizes.T.tolist()):
            before = n_left and (pos - left, run[left + 1 - n_left : left + 1])
            after = n_right and (right - pos, run[right : right + n_right])
            refined = (
                xxhash.xxh3_64_intdigest(repr((anchor, before, after)).encode()) - 2**63
            )
            count = len(list(windows))
            yield start, count, refined, max(n_left, n_right) < _DISCRIMINATING_BYTES
            start += count
