"""Level-wise tree growth from histograms of binned rows.

Weights and weighted labels are stored as the real and imaginary parts of complex numbers, so a
single addition accumulates both.
"""

import gc
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from paylens.models.binning import SplitLookup
from paylens.models.trees import Ensemble, SplitCondition

# The nodes at this depth fit in one 64-bit mask.
_WORD_LEVELS = 6
# Gains that differ only by rounding error are tied; ties go to the earlier split condition.
_TIE_TOLERANCE = 1e-10
_GC_FREEZE_THRESHOLD = 20_000


class Tree(NamedTuple):
    """Split condition indices per level and leaf values, in ``Ensemble`` order."""

    levels: list[np.ndarray]
    leaves: np.ndarray


def exclude_modules_from_gc() -> None:
    """Freeze live objects, since a worker's post-task GC can take longer than a short task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def router(
    coding: SplitLookup, levels: Sequence[np.ndarray]
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps each row's codes to its node index after the given levels.

    For the top levels, each code value has a bitmask of reachable nodes, and intersecting a row's
    masks leaves exactly one. Deeper levels are traversed one split condition at a time.
    """
    outcomes = np.unpackbits(coding.bitmaps, axis=1)
    top_levels = levels[:_WORD_LEVELS]
    nodes = np.arange(2**_WORD_LEVELS)
    used_ids = np.unique(np.concatenate([[0], *top_levels]))
    unreachable = np.zeros((len(used_ids), 2, len(nodes)), bool)
    for level, split_ids in enumerate(top_levels):
        positions = np.searchsorted(used_ids, split_ids[nodes % 2**level])
        unreachable[positions, 1 - (nodes >> level & 1), nodes] = True
    unreachable[..., 2 ** len(top_levels) :] = True
    split_masks = np.packbits(~unreachable, axis=2, bitorder="little").view("<u8")
    code_masks = np.full((coding.code_count, outcomes.shape[1]), ~np.uint64(0))
    for split_id, outcome_masks in zip(used_ids, split_masks):
        code_masks[coding.code_nos[split_id]] &= outcome_masks.take(outcomes[split_id])

    def route(codes: np.ndarray) -> np.ndarray:
        node_mask = code_masks[0].take(codes[0], mode="clip")
        for value_masks, code in zip(code_masks[1:], codes[1:]):
            node_mask &= value_masks.take(code, mode="clip")
        node = np.bitwise_count(node_mask - np.uint64(1)).astype(np.intp)
        for level, split_ids in enumerate(levels[_WORD_LEVELS:], _WORD_LEVELS):
            flat_idx = (coding.code_nos[split_ids] * len(node)).take(node) + np.arange(
                len(node)
            )
            goes_right = outcomes.take(
                (split_ids * outcomes.shape[1]).take(node) + codes.take(flat_idx)
            )
            node += goes_right.astype(np.intp) << level
        return node

    return route


def allocate_histogram(coding: SplitLookup, node_count: int) -> np.ndarray:
    """Return a zeroed histogram indexed by code column, code value and node."""
    return np.zeros(
        (coding.code_count, 8 * coding.bitmaps.shape[1], node_count), complex
    )


def add_rows(
    tally: np.ndarray, codes: np.ndarray, node: np.ndarray, sums: np.ndarray
) -> None:
    """Add each row's sums to the ``tally`` histogram in place, once per code column."""
    # NumPy adds ten times faster with its built-in dtype than with an unpickled copy of it.
    sums = sums.view(np.complex128)
    for code, code_histogram in zip(codes, tally):
        flat_idx = code * np.intp(tally.shape[2])
        flat_idx += node
        np.add.at(code_histogram.ravel(), flat_idx, sums)


def compute_split_sums(coding: SplitLookup, tally: np.ndarray) -> np.ndarray:
    """Return per-node sums of the rows matching each split condition, followed by node totals."""
    outcomes = np.unpackbits(coding.bitmaps, axis=1)
    outcomes[-1] = 1
    sums = np.empty((len(outcomes), tally.shape[2]), complex)
    for code_idx, code_histogram in enumerate(tally):
        uses_code = coding.code_nos == code_idx
        sums[uses_code] = (
            outcomes[uses_code].astype(float) @ code_histogram.view(float)
        ).view(complex)
    return sums


def split_leaves(tree: Tree, sums: np.ndarray) -> Tree:
    """Split each leaf on the condition that most reduces its squared error, if any does.

    ``sums`` is the output of :func:`compute_split_sums` for the leaves. No level is added if no
    leaf is split.
    """
    means = tree.leaves.copy()
    totals = sums[-1]
    nodes = np.arange(len(tree.leaves))
    np.divide(totals.imag, totals.real, out=means, where=totals.real > 0)
    sums = np.vstack([sums[:-1], np.zeros_like(totals)])
    weight_product = sums.real * (totals.real - sums.real)
    gains = np.zeros(sums.shape)
    np.divide(
        (sums.imag - sums.real * means) ** 2,
        weight_product,
        out=gains,
        where=weight_product > 0,
    )
    max_gain = gains.max(axis=0)
    if not max_gain.any():
        return Tree(tree.levels, means)
    best_splits = np.where(
        max_gain > 0,
        (gains >= max_gain * (1 - _TIE_TOLERANCE)).argmax(axis=0),
        len(sums) - 1,
    )
    child_sums = np.concatenate(
        [totals - sums[best_splits, nodes], sums[best_splits, nodes]]
    )
    means = np.divide(
        child_sums.imag,
        child_sums.real,
        out=np.tile(means, 2),
        where=child_sums.real > 0,
    )
    return Tree([*tree.levels, best_splits], means)


def to_ensemble(
    trees: Sequence[Tree], conditions: Sequence[SplitCondition]
) -> Ensemble:
    """Build an ``Ensemble``. Unsplit nodes can use condition 0, as their leaves are all equal."""
    split_ids = [np.concatenate([np.empty(0, np.intp), *tree.levels]) for tree in trees]
    split_ids = [np.where(ids < len(conditions), ids, 0) for ids in split_ids]
    used_ids = np.unique(np.concatenate(split_ids))
    splits = [np.searchsorted(used_ids, ids) for ids in split_ids]
    return Ensemble(
        0.0, [conditions[i] for i in used_ids], splits, [tree.leaves for tree in trees]
    )
