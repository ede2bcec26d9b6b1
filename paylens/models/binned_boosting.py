"""Histogram-based gradient boosting over binned rows cached on the executors.

Each tree level takes one aggregation: tasks sum weights and residuals by node and candidate split,
and Spark merges the partial sums. Only these sums reach the driver, regardless of table size.
Only the lower-weight sibling is aggregated; the other is derived by subtraction from the parent.
Multiple fits on the same rows are trained together and share each level's aggregation.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.models.binned_trees import (
    Tree,
    add_rows,
    split_leaves,
    exclude_modules_from_gc,
    allocate_histogram,
    router,
    to_ensemble,
    compute_split_sums,
)
from paylens.models.binning import BinnedRows, SplitLookup
from paylens.models.trees import Ensemble

# Limits histogram size: each task holds one sum per value, per code, per node of a level.
MAX_BINNED_DEPTH = 10

_ROWS_PER_BLOCK = 40_000
_ROWS_PER_TASK = 300_000
_ROUNDS_PER_CACHE = 2
_ROUNDS_PER_CHECKPOINT = 10 * _ROUNDS_PER_CACHE
# A difference below this fraction of its operands loses too much precision to cancellation.
_MIN_DIFFERENCE = 1e-4

# A block of rows: bin codes, weights, and weighted residuals keyed by fit id.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]


class BoostingSchedule(NamedTuple):
    """Settings for one fit. Each entry in ``steps`` is the learning rate of one tree."""

    steps: Sequence[float]
    max_depth: int


class _TreeGrowthState(NamedTuple):
    """A partial tree, a mask of leaves to sum, and trees not yet applied to cached residuals."""

    tree: Tree
    wanted: np.ndarray
    pending: Sequence[Tree]


def _build_blocks(rows: DataFrame, fit_count: int) -> RDD:
    """Pack rows into blocks, merging rows with equal codes, with at most one partition per core.

    Equal codes are grouped by sorting on their hash, since one column sorts faster than several.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            table = pa.table(first_batch)
            while (
                len(table) < _ROWS_PER_BLOCK
                and (batch := next(batches, None)) is not None
            ):
                table = pa.concat_tables([table, pa.table(batch)])
            columns = [column.to_numpy() for column in table.columns]
            codes = np.array(columns[:-2])
            group_starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
            weight, label_sum = (
                np.add.reduceat(sums, group_starts) for sums in columns[-2:]
            )
            block = (
                codes.take(group_starts, axis=1),
                weight,
                dict.fromkeys(range(fit_count), label_sum),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(math.ceil(rows.count() / _ROWS_PER_TASK), n_cores)
    code_cols = rows.columns[:-2]
    partitioned_df = rows.repartition(n_partitions, *code_cols).sortWithinPartitions(
        F.xxhash64(*code_cols)
    )
    return partitioned_df.mapInArrow(pack_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _make_residual_updater(
    coding: SplitLookup, trees: Sequence[Tree]
) -> Callable[..., np.ndarray]:
    """Return a function that subtracts the weighted predictions of ``trees`` from residuals."""
    routers = [(router(coding, tree.levels), tree.leaves) for tree in trees]

    def subtract_predictions(
        codes: np.ndarray, weight: np.ndarray, residual: np.ndarray
    ) -> np.ndarray:
        for route, leaf_values in routers:
            residual = residual - weight * leaf_values.take(route(codes), mode="clip")
        return residual

    return subtract_predictions


def _update_residuals(
    coding: SplitLookup, trees: Mapping[int, Sequence[Tree]], blocks: Iterator[Block]
) -> Iterator[Block]:
    """Subtract each fit's tree predictions from its residuals, dropping fits not in ``trees``."""
    updaters = {
        fit_id: _make_residual_updater(coding, fit_trees)
        for fit_id, fit_trees in trees.items()
    }
    for codes, weight, residuals in blocks:
        indexes = codes.astype(np.intp)
        yield codes, weight, {
            fit_id: updaters[fit_id](indexes, weight, residuals[fit_id])
            for fit_id in trees
        }


def _compute_leaf_sums(
    coding: SplitLookup,
    growing: Mapping[int, _TreeGrowthState],
    blocks: Iterator[Block],
):
    """Yield one partition's ``compute_split_sums`` result for each fit's selected leaves."""
    exclude_modules_from_gc()
    routers = {
        fit_id: router(coding, state.tree.levels) for fit_id, state in growing.items()
    }
    updaters = {
        fit_id: _make_residual_updater(coding, state.pending)
        for fit_id, state in growing.items()
    }
    histograms = {
        fit_id: allocate_histogram(coding, state.wanted.sum())
        for fit_id, state in growing.items()
    }
    for block_codes, weights, residuals in blocks:
        block_codes = block_codes.astype(np.intp)
        for fit_id, (tree, leaf_mask, _) in growing.items():
            codes, weight, residual, leaf_ids = (
                block_codes,
                weights,
                residuals[fit_id],
                routers[fit_id](block_codes),
            )
            if tree.levels:
                row_indices = np.flatnonzero(leaf_mask.take(leaf_ids, mode="clip"))
                codes, weight, residual, leaf_ids = (
                    values.take(row_indices, axis=-1)
                    for values in (codes, weight, residual, leaf_ids)
                )
                leaf_ids = (leaf_mask.cumsum() - 1).take(leaf_ids)
            sums = weight.astype(complex)
            sums.imag = updaters[fit_id](codes, weight, residual)
            add_rows(histograms[fit_id], codes, leaf_ids, sums)
    yield {
        fit_id: compute_split_sums(coding, histogram)
        for fit_id, histogram in histograms.items()
    }


def _select_leaves_to_sum(split_ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Select each node's lower-weight child, or both if subtraction would lose precision."""
    true_sums = np.where(
        split_ids < len(sums) - 1, sums[split_ids, np.arange(len(split_ids))], 0
    )
    false_sums = sums[-1] - true_sums
    has_lower_weight = np.array(
        [false_sums.real < true_sums.real, false_sums.real >= true_sums.real]
    )
    loses_precision = np.abs(
        [false_sums.imag, true_sums.imag]
    ) < _MIN_DIFFERENCE * np.abs(sums.imag).max(axis=0)
    return (has_lower_weight | loses_precision).ravel()


def _derive_sibling_sums(
    found: np.ndarray, leaf_mask: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return sums for all leaves, deriving those missing from ``found`` as parent minus sibling."""
    sums = np.zeros((len(found), len(leaf_mask)), complex)
    sums[:, leaf_mask] = found
    return np.where(
        leaf_mask, sums, np.tile(parents, 2) - np.roll(sums, parents.shape[1], axis=1)
    )


def _grow_trees(
    blocks: RDD,
    coding: SplitLookup,
    max_depths: Mapping[int, int],
    pending_trees: Mapping[int, Sequence[Tree]],
) -> dict[int, Tree]:
    """Grow one tree per fit, up to that fit's maximum depth."""
    trees = dict.fromkeys(max_depths, Tree([], np.zeros(1)))
    sums = {}
    growing = {
        fit_id: _TreeGrowthState(trees[fit_id], np.ones(1, bool), pending_trees[fit_id])
        for fit_id in max_depths
    }
    while growing:
        partition_sums = blocks.mapPartitions(
            partial(_compute_leaf_sums, coding, growing)
        )
        leaf_sums = partition_sums.reduce(
            lambda acc, x: {fit_id: acc[fit_id] + x[fit_id] for fit_id in acc}
        )
        current_states, growing = growing, {}
        for fit_id, (tree, leaf_mask, _) in current_states.items():
            sums[fit_id] = (
                _derive_sibling_sums(leaf_sums[fit_id], leaf_mask, sums[fit_id])
                if tree.levels
                else leaf_sums[fit_id]
            )
            trees[fit_id] = split_leaves(tree, sums[fit_id])
            if len(tree.levels) < len(trees[fit_id].levels) < max_depths[fit_id]:
                leaf_mask = _select_leaves_to_sum(
                    trees[fit_id].levels[-1], sums[fit_id]
                )
                growing[fit_id] = _TreeGrowthState(
                    trees[fit_id], leaf_mask, pending_trees[fit_id]
                )
    return trees


def boost(
    binned: BinnedRows, schedules: Sequence[BoostingSchedule]
) -> Iterator[tuple[int, Ensemble]]:
    """Run multiple fits in shared passes, yielding each one's index and ensemble as it finishes."""
    blocks = _build_blocks(binned.rows, len(schedules))
    coding = binned.coding
    trees, cached_rdds, cached_rounds = [[] for _ in schedules], [], 0
    try:
        for round_index in range(max(len(schedule.steps) for schedule in schedules)):
            max_depths = {
                fit_id: schedule.max_depth
                for fit_id, schedule in enumerate(schedules)
                if round_index < len(schedule.steps)
            }
            pending_trees = {
                fit_id: trees[fit_id][cached_rounds:] for fit_id in max_depths
            }
            if round_index % _ROUNDS_PER_CACHE == 0:
                blocks = blocks.mapPartitions(
                    partial(_update_residuals, coding, pending_trees)
                )
                # Blocks are already bytes; serialized storage would decompress them on every pass.
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                pending_trees, cached_rounds = (
                    dict.fromkeys(max_depths, ()),
                    round_index,
                )
                if round_index % _ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            new_trees = _grow_trees(blocks, coding, max_depths, pending_trees)
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for fit_id, (levels, leaf_means) in new_trees.items():
                trees[fit_id].append(
                    Tree(levels, schedules[fit_id].steps[round_index] * leaf_means)
                )
                if len(trees[fit_id]) == len(schedules[fit_id].steps):
                    yield fit_id, to_ensemble(trees[fit_id], binned.questions)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
