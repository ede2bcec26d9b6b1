"""Random forest training on binned rows cached on the executors.

Each row is sampled independently for each tree. Sampled rows with identical bin codes are then
aggregated, so each level scans only distinct codes. One aggregation keyed by tree grows a level
for a batch of trees, and only the selected splits are collected to the driver. Rows are sorted by
code, so each task touches few nodes.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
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
from paylens.models.binning import SplitLookup, build_code_columns
from paylens.models.fitted import FittedModel, fit_encoding
from paylens.models.mllib import find_numeric_thresholds
from paylens.operators.condensing import condensed
from paylens.operators.features import FeatureSpec
from paylens.operators.sampling import poisson_draws

# Bounds task memory: the histogram has an entry per code value for every node a block reaches.
MAX_BINNED_DEPTH = 12

_ROWS_PER_BLOCK = 200_000
_MAX_ROWS_PER_TASK = 2_000_000
_TREES_AT_ONCE = 10
_MAX_SUMS_PER_BATCH = 2**22

# Distinct codes, their row counts, and the per-row labels and hashes.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Node indices within a tree, and their sums for each candidate split.
NodeSums = tuple[np.ndarray, np.ndarray]
# The sampled codes and their sums for each tree in a batch.
Resamples = list[tuple[np.ndarray, np.ndarray]]


def _find_thresholds(train: DataFrame, spec: FeatureSpec, name: str) -> list[float]:
    with condensed(train, FeatureSpec(spec.label, numbers=(name,))) as (
        values_df,
        weighted_spec,
    ):
        return find_numeric_thresholds(values_df, weighted_spec, name)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        table = pa.table(first_batch)
        while (
            len(table) < _ROWS_PER_BLOCK and (batch := next(batches, None)) is not None
        ):
            table = pa.concat_tables([table, pa.table(batch)])
        *codes, labels, hashes = (column.to_numpy() for column in table.columns)
        codes = np.array(codes)
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        block = (
            codes.take(starts, axis=1),
            np.diff(starts, append=len(table)),
            labels,
            hashes,
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _build_blocks(
    train: DataFrame, code_cols: Sequence[Column], label: str, seed: int
) -> RDD:
    """Pack rows into blocks, hashing each row by its content and row number among duplicates."""
    content_hash = F.xxhash64(F.lit(seed), F.struct("*")).alias("content")
    rows = train.select(
        *code_cols, content_hash, F.col(label).cast("double").alias("label")
    )
    row_count = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    active_cores = min(math.ceil(row_count / _ROWS_PER_BLOCK), cores)
    num_partitions = active_cores * math.ceil(
        row_count / active_cores / _MAX_ROWS_PER_TASK
    )
    code_names = rows.columns[:-2]
    sort_cols = rows.columns[:-1]
    duplicate_idx = F.row_number().over(Window.partitionBy(sort_cols).orderBy("label"))
    hashed_df = rows.repartitionByRange(num_partitions, *sort_cols).select(
        *code_names, "label", F.xxhash64(*sort_cols, duplicate_idx).alias("hash")
    )
    return hashed_df.mapInArrow(_pack_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _resample_block(
    draw: Callable[[np.ndarray], np.ndarray], block: Block
) -> Resamples:
    codes, counts, labels, hashes = block
    code_idx = np.repeat(np.arange(len(counts)), counts)
    resamples = []
    for weights in draw(hashes).T:
        sums = np.bincount(code_idx, weights) + 1j * np.bincount(
            code_idx, weights * labels
        )
        sampled_idx = np.flatnonzero(sums.real)
        resamples.append((codes.take(sampled_idx, axis=1), sums.take(sampled_idx)))
    return resamples


def _compute_leaf_sums(
    coding: SplitLookup, trees: Sequence[Tree], blocks: Iterator[Resamples]
) -> Iterator[tuple[int, NodeSums]]:
    """Yield the split sums of the non-empty leaves for each block and tree."""
    exclude_modules_from_gc()
    routers = [router(coding, tree.levels) for tree in trees]
    for resamples in blocks:
        for tree_idx, (codes, sums) in enumerate(resamples):
            codes = codes.astype(np.intp)
            leaf_idx = routers[tree_idx](codes)
            has_rows = np.bincount(leaf_idx) > 0
            histogram = allocate_histogram(coding, has_rows.sum())
            add_rows(histogram, codes, (has_rows.cumsum() - 1).take(leaf_idx), sums)
            yield tree_idx, (
                np.flatnonzero(has_rows),
                compute_split_sums(coding, histogram).T,
            )


def _merge_node_sums(one: NodeSums, other: NodeSums) -> NodeSums:
    nodes = np.union1d(one[0], other[0])
    total = np.zeros((len(nodes), one[1].shape[1]), complex)
    for node_ids, sums in (one, other):
        total[np.searchsorted(nodes, node_ids)] += sums
    return nodes, total


def _grow_next_level(
    blocks: RDD, coding: SplitLookup, trees: Sequence[Tree]
) -> list[Tree]:
    def split_tree(tree_sums: tuple[int, NodeSums]) -> tuple[int, tuple]:
        tree_idx, (node_ids, sums) = tree_sums
        leaf_sums = np.zeros((sums.shape[1], len(trees[tree_idx].leaves)), complex)
        leaf_sums[:, node_ids] = sums.T
        return tree_idx, tuple(split_leaves(trees[tree_idx], leaf_sums))

    num_partitions = min(len(trees), blocks.getNumPartitions())
    sums_by_tree = blocks.mapPartitions(
        partial(_compute_leaf_sums, coding, trees)
    ).reduceByKey(_merge_node_sums, num_partitions)
    updated_trees = sums_by_tree.map(split_tree).collectAsMap()
    return [Tree(*updated_trees[tree_idx]) for tree_idx in range(len(trees))]


def _grow_trees(
    rows: RDD, coding: SplitLookup, tree_ids: range, max_depth: int
) -> list[list[Tree]]:
    """Grow a batch of trees and return their state at each depth, starting from 0."""
    blocks = rows.map(partial(_resample_block, poisson_draws(tree_ids)))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    trees_by_depth = [[Tree([], np.zeros(1))] * len(tree_ids)]
    try:
        for _ in range(max_depth):
            trees_by_depth.append(_grow_next_level(blocks, coding, trees_by_depth[-1]))
    finally:
        blocks.unpersist()
    return trees_by_depth


def grow_forests(
    train: DataFrame,
    spec: FeatureSpec,
    tree_count: int,
    depths: Sequence[int],
    seed: int,
) -> list[FittedModel]:
    """Fit the encoding and one forest, and return a model truncated to each requested depth."""
    encoding = fit_encoding(train, spec)
    thresholds = {name: _find_thresholds(train, spec, name) for name in spec.numbers}
    code_cols, conditions, coding = build_code_columns(encoding, thresholds)
    sums_per_tree = len(coding.code_nos) * 2 ** (max(depths) - 1)
    batch_size = min(math.ceil(_MAX_SUMS_PER_BATCH / sums_per_tree), _TREES_AT_ONCE)
    tree_batches = [
        range(tree_count)[i : i + batch_size] for i in range(0, tree_count, batch_size)
    ]
    rows = _build_blocks(train, code_cols, spec.label, seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        fitted_batches = [
            _grow_trees(rows, coding, tree_ids, max(depths))
            for tree_ids in tree_batches
        ]
    finally:
        rows.unpersist()
    forests = [
        [
            Tree(levels, means / tree_count)
            for batch in fitted_batches
            for levels, means in batch[depth]
        ]
        for depth in depths
    ]
    return [
        FittedModel(encoding, to_ensemble(trees, conditions), spec) for trees in forests
    ]
