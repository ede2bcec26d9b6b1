"""Distributed n-gram counting and lookup, shuffling one window per token position.

``streams`` is a DataFrame of packed symbol streams, one text per row. Its positions are partitioned
by routing key (``route``) into as many bounded-size shards as needed. Sampling only balances the
shards and never affects counts or sums. Windows are three times the size of their text, so shards
are processed in ``SHUFFLE_PASSES`` shuffles, each of which is released before the next.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from paylens.execution import materialize_lookup_table
from paylens.llm.arrays import to_binary_column, flatten_values, element_row_indices
from paylens.llm.grams import (
    CODE_TYPE,
    EMPTY_GRAM,
    NO_GRAM,
    PACKED_SCHEMA,
    START,
    GramRouter,
    extended,
    gram_keys,
    pack_symbols,
    unpack,
    take_windows,
    sliding_windows,
)
from paylens.llm.staging import Stage
from paylens.llm.tasks import make_batch_factory, broadcast_model, slice_batches

POSITIONS_PER_SHARD = 1 << 19
MAX_HOT_GRAMS = 1 << 21
SHUFFLE_PASSES = 3

_HOT_SHARD_FRACTION = 1 / 8
_SAMPLES_PER_SHARD = 1 << 10
_SLICE_BYTES = 1 << 19
_BATCHES_PER_GROUP = 32
_LOOKUP_BATCH_BYTES = 1 << 18
_GRAMS_SCHEMA = "depth int, key long, suffix long, context long, route long, count long, hot_context boolean"
_LINKED_GRAMS_SCHEMA = f"{_GRAMS_SCHEMA}, suffix_count long, may_be_suffix boolean"
_ENTRIES_SCHEMA = "shard int, keys binary, values binary"
_SUM_COLUMNS = ("gram_weights", "word_weights", "word_hits")
_TOTALS_SCHEMA = "row long, gram_weights double, word_weights double, word_hits long"


def _create_task_rng() -> np.random.Generator:
    """Create a generator seeded by partition ID, so task retries are deterministic."""
    return np.random.default_rng(TaskContext.get().partitionId())


def _estimate_counts(
    streams: DataFrame,
    width: int,
    shard_size: int,
    key_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Sample windows to estimate the count (``places``) of each ``value`` from ``key_fn``."""
    sample_rate = min(_SAMPLES_PER_SHARD / shard_size, 1)
    make_batch = make_batch_factory("value long")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = _create_task_rng()
        for batch in slice_batches(batches, "codes", _SLICE_BYTES):
            windows = sliding_windows(unpack(batch)[0], width)
            indices = rng.choice(
                len(windows), rng.binomial(len(windows), sample_rate), replace=False
            )
            values = key_fn(take_windows(windows, indices))
            yield make_batch(values[values != NO_GRAM])

    sampled = streams.mapInArrow(sample_partition, "value long")
    return sampled.groupBy("value").agg((F.count("*") / sample_rate).alias("places"))


def fit_router(
    streams: DataFrame, width: int, shard_size: int = POSITIONS_PER_SHARD
) -> GramRouter:
    """Build a router from the hot n-grams of up to ``width`` symbols that would skew a shard."""
    counts = _estimate_counts(streams, width, shard_size, gram_keys)
    frequent = counts.where(F.col("places") >= _HOT_SHARD_FRACTION * shard_size)
    hot_grams = (
        frequent.orderBy(F.desc("places"), "value").limit(MAX_HOT_GRAMS).toArrow()
    )
    return GramRouter(width, shard_size, pd.Index(hot_grams["value"].to_numpy()))


def _shard_count(streams: DataFrame, router: GramRouter, n_lookup_rows: int = 0) -> int:
    n_bytes = streams.agg(F.zeroifnull(F.sum(F.length("codes")))).first()[0]
    required_shards = math.ceil(
        max(n_bytes / CODE_TYPE.itemsize, n_lookup_rows) / router.shard_places
    )
    return max(required_shards, streams.sparkSession.sparkContext.defaultParallelism)


def _routes_to_shards(routes: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute ``routes % n_shards`` by floor division, which NumPy vectorises, unlike ``%``."""
    return (routes - routes // n_shards * n_shards).astype(np.min_scalar_type(n_shards))


def _group_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort by shard, each block's shard ID, and the block offsets."""
    order = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    return order, shards[order[starts]], np.append(starts, len(order))


def _partition_windows(
    streams: DataFrame,
    router_bc: Broadcast,
    n_shards: int,
    pass_index: int,
    with_rows: bool = False,
) -> DataFrame:
    """Pack the windows of one shuffle pass into a block per input slice and shard.

    If ``with_rows`` is set, the ``rows`` column holds each window's source row ID.
    """
    schema = f"shard int, {PACKED_SCHEMA}" + (", rows binary" if with_rows else "")
    make_batch = make_batch_factory(schema)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = router_bc.value.width
        in_pass = np.arange(n_shards) % SHUFFLE_PASSES == pass_index
        for batch in slice_batches(batches, "codes", _SLICE_BYTES):
            stream, offsets = unpack(batch)
            windows = sliding_windows(stream, width)
            text_indices = element_row_indices(np.diff(offsets))
            row_ids = batch["row"].to_numpy()
            routes = router_bc.value.routes(windows)
            # Partition unrouted windows by row ID and offset, both stable across passes and retries.
            unrouted = np.flatnonzero(routes == NO_GRAM)
            routes[unrouted] = (
                extended(EMPTY_GRAM, row_ids[text_indices[unrouted]])
                + unrouted
                - offsets[text_indices[unrouted]]
            )
            shards = _routes_to_shards(routes, n_shards)
            pass_positions = np.flatnonzero(in_pass.take(shards))
            order, shard_ids, block_offsets = _group_by_shard(shards[pass_positions])
            positions = pass_positions[order]
            packed = pack_symbols(
                take_windows(windows, positions).ravel(), block_offsets * width
            )
            row_id_columns = (
                [to_binary_column(row_ids[text_indices[positions]], block_offsets)]
                if with_rows
                else []
            )
            yield make_batch(shard_ids, *packed, *row_id_columns)

    return streams.mapInArrow(assign_shards, schema)


def _find_frequent_grams(
    windows: np.ndarray, router: GramRouter, min_count: int
) -> Iterator[tuple]:
    """Yield a shard's frequent or hot n-grams by depth, pruning the rest before extending."""
    positions = np.arange(len(windows))
    suffixes = np.full(len(windows), EMPTY_GRAM)
    for depth, symbols in enumerate(windows.T[::-1]):
        first_symbols = symbols[positions]
        group_ids, keys = pd.factorize(extended(suffixes, first_symbols))
        counts = np.bincount(group_ids)
        representatives = np.empty(len(keys), np.intp)
        representatives[group_ids] = np.arange(len(group_ids))
        keep_mask = (counts >= min_count) | router.is_hot(keys)
        grams = take_windows(windows, positions[representatives[keep_mask]])[
            :, -depth - 1 :
        ]
        contexts = reduce(extended, grams.T[-2::-1], np.full(len(grams), EMPTY_GRAM))
        link_columns = (
            suffixes[representatives[keep_mask]],
            contexts,
            router.routes(grams),
        )
        hot_context = (
            router.routes(grams[:, :-1]) == NO_GRAM if depth else pa.nulls(len(grams))
        )
        yield np.full(len(grams), depth), keys[keep_mask], *link_columns, counts[
            keep_mask
        ], hot_context
        extendable = np.flatnonzero(keep_mask[group_ids] & (first_symbols != START))
        positions = positions[extendable]
        suffixes = keys[group_ids[extendable]]


def _add_suffix_stats(grams: pa.Table) -> pa.Table:
    """Add shard-local suffix statistics. A routed n-gram is co-located with all its extensions."""
    has_route = pc.not_equal(grams["route"], NO_GRAM)
    routed = grams.select(["key", "count"]).filter(has_route)
    suffix_count = routed["count"].take(pc.index_in(grams["suffix"], routed["key"]))
    may_be_suffix = pc.or_(
        pc.is_in(grams["key"], grams["suffix"]), pc.invert(has_route)
    )
    grams = grams.append_column("suffix_count", suffix_count)
    return grams.append_column("may_be_suffix", may_be_suffix)


def count_grams(
    streams: DataFrame, router: GramRouter, min_count: int, stage: Stage
) -> DataFrame:
    """Count all n-grams that occur at least ``min_count`` times.

    Each row has a ``depth``, ``key``, ``route`` and exact ``count``. ``suffix`` is the key of the
    n-gram without its first symbol, and ``context`` is the key without its last. Routed n-grams are
    counted within one shard; unrouted ones are aggregated across all shards. ``hot_context`` is
    true if the context is unrouted, and ``suffix_count`` is null if the suffix is unrouted. If
    ``may_be_suffix`` is false, the n-gram is not a suffix of any other.
    """
    router_bc = broadcast_model(streams.sparkSession, router)
    make_batch = make_batch_factory(_GRAMS_SCHEMA)
    n_shards = _shard_count(streams, router)

    def count_shard(blocks: pa.Table) -> pa.Table:
        windows = unpack(blocks)[0].reshape(-1, router_bc.value.width)
        levels = _find_frequent_grams(windows, router_bc.value, min_count)
        return _add_suffix_stats(
            pa.Table.from_batches([make_batch(*level) for level in levels])
        )

    def run_pass(pass_index: int) -> DataFrame:
        blocks = _partition_windows(streams, router_bc, n_shards, pass_index)
        return stage(
            blocks.groupBy("shard").applyInArrow(count_shard, _LINKED_GRAMS_SCHEMA)
        )

    shard_counts = reduce(DataFrame.union, map(run_pass, range(SHUFFLE_PASSES)))
    unrouted_groups = shard_counts.where(F.col("route") == NO_GRAM).groupBy(
        *shard_counts.drop("count").columns
    )
    unrouted_counts = stage(unrouted_groups.agg(F.sum("count").alias("count")))
    total_counts = shard_counts.where(F.col("route") != NO_GRAM).unionByName(
        unrouted_counts
    )
    return total_counts.where(F.col("count") >= min_count)


def _entries(keys: np.ndarray, values: np.ndarray, shards: np.ndarray) -> tuple:
    """Pack keys and their value rows into ``_ENTRIES_SCHEMA`` columns, one block per shard."""
    order, shard_ids, block_offsets = _group_by_shard(shards)
    flat_values = values.take(order, axis=0).ravel()
    width = values.shape[1]
    return (
        shard_ids,
        to_binary_column(keys[order], block_offsets),
        to_binary_column(flat_values, block_offsets * width),
    )


def _decode_entries(entries: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    if not len(entries):
        return np.empty(0, np.int64), np.empty((0, width))
    values = flatten_values(entries["values"], np.float64)[0]
    return flatten_values(entries["keys"], np.int64)[0], values.reshape(-1, width)


def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_ids, unique_keys = pd.factorize(keys)
    return unique_keys, np.column_stack(
        [np.bincount(group_ids, column) for column in values.T]
    )


class _WeightLookup:
    """Lookup table of total weight per key. Missing keys have weight 0."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        unique_keys, totals = _totals(keys, weights)
        self._index = pd.Index(unique_keys)
        self._totals = np.append(totals, 0.0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the weights for a key array of any shape."""
        return self._totals.take(self._index.get_indexer(keys.ravel())).reshape(
            keys.shape
        )


def _to_key_value_arrays(weights: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return weights["key"].to_numpy(), weights["weight"].to_numpy()[:, None]


def _partition_weights(weights: DataFrame, n_shards: int, pass_index: int) -> DataFrame:
    make_batch = make_batch_factory(_ENTRIES_SCHEMA)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, _BATCHES_PER_GROUP)):
            table = pa.Table.from_batches(batch_group)
            shards = _routes_to_shards(table["route"].to_numpy(), n_shards)
            yield make_batch(*_entries(*_to_key_value_arrays(table), shards))

    in_pass = (F.col("route") != NO_GRAM) & (
        F.pmod("route", n_shards) % SHUFFLE_PASSES == pass_index
    )
    return weights.where(in_pass).mapInArrow(assign_shards, _ENTRIES_SCHEMA)


def _sum_weights_by_run(
    blocks: pa.RecordBatch, lookups: list[_WeightLookup]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row ID and ``_SUM_COLUMNS`` for each run of windows from the same text."""
    row_ids = flatten_values(blocks["rows"], np.int64)[0]
    windows = unpack(blocks)[0].reshape(len(row_ids), -1)
    keys = gram_keys(windows)
    hashed_positions = np.flatnonzero(windows[:, -1] < 0)
    gram_weights, word_weights, word_hits = window_sums = np.zeros(
        (len(_SUM_COLUMNS), len(row_ids))
    )
    for lookup in lookups:
        gram_weights += lookup.of(keys).sum(axis=0)
        word_weights[hashed_positions] += lookup.of(windows[hashed_positions, -1])
    word_hits[hashed_positions] = word_weights[hashed_positions] != 0
    starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
    return row_ids[starts], np.add.reduceat(window_sums, starts, axis=1).T


def _find_skewed_shards(
    streams: DataFrame, router_bc: Broadcast, n_shards: int
) -> DataFrame:
    """Return the salt bucket count (``parts``) for shards skewed by n-grams new to the router."""
    width = router_bc.value.width
    shard_size = router_bc.value.shard_places
    counts = _estimate_counts(
        streams, width, shard_size, lambda windows: router_bc.value.routes(windows)
    )
    by_shard = counts.groupBy(F.pmod("value", n_shards).cast("int").alias("shard"))
    n_salts = F.ceil(F.sum("places") / (2 * shard_size)).cast("int")
    return materialize_lookup_table(
        by_shard.agg(n_salts.alias("parts")).where("parts > 1")
    )


def sum_weights(
    streams: DataFrame, weights: DataFrame, router: GramRouter, stage: Stage
) -> DataFrame:
    """Sum the weights of all n-grams and words in each ``row`` of ``streams``.

    ``weights`` has columns ``key``, ``route`` and ``weight``, with zero or more rows per key.
    N-gram keys contribute to ``gram_weights``. Hashed words are keyed by symbol and contribute to
    ``word_weights``, with matches counted in ``word_hits``. Only unrouted keys are broadcast, so
    the broadcast is bounded by ``MAX_HOT_GRAMS``. Each shard emits one partial sum per text it saw.
    """
    spark = streams.sparkSession
    make_entries = make_batch_factory(_ENTRIES_SCHEMA)
    make_totals = make_batch_factory(_TOTALS_SCHEMA)
    router_bc = broadcast_model(spark, router)
    n_shards = _shard_count(streams, router, weights.count())
    unrouted = weights.where(F.col("route") == NO_GRAM).toArrow()
    unrouted_bc = broadcast_model(spark, _WeightLookup(*_to_key_value_arrays(unrouted)))

    def compute_partial_sums(blocks: pa.Table, shard_weights: pa.Table) -> pa.Table:
        if not len(blocks):
            return pa.table(make_entries([], [], []))
        lookups = [unrouted_bc.value, _WeightLookup(*_decode_entries(shard_weights, 1))]
        # Process small batches so that their keys fit in the CPU cache.
        batches = slice_batches(blocks.to_batches(), "codes", _LOOKUP_BATCH_BYTES)
        row_ids, sums = _totals(
            *map(
                np.concatenate,
                zip(*(_sum_weights_by_run(batch, lookups) for batch in batches)),
            )
        )
        target_shards = _routes_to_shards(
            extended(EMPTY_GRAM, row_ids), math.ceil(n_shards / SHUFFLE_PASSES)
        )
        return pa.table(make_entries(*_entries(row_ids, sums, target_shards)))

    def merge_partial_sums(entries: pa.Table) -> pa.Table:
        row_ids, sums = _totals(*_decode_entries(entries, len(_SUM_COLUMNS)))
        return pa.table(make_totals(row_ids, *sums.T))

    skewed_shards = _find_skewed_shards(streams, router_bc, n_shards)
    n_salts = F.coalesce("parts", F.lit(1))

    def group_by_salted_shard(blocks: DataFrame, salt: Column) -> GroupedData:
        salted = blocks.join(skewed_shards, "shard", "left").withColumn("part", salt)
        return salted.drop("parts").groupBy("shard", "part")

    def run_pass(pass_index: int) -> DataFrame:
        windows = _partition_windows(
            streams, router_bc, n_shards, pass_index, with_rows=True
        )
        window_groups = group_by_salted_shard(
            windows, F.when(n_salts > 1, F.pmod(F.hash("rows"), n_salts)).otherwise(0)
        )
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        weight_groups = group_by_salted_shard(
            _partition_weights(weights, n_shards, pass_index), all_salts
        )
        partial_sums = window_groups.cogroup(weight_groups).applyInArrow(
            compute_partial_sums, _ENTRIES_SCHEMA
        )
        return stage(
            partial_sums.groupBy("shard").applyInArrow(
                merge_partial_sums, _TOTALS_SCHEMA
            )
        )

    by_row = reduce(DataFrame.union, map(run_pass, range(SHUFFLE_PASSES))).groupBy(
        "row"
    )
    return by_row.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
