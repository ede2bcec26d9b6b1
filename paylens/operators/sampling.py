"""Exact-size random splits and samples that are independent of partitioning and row order.

A seeded 64-bit hash of a unique key defines a random row order. A few counting scans find the
hash cutoffs for the requested sizes. Membership is then a per-row comparison, with no sort,
shuffle or join.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.domain import SEED
from paylens.execution import materialize_lookup_table

# Low hash bits dropped per scan: 4,096 buckets on the first scan, then up to 65,536 per cutoff.
_SHIFTS = (52, 36, 20, 4, 0)
_LOWEST_HASH = -(2**63)


def _random_order(key: str, salt: str, seed: int) -> Column:
    """Return a seeded hash of ``key``. It is a bijection on bigints, so those never collide."""
    return F.xxhash64(F.lit(salt), F.lit(seed), key)


def _count_buckets(hashes: DataFrame, shift: int) -> tuple[np.ndarray, np.ndarray]:
    counts = hashes.groupBy(F.shiftright("hash", shift).alias("bucket")).count()
    table = counts.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["count"].to_numpy()


def _find_hash_cutoffs(
    df: DataFrame, row_hash: Column, get_sizes: Callable[[int], Sequence[int]]
) -> tuple[int, list[int]]:
    """Return the row count and the inclusive hash cutoff that selects each requested size."""
    hashes = df.select(row_hash.alias("hash"))
    buckets, counts = _count_buckets(hashes, _SHIFTS[0])
    row_count = int(counts.sum())
    sizes = get_sizes(row_count)
    cutoffs = {0: _LOWEST_HASH}
    # Map each unresolved size to its candidate buckets, their counts and the rows still needed.
    pending = {size: (buckets, counts, size) for size in sizes if size}

    for shift, next_shift in zip(_SHIFTS, (*_SHIFTS[1:], None)):
        unresolved = {}
        for size, (buckets, counts, rows_needed) in pending.items():
            cumulative_counts = np.cumsum(counts)
            idx = np.searchsorted(cumulative_counts, rows_needed)
            if cumulative_counts[idx] == rows_needed:
                cutoffs[size] = ((int(buckets[idx]) + 1) << shift) - 1
            else:
                unresolved[size] = (
                    int(buckets[idx]),
                    rows_needed - cumulative_counts[idx] + counts[idx],
                )
        if not unresolved:
            break
        if next_shift is None:
            raise ValueError(
                "Rows cannot be drawn exactly, because their key is not unique."
            )
        boundary_buckets = [bucket for bucket, _ in unresolved.values()]
        boundary_hashes = hashes.filter(
            F.shiftright("hash", shift).isin(boundary_buckets)
        )
        buckets, counts = _count_buckets(boundary_hashes, next_shift)
        parents = buckets >> (shift - next_shift)
        pending = {
            size: (buckets[parents == parent], counts[parents == parent], rows_needed)
            for size, (parent, rows_needed) in unresolved.items()
        }
    return row_count, [cutoffs[size] for size in sizes]


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split with the training rows assigned to cross-validation folds."""

    key: str
    seed: int
    test_rows: int
    fold_rows: tuple[int, ...]
    cuts: tuple[int, ...]

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        key: str,
        test_fraction: float = 0.2,
        num_folds: int = 3,
        seed: int = SEED,
    ) -> Self:
        """Hold out ``test_fraction`` of the rows, rounded up. Fold sizes differ by at most one."""
        if not 0 < test_fraction < 1 or num_folds < 1:
            raise ValueError(
                "The test share must lie between 0 and 1, with at least one fold."
            )

        def get_split_sizes(row_count: int) -> list[int]:
            test_rows = math.ceil(Fraction(str(test_fraction)) * row_count)
            fold_size, remainder = divmod(row_count - test_rows, num_folds)
            return [
                test_rows,
                *(fold_size + (fold < remainder) for fold in range(num_folds)),
            ]

        row_hash = _random_order(key, "split", seed)
        row_count, cutoffs = _find_hash_cutoffs(
            df, row_hash, lambda n: list(accumulate(get_split_sizes(n)))
        )
        test_rows, *fold_rows = get_split_sizes(row_count)
        return cls(key, seed, test_rows, tuple(fold_rows), tuple(cutoffs))

    @property
    def train_rows(self) -> int:
        """The number of training rows across all folds."""
        return sum(self.fold_rows)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` (train or test) and ``fold_no`` (null for test rows) columns."""
        row_hash = _random_order(self.key, "split", self.seed)
        is_test = row_hash <= self.cuts[0]
        fold_no = F.when(is_test, None)
        for fold, cutoff in enumerate(self.cuts[1:]):
            fold_no = fold_no.when(row_hash <= cutoff, fold)
        split = F.when(is_test, "test").otherwise("train")
        return df.withColumns({"split": split, "fold_no": fold_no})


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows from the output of :meth:`HoldoutSplit.assign`."""
    return split_df.filter("split = 'train'")


def filter_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows from the output of :meth:`HoldoutSplit.assign`."""
    return split_df.filter("split = 'test'")


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int = SEED, allow_fewer: bool = False
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, numbering them in ``draw_no``.

    If the input has fewer rows, raise ``ValueError``, or return them all if ``allow_fewer`` is set.
    """
    row_hash = _random_order(key, "sample", seed)
    row_count, (cutoff,) = _find_hash_cutoffs(df, row_hash, lambda n: [min(size, n)])
    if size > row_count and not allow_fewer:
        raise ValueError(
            f"Cannot draw {size:,} of {row_count:,} rows without replacement."
        )

    # Number the rows within each hash bucket, then offset by the row count of preceding buckets.
    sampled_df = (
        df.withColumn("hash", row_hash)
        .filter(F.col("hash") <= cutoff)
        .withColumn("bucket", F.shiftright("hash", _SHIFTS[0]))
    )
    offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets = (
        sampled_df.groupBy("bucket").count().select("bucket", offset.alias("offset"))
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("bucket").orderBy("hash"))
    return sampled_df.join(materialize_lookup_table(offsets), "bucket").select(
        (F.col("offset") + rank_in_bucket).alias("draw_no"), *df.columns
    )


def poisson_draws(resample_ids: range) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps row hashes to Poisson bootstrap weights for the given resamples.

    Each row's hash seeds its own SplitMix64 sequence; every 16 bits yield one Poisson(1) draw.
    """
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.uint8
    )
    first_step, offset = divmod(resample_ids.start, 4)
    steps = np.arange(first_step, math.ceil(resample_ids.stop / 4), dtype=np.uint64)
    resample_slice = slice(offset, offset + len(resample_ids))

    def draw_weights(hashes: np.ndarray) -> np.ndarray:
        bits = hashes.view(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        return inverse_cdf[(bits ^ (bits >> 31)).view("<u2")[:, resample_slice]]

    return draw_weights
