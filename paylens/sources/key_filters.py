"""Semi and anti joins that filter wide rows by key without shuffling rows that cannot match.

Small key sets are left for Spark to broadcast. For large ones, only a bounded-size Bloom filter is
broadcast. Rows that pass it are then matched to the keys with a shuffle hash join, avoiding a sort.
``keys`` must have a single column, named as in ``rows``, and should be cheap to count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.execution import MAX_BROADCAST_ROWS

_BLOCKS = 2**16
_WORDS_PER_BLOCK = 16


def _get_bloom_position(key_hash: Column) -> tuple[Column, Column, Column]:
    """Map a hash to its block index, word index and a bitmask with up to three bits set."""

    def bit_field(shift: int, size: int) -> Column:
        return F.shiftright(key_hash, shift).bitwiseAND(size - 1).cast("int")

    one = F.lit(1).cast("long")
    a, b, c = (
        F.call_function("shiftleft", one, bit_field(shift, 64)) for shift in (0, 6, 12)
    )
    return (
        bit_field(32, _BLOCKS),
        bit_field(18, _WORDS_PER_BLOCK),
        a.bitwiseOR(b).bitwiseOR(c),
    )


def _join_with_bloom_filter(
    rows: DataFrame, keys: DataFrame, how: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows pruned by the Bloom filter, and the semi or anti join of the rest."""
    (key,) = keys.columns
    hashes = keys.select(
        F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType)).alias("hash")
    )
    block, word, mask = _get_bloom_position(F.col("hash"))
    words = [
        F.bit_or(F.when(word == i, mask).otherwise(0)) for i in range(_WORDS_PER_BLOCK)
    ]
    blocks = hashes.withColumn("bloom_block", block).repartition("bloom_block")
    bloom_filter = blocks.groupBy("bloom_block").agg(
        F.array(*words).alias("bloom_words")
    )

    block, word, mask = _get_bloom_position(F.xxhash64(key))
    probe_df = rows.join(
        F.broadcast(bloom_filter), block == F.col("bloom_block"), "left"
    )
    might_match = F.get("bloom_words", word).bitwiseAND(mask).eqNullSafe(mask)
    # Reference the Bloom filter in the condition so Catalyst cannot reorder this join ahead of it.
    join_condition = F.when(might_match, F.col(key)) == F.col("wanted_key")
    lookup_keys = keys.toDF("wanted_key").hint("shuffle_hash")
    joined_df = probe_df.filter(might_match).join(lookup_keys, join_condition, how)
    return probe_df.filter(~might_match).select(rows.columns), joined_df.select(
        rows.columns
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys``. Scans ``rows`` twice for large key sets."""
    if keys.count() <= MAX_BROADCAST_ROWS:
        return rows.join(keys, keys.columns, "anti").select(rows.columns)
    pruned_df, unmatched_df = _join_with_bloom_filter(rows, keys, "anti")
    return pruned_df.union(unmatched_df)


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``."""
    if keys.count() <= MAX_BROADCAST_ROWS:
        return rows.join(keys.distinct(), keys.columns, "semi").select(rows.columns)
    return _join_with_bloom_filter(rows, keys.distinct(), "semi")[1]
