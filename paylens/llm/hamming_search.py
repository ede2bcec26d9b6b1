"""Exact top-k search over binary codes by Hamming distance."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.arrays import (
    to_binary_column,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
)
from paylens.llm.multi_index import SEGMENT_TYPE, MultiIndex
from paylens.llm.tasks import make_batch_factory

NEIGHBOURS = 10
SHARD_ROWS = 1 << 20
BLOCK_QUERIES = 1 << 16

_MATCHES_SCHEMA = "query_id long, query_code binary, neighbor_id long, distance int"


def sign_code(vector: Column | str) -> Column:
    """Quantise a vector to one bit per element (1 if positive), packed most significant bit first.

    Null and NaN elements map to 0. A null or empty vector produces a null code.
    """

    @F.arrow_udf("binary")
    def signs(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets(-(-sizes // 8))
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], sizes)] = (
            vectors.flatten().fill_null(0).to_numpy() > 0
        )
        return pc.if_else(
            pa.array(sizes > 0), to_binary_column(np.packbits(bits), offsets), None
        )

    return signs(vector)


def _select_non_null_codes(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").cast("long"), "code").filter("code is not null")


def _get_count_and_max_length(codes: DataFrame) -> tuple[int, int]:
    return tuple(codes.agg(F.count("*"), F.zeroifnull(F.max(F.length("code")))).first())


def _replicate_to_tiles(
    codes: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition rows along ``hash_axis`` and replicate them across ``replica_axis``.

    Each axis is a (column name, partition count) pair.
    """
    partitioned = codes.withColumn(
        hash_axis[0], F.pmod(F.xxhash64("id", "code"), F.lit(hash_axis[1])).cast("int")
    )
    return partitioned.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1)))
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the ``k`` nearest codes for each query.

    Both inputs have an integer ``id`` and a binary ``code``; shorter codes are zero-padded. The
    output has ``query_id``, ``rank``, ``neighbor_id`` and ``distance``, and matches a brute-force
    search, with ties broken by ascending ID (nulls last). A query present in ``codes`` matches
    itself. Both inputs are deduplicated and null codes are dropped. If there are fewer than ``k``
    codes, all are returned.

    Codes are hash-partitioned into shards of about ``shard_rows`` rows, and queries into blocks of
    about ``block_queries``, so a frequent code does not cause skew. Each shard is indexed and
    searched once per block, and only its top ``k`` matches per query are shuffled again.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    codes = _select_non_null_codes(codes).distinct()
    queries = _select_non_null_codes(queries).distinct()
    (n_codes, code_bytes), (n_queries, query_bytes) = _get_count_and_max_length(
        codes
    ), _get_count_and_max_length(queries)
    n_segments = max(-(-max(code_bytes, query_bytes) // 2), 1)
    min_partitions = math.isqrt(codes.sparkSession.sparkContext.defaultParallelism) + 1
    shard_axis = ("shard", max(min_partitions, -(-n_codes // shard_rows)))
    block_axis = ("block", max(min_partitions, -(-n_queries // block_queries)))
    make_batch = make_batch_factory(_MATCHES_SCHEMA)

    def to_segment_matrix(column: pa.ChunkedArray) -> np.ndarray:
        data, offsets = flatten_values(column)
        padded = np.zeros(len(column) * 2 * n_segments, np.uint8)
        padded[
            concat_ranges(np.arange(len(column)) * 2 * n_segments, np.diff(offsets))
        ] = data
        return padded.view(SEGMENT_TYPE).reshape(-1, n_segments)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(make_batch([], [], [], []))
        shard = shard.sort_by("id")
        distances, indices = MultiIndex(to_segment_matrix(shard["code"]), k).nearest(
            to_segment_matrix(block["code"])
        )
        query_rows = block.take(np.repeat(np.arange(len(block)), indices.shape[1]))
        columns = [
            query_rows["id"],
            query_rows["code"],
            shard["id"].take(indices.ravel()),
        ]
        return pa.table(
            make_batch(
                *(column.combine_chunks() for column in columns), distances.ravel()
            )
        )

    code_groups = _replicate_to_tiles(codes, shard_axis, block_axis).groupBy(
        "shard", "block"
    )
    query_groups = _replicate_to_tiles(
        queries.toDF("id", "code"), block_axis, shard_axis
    ).groupBy("shard", "block")
    matches = code_groups.cogroup(query_groups).applyInArrow(
        search_shard, _MATCHES_SCHEMA
    )
    by_query = Window.partitionBy("query_id", "query_code")
    rank = F.row_number().over(
        by_query.orderBy("distance", F.asc_nulls_last("neighbor_id"))
    )
    ranked = matches.select("query_id", rank.alias("rank"), "neighbor_id", "distance")
    return ranked.filter(F.col("rank") <= k)
