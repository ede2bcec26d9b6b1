import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm.hamming_search import find_nearest_codes, sign_code
from paylens.llm.multi_index import MultiIndex
from tests.support import assert_same_rows, column, table


@pytest.mark.parametrize(("n_codes", "segments"), [(3, 1), (5000, 4), (500, 8)])
def test_multi_index_matches_brute_force(n_codes, segments):
    codes = (
        np.random.default_rng(0).integers(0, 2**16, (n_codes, segments)).astype("<u2")
    )
    codes[::3] = codes[0]
    distances = np.bitwise_count(codes[::20, None] ^ codes).sum(axis=2)
    expected = np.argsort(distances, axis=1, kind="stable")[:, :10]
    actual_distances, actual = MultiIndex(codes, 10).nearest(codes[::20])
    assert actual.tolist() == expected.tolist()
    assert (
        actual_distances.tolist() == np.take_along_axis(distances, expected, 1).tolist()
    )


def test_sign_code_packs_signs_into_bits(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.5, -3.0, 1.0], [], None]
    codes = table(spark, "v array<float>", vectors).select(sign_code("v").alias("code"))
    assert column(codes, "code") == [bytes([0b10000110, 0b10000000]), None, None]


def test_search_has_full_recall_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [(n, b"hot!!" if n % 3 == 0 else rng.bytes(5)) for n in range(600)]
    rows += [(None, b"hot!!"), (620, None), (640, b"h"), rows[20], (40, b"other")]
    codes = table(spark, "id long, code binary", rows).withColumn(
        "distance", F.lit("extra")
    )
    actual = find_nearest_codes(
        codes, codes.filter("id % 20 = 0"), 5, shard_rows=100, block_queries=8
    )

    valid_codes = [(n, int.from_bytes(code, "little")) for n, code in set(rows) if code]
    expected = []
    for query_id, query_bits in valid_codes:
        if query_id is not None and query_id % 20 == 0:
            neighbours = sorted(
                ((query_bits ^ bits).bit_count(), n is None, n)
                for n, bits in valid_codes
            )
            expected += [
                (query_id, rank + 1, n, distance)
                for rank, (distance, _, n) in enumerate(neighbours[:5])
            ]
    assert_same_rows(actual, expected)
