import pytest

from paylens.sources import key_filters
from tests.support import assert_same_rows


@pytest.mark.parametrize("blocks", [1, 2**16])
def test_joins_are_exact_at_any_bloom_filter_saturation(
    spark, monkeypatch, many_keys, blocks
):
    monkeypatch.setattr(key_filters, "_BLOCKS", blocks)
    df = spark.range(3_000).selectExpr("nullif(id % 2000, 7) AS key", "id AS value")
    keys_df = spark.range(1_000).selectExpr("int(nullif(id % 800 * 3, 9)) AS key")
    assert_same_rows(
        key_filters.semi_join_keys(df, keys_df), df.join(keys_df, "key", "semi")
    )
    assert_same_rows(
        key_filters.anti_join_keys(df, keys_df), df.join(keys_df, "key", "anti")
    )


def test_rows_are_prefiltered_before_shuffle(spark, capsys, many_keys):
    key_filters.anti_join_keys(spark.range(100), spark.range(10)).explain()
    join_subplan = capsys.readouterr().out.partition("ShuffledHashJoin")[2]
    assert "BroadcastHashJoin" in join_subplan.partition("Exchange")[2]
