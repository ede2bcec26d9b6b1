import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylens.operators.sampling import HoldoutSplit, sample_exact
from paylens.plans.features import holdout_split, tuning_sample, validation_folds
from tests.support import column, collect_as_dict


@pytest.mark.parametrize("count", [0, 1, 2, 5, 11, 15, 1_003, 300_000])
def test_split_and_folds_have_exact_sizes(spark, count):
    df = spark.range(-5, count - 5)
    split = HoldoutSplit.draw(df, "id")
    sizes = Counter(
        collect_as_dict(split.assign(df).groupBy("fold_no").count(), "fold_no", "count")
    )
    assert sizes[None] == split.test_rows == -(-count // 5)
    assert (sizes[0], sizes[1], sizes[2]) == split.fold_rows
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[0] - 1
    assert sizes.total() == count


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def assign_folds(df, seed):
        return collect_as_dict(
            HoldoutSplit.draw(df, "id", seed=seed).assign(df), "id", "fold_no"
        )

    df = spark.range(2_000)
    assert assign_folds(df, 42) == assign_folds(
        df.orderBy(F.desc("id")).repartition(7), 42
    )
    assert assign_folds(df, 42) != assign_folds(df, 43)


@pytest.mark.parametrize("group", ["id div 2500", "id % 20"])
def test_split_is_uniform_across_key_ranges_and_strides(spark, group):
    df = spark.range(50_000)
    counts_df = (
        HoldoutSplit.draw(df, "id").assign(df).groupBy(F.expr(group), "fold_no").count()
    )
    for _, fold_no, count in counts_df.collect():
        expected_fraction = 0.2 if fold_no is None else 0.8 / 3
        assert abs(count - expected_fraction * 2_500) < 2 * math.sqrt(2_500)


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        HoldoutSplit.draw(spark.range(10).selectExpr("1L AS id"), "id")


@pytest.mark.parametrize("size", [0, 1, 7_777, 20_000])
def test_sample_has_consecutive_draw_numbers_and_no_duplicates(spark, size):
    sample = sample_exact(spark.range(20_000), "id", size).toArrow()
    assert sorted(sample["draw_no"].to_pylist()) == list(range(1, size + 1))
    assert len(sample["id"].unique()) == size


def test_smaller_sample_is_uniform_prefix_of_larger_sample(spark):
    df = spark.range(20_000)
    sample = collect_as_dict(
        sample_exact(df.repartition(5), "id", 1_000), "draw_no", "id"
    )
    assert (
        sample.items()
        <= collect_as_dict(sample_exact(df, "id", 9_000), "draw_no", "id").items()
    )
    assert abs(
        sum(key < 10_000 for key in sample.values()) / 1_000 - 0.5
    ) < 2.5 / math.sqrt(1_000)


def test_sample_size_above_row_count_requires_allow_fewer(spark):
    with pytest.raises(ValueError, match="6 of 5"):
        sample_exact(spark.range(5), "id", 6)
    assert sample_exact(spark.range(5), "id", 6, allow_fewer=True).count() == 5


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_folds_and_sample_use_exactly_the_training_rows(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    train_ids = set(
        column(holdout_split(spark, data_dir).filter("split = 'train'"), "row_id")
    )
    assert (
        set(column(validation_folds(spark, data_dir).dropna(), "row_id")) == train_ids
    )
    assert set(column(tuning_sample(spark, data_dir), "row_id")) == train_ids
